"""Named column sets of the play table.

The order of each list is part of its meaning: outputs keep it, and the model
features fix the layout of the encoded feature vector.
"""

from __future__ import annotations

KEY = ["game_id", "play_id"]
VERSION_KEY = ["game_id", "play_id", "feed_ts"]

# Situation columns of a play, in output order (posteam_timeouts_remaining once).
SITUATION = [
    "game_id", "play_id", "home_team", "away_team", "game_date", "down",
    "ydstogo", "quarter_seconds_remaining", "half_seconds_remaining",
    "game_seconds_remaining", "qtr", "yardline_100",
    "posteam_timeouts_remaining", "score_differential", "posteam", "defteam",
]

# Run outcome columns appended to the situation columns (run_location once;
# yards_gained stands in for the never-delivered yards_after).
RUN_OUTCOME_EXTRA = [
    "run_location", "yards_gained", "rush_touchdown", "first_down_rush",
    "shotgun", "rush_attempt", "run_gap", "tackled_for_loss",
]
RUN_OUTCOME = SITUATION + RUN_OUTCOME_EXTRA

# The 40 decision columns: game context, situation, play detail, outcome.
DECISION = [
    "game_id", "season_type", "home_team", "away_team", "posteam", "defteam",
    "location", "stadium", "roof", "surface", "temp", "wind",
    "qtr", "down", "ydstogo", "yardline_100", "time",
    "quarter_seconds_remaining", "game_seconds_remaining",
    "score_differential", "goal_to_go", "posteam_timeouts_remaining",
    "defteam_timeouts_remaining",
    "play_type", "rush_attempt", "pass_attempt", "field_goal_attempt",
    "shotgun", "no_huddle", "qb_dropback", "run_location", "run_gap",
    "pass_length", "pass_location", "air_yards", "yards_after_catch",
    "yards_gained", "success", "epa", "touchdown",
]

# Columns the decision cleaner cannot work without.
DECISION_REQUIRED = ["play_type", "down", "ydstogo", "yardline_100"]

# Play types that are real play-call decisions.
DECISION_PLAY_TYPES = ["run", "pass", "field_goal", "punt"]
RUN_PASS = ["run", "pass"]

# The 17 model inputs, in model order.
MODEL_FEATURES = [
    "down", "ydstogo", "yardline_100", "goal_to_go",
    "quarter_seconds_remaining", "game_seconds_remaining", "game_half",
    "score_differential", "wp", "vegas_wp", "ep",
    "posteam_timeouts_remaining", "defteam_timeouts_remaining", "posteam",
    "defteam", "posteam_type", "div_game",
]

# Categorical inputs, in encoding order; each becomes drop-first indicators.
CATEGORICAL_FEATURES = ["posteam", "defteam", "posteam_type", "game_half"]

# Numeric inputs in model order: the 13 that lead the encoded vector.
NUMERIC_FEATURES = [c for c in MODEL_FEATURES if c not in CATEGORICAL_FEATURES]

# What a model may learn from besides the situation: season, line-up, weather,
# coaches and betting lines, all known before the snap.
PRE_SNAP_CONTEXT = [
    "season", "season_type", "week", "shotgun", "no_huddle", "roof", "surface",
    "temp", "wind", "weather", "home_coach", "away_coach", "spread_line",
    "total_line", "vegas_home_wp",
]

# Every play type the feed is known to deliver.
KNOWN_PLAY_TYPES = [
    "run", "pass", "punt", "field_goal", "kickoff", "extra_point", "no_play",
    "qb_kneel", "qb_spike",
]

# Columns shown when a job returns the play table itself.
PLAY_VIEW = [
    "game_id", "play_id", "feed_ts", "season", "week", "posteam", "defteam",
    "qtr", "down", "ydstogo", "yardline_100", "play_type", "yards_gained",
    "run_location", "epa", "wp", "vegas_wp", "desc",
]

# Value types of play columns that are not text, for typing parsed CSV fields.
PLAY_BIGINT_COLUMNS = ["play_id"]
PLAY_INT_COLUMNS = [
    "week", "yardline_100", "quarter_seconds_remaining", "half_seconds_remaining",
    "game_seconds_remaining", "drive", "qtr", "down", "goal_to_go", "ydstogo",
    "yards_gained", "shotgun", "no_huddle", "qb_dropback", "air_yards",
    "yards_after_catch", "posteam_timeouts_remaining", "defteam_timeouts_remaining",
    "posteam_score", "defteam_score", "score_differential", "first_down_rush",
    "rush_attempt", "pass_attempt", "field_goal_attempt", "rush_touchdown",
    "touchdown", "tackled_for_loss", "season", "div_game", "success",
]
PLAY_DOUBLE_COLUMNS = [
    "ep", "epa", "wp", "vegas_wp", "wpa", "temp", "wind", "spread_line",
    "total_line", "def_wp", "home_wp", "away_wp", "vegas_home_wp", "vegas_wpa",
    "cp", "cpoe", "xpass", "pass_oe", "air_epa", "yac_epa", "qb_epa",
]
PLAY_DATE_COLUMNS = ["game_date"]

# Field texts that a landed CSV file uses for a missing value.
MISSING_TOKENS = ["", "NA", "NaN", "null", "None"]
