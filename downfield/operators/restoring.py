"""Filling gaps in plays from what the rest of the feed says about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import DECISION_PLAY_TYPES, KEY, RUN_PASS

RESTORED = ["posteam", "defteam", "yardline_100", "down", "ydstogo"]
FIRST_DOWN_YARDS = 10


def _with_teams_and_line(plays: DataFrame) -> DataFrame:
    """Fill a missing team with the other of the two that play, and a missing
    field position from the yard-line text, such as ``ABC 35``."""
    home, away = F.col("home_team"), F.col("away_team")

    def opponent(team: str) -> Column:
        return F.when(F.col(team) == home, away).when(F.col(team) == away, home)

    side = F.regexp_extract("yrdln", r"^(.*) (-?[0-9]+)$", 1)
    yards = F.regexp_extract("yrdln", r"^(.*) (-?[0-9]+)$", 2).try_cast("int").cast("bigint")
    line = (F.when(F.col("yrdln") == "MID 50", 50)
            .when(side == F.col("defteam"), yards).when(side == F.col("posteam"), 100 - yards))
    return (plays.withColumns({"posteam": F.coalesce("posteam", opponent("defteam")),
                               "defteam": F.coalesce("defteam", opponent("posteam"))})
            .withColumn("yardline_100", F.coalesce("yardline_100", line.try_cast("int"))))


def _with_down(play: Column, before: Column) -> Column:
    """``play`` with its missing down and distance worked out from the play
    ``before`` it, whose own are filled already."""
    same_drive = before["drive"] == play["drive"]
    snapped = same_drive & before["play_type"].isin(*RUN_PASS)
    missed = before["yards_gained"] < before["ydstogo"]
    fresh = (~same_drive | (same_drive.isNotNull() & (before["play_type"] == "kickoff"))
             | (snapped & ~missed))
    next_down = snapped & missed & (before["down"] < 4)
    first_distance = F.when(play["yardline_100"].isNotNull(),
                            F.least(F.lit(FIRST_DOWN_YARDS), play["yardline_100"]))
    down = F.when(fresh, 1).when(next_down, before["down"] + 1)
    distance = (F.when(fresh, first_distance)
                .when(next_down, before["ydstogo"] - before["yards_gained"]))
    return (play.withField("down", F.coalesce(play["down"], down))
            .withField("ydstogo", F.coalesce(play["ydstogo"], distance)))


def restore_missing_inputs(current: DataFrame) -> DataFrame:
    """Every run, pass, punt and field goal with missing inputs filled where the
    feed allows; ``restored`` counts the values filled.

    A down can depend on the play before, whose down may be filled as well, so
    each game is gone through in order: one row of a few hundred plays. Plays
    with neither a drive nor a type, such as timeouts, are passed over.
    """
    known = F.array(*[F.col(c).isNotNull() for c in RESTORED]).alias("known")
    plays = (current.filter(F.col("drive").isNotNull() | F.col("play_type").isNotNull())
             .select(*KEY, "play_type", "drive", "yards_gained", "home_team", "away_team", "yrdln",
                     *RESTORED, known))
    play = F.struct("play_id", "play_type", "drive", "yards_gained", *RESTORED, "known")
    games = _with_teams_and_line(plays).groupBy("game_id").agg(
        F.sort_array(F.collect_list(play)).alias("plays"))
    filled = F.aggregate(
        F.slice("plays", 2, F.size("plays")), F.slice("plays", 1, 1),
        lambda done, p: F.concat(done, F.array(_with_down(p, F.element_at(done, -1)))))
    restored = sum((F.col(c).isNotNull() & ~F.col("known")[i]).cast("int")
                   for i, c in enumerate(RESTORED))
    return (games.select("game_id", F.inline(filled))
            .filter(F.col("play_type").isin(*DECISION_PLAY_TYPES))
            .select(*KEY, "play_type", *RESTORED, restored.alias("restored")))
