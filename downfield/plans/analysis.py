"""Analytic jobs over the current play table and the side feeds.

Every job reads the delivered tables, reduces plays to their latest version
where the question is about plays rather than deliveries, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import (
    approx, fourth_downs, game_flow, labels, personnel, players, ranking, restoring, similar_plays,
    team_form, tendencies)
from downfield.operators.current import current_plays
from downfield.sources import tables


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_plays(tables.plays(spark, tables_dir))


# Labels and buckets -------------------------------------------------------

def run_direction_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with a known direction and the 17 model inputs."""
    return labels.run_direction_set(_current(spark, tables_dir))


def pass_target_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes with a known length and location and the 17 model inputs."""
    return labels.pass_target_set(_current(spark, tables_dir))


def label_play_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current play's named call, such as run_left_tackle."""
    return labels.label_calls(_current(spark, tables_dir))


def label_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and passes marked successful by the down-distance rule."""
    return labels.label_success(_current(spark, tables_dir))


def bucket_situations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and passes in distance, zone, score-state and clock buckets."""
    return labels.bucket_situations(_current(spark, tables_dir))


def team_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both teams' scores and timeouts for every play."""
    return labels.team_state(_current(spark, tables_dir))


# Tendencies and splits ----------------------------------------------------

def team_tendencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.team_tendencies(_current(spark, tables_dir))


def situation_tendencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.situation_tendencies(_current(spark, tables_dir))


def fourth_down_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.fourth_down_decisions(_current(spark, tables_dir))


def two_minute_tendencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.two_minute_tendencies(_current(spark, tables_dir))


def weather_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.weather_splits(_current(spark, tables_dir))


def home_away_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.home_away_splits(_current(spark, tables_dir))


def matchup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.matchup_history(_current(spark, tables_dir))


def division_game_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.division_game_splits(_current(spark, tables_dir),
                                           tables.teams(spark, tables_dir))


def play_call_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tendencies.play_call_success_rates(_current(spark, tables_dir))


# Ranked calls -------------------------------------------------------------

def rank_play_calls(spark: SparkSession, tables_dir: str, k: int = 3,
                    min_plays: int = 20) -> DataFrame:
    return ranking.rank_play_calls(_current(spark, tables_dir), k, min_plays)


def recommend_calls(spark: SparkSession, tables_dir: str, k: int = 3,
                    min_plays: int = 20) -> DataFrame:
    ranked = ranking.rank_play_calls(_current(spark, tables_dir), k, min_plays)
    return ranking.recommend_calls(tables.situations(spark, tables_dir), ranked)


def expected_yards_by_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yards and EPA to expect of every call in a situation, fair to rare calls."""
    return ranking.expected_yards_by_call(_current(spark, tables_dir))


# Game flow ----------------------------------------------------------------

def running_drive_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.running_drive_context(_current(spark, tables_dir))


def cumulative_team_epa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.cumulative_team_epa(_current(spark, tables_dir))


def drive_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.drive_summaries(_current(spark, tables_dir))


def game_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.game_box_scores(_current(spark, tables_dir))


def next_score_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.next_score_points(_current(spark, tables_dir))


def empirical_expected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.empirical_expected_points(_current(spark, tables_dir))


def team_week_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_flow.team_week_trend(_current(spark, tables_dir))


def drive_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each offence's drives end in a score, a punt or a turnover."""
    return game_flow.drive_outcome_rates(_current(spark, tables_dir),
                                         tables.play_results(spark, tables_dir))


# Personnel ----------------------------------------------------------------

def plays_with_personnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.plays_with_personnel(_current(spark, tables_dir),
                                          tables.participation(spark, tables_dir))


def box_count_run_yards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.box_count_run_yards(_current(spark, tables_dir),
                                         tables.participation(spark, tables_dir))


def pressure_rate_by_defense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.pressure_rate_by_defense(_current(spark, tables_dir),
                                              tables.participation(spark, tables_dir))


def personnel_tendencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.personnel_tendencies(_current(spark, tables_dir),
                                          tables.participation(spark, tables_dir))


def coverage_pass_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.coverage_pass_outcomes(_current(spark, tables_dir),
                                            tables.participation(spark, tables_dir))


def participation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.participation_coverage(_current(spark, tables_dir),
                                            tables.participation(spark, tables_dir))


def player_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.player_play_counts(tables.participation(spark, tables_dir))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personnel.approx_distinct_players(tables.participation(spark, tables_dir))


# Players ------------------------------------------------------------------

def player_snap_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_snap_shares(tables.snap_counts(spark, tables_dir))


def snap_play_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.snap_play_reconcile(_current(spark, tables_dir),
                                       tables.snap_counts(spark, tables_dir))


def nextgen_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return players.nextgen_leaders(tables.nextgen_stats(spark, tables_dir), k)


def nextgen_rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.nextgen_rolling_form(tables.nextgen_stats(spark, tables_dir))


def link_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which snap-count player is which player of the play and tracking feeds."""
    return players.link_player_ids(tables.snap_counts(spark, tables_dir),
                                   tables.nextgen_stats(spark, tables_dir))


def player_stats_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's season totals before every game, for use as model inputs."""
    return players.player_stats_to_date(_current(spark, tables_dir))


# Approximate and sampled --------------------------------------------------

def approx_yards_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_yards_quantiles(_current(spark, tables_dir))


def sample_plays_by_type(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                         seed: int = 42) -> DataFrame:
    return approx.sample_plays_by_type(_current(spark, tables_dir), fraction, seed)


def approx_top_calls(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return approx.approx_top_calls(_current(spark, tables_dir), n)


# Advice for requested situations, and how good it is ----------------------------

def team_form_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both teams' season form as each request could know it, whatever
    corrections came later."""
    return team_form.team_form_at_request(tables.situations(spark, tables_dir),
                                          tables.plays(spark, tables_dir))


def advise_fourth_downs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Go for it, punt or kick: the points that followed each choice in similar
    situations, for every requested fourth down."""
    options = fourth_downs.fourth_down_options(_current(spark, tables_dir),
                                               tables.play_results(spark, tables_dir))
    return fourth_downs.advise_fourth_downs(tables.situations(spark, tables_dir), options)


def similar_past_plays(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The past runs and passes most like each requested situation, with the
    call made and the yards gained."""
    return similar_plays.similar_past_plays(tables.situations(spark, tables_dir),
                                            _current(spark, tables_dir), k)


def backtest_recommended_calls(spark: SparkSession, tables_dir: str, k: int = 3,
                               min_plays: int = 20) -> DataFrame:
    """Whether calls recommended from earlier seasons gained more than others."""
    return ranking.backtest_recommended_calls(_current(spark, tables_dir), k, min_plays)


# Repair ---------------------------------------------------------------------------

def restore_missing_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams, field position, down and distance of every decision play, with
    missing values filled from the rest of the feed."""
    return restoring.restore_missing_inputs(_current(spark, tables_dir))
