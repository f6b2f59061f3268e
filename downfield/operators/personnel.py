"""Plays joined to the personnel feed, and per-player participation.

The personnel feed has at most one row per play. Joins are equi-joins on
(game, play): the current play table is already hash-partitioned on that
key by its de-duplication, so only the personnel side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY
from downfield.operators.tendencies import mean_finite, mean_of, pass_ratio


PERSONNEL = ["offense_personnel", "defense_personnel", "defenders_in_box",
             "defense_coverage_type"]


def _personnel(participation: DataFrame, cols: list[str]) -> DataFrame:
    return participation.select(F.col("nflverse_game_id").alias("game_id"), "play_id", *cols)


def with_personnel(current: DataFrame, participation: DataFrame, cols: list[str],
                   how: str = "left") -> DataFrame:
    return current.join(_personnel(participation, cols), on=KEY, how=how)


def plays_with_personnel(current: DataFrame, participation: DataFrame) -> DataFrame:
    return with_personnel(current.select(*KEY, "play_type", "posteam"), participation, PERSONNEL) \
        .select(*KEY, "play_type", "posteam", *PERSONNEL)


def box_count_run_yards(current: DataFrame, participation: DataFrame) -> DataFrame:
    runs = current.filter((F.col("play_type") == "run") & F.col("yards_gained").isNotNull()) \
        .select(*KEY, "yards_gained")
    rows = with_personnel(runs, participation, ["defenders_in_box"], how="inner")
    return rows.groupBy("defenders_in_box").agg(
        F.count(F.lit(1)).alias("plays"), mean_of("yards_gained").alias("mean_yards"),
        F.avg((F.col("yards_gained") <= 0).cast("double")).alias("stuff_rate"))


def pressure_rate_by_defense(current: DataFrame, participation: DataFrame) -> DataFrame:
    passes = current.filter((F.col("play_type") == "pass") & F.col("defteam").isNotNull()) \
        .select(*KEY, "defteam", "season")
    rows = with_personnel(passes, participation, ["was_pressure", "time_to_throw"], how="inner") \
        .filter(F.col("was_pressure").isNotNull())
    return rows.groupBy("defteam", "season").agg(
        F.count(F.lit(1)).alias("dropbacks"),
        F.avg(F.col("was_pressure").cast("double")).alias("pressure_rate"),
        F.avg("time_to_throw").alias("mean_time_to_throw"))


def personnel_tendencies(current: DataFrame, participation: DataFrame) -> DataFrame:
    rows = with_personnel(
        current.filter(X.is_run_or_pass()).select(*KEY, "play_type", "yards_gained", "epa"),
        participation, ["offense_personnel"], how="inner")
    return rows.groupBy("offense_personnel").agg(
        F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
        mean_of("yards_gained").alias("mean_yards"), mean_finite("epa").alias("mean_epa"))


def coverage_pass_outcomes(current: DataFrame, participation: DataFrame) -> DataFrame:
    rows = with_personnel(
        current.filter(F.col("play_type") == "pass").select(*KEY, "yards_gained", "epa"),
        participation, ["defense_coverage_type", "was_pressure"], how="inner")
    return rows.groupBy("defense_coverage_type").agg(
        F.count(F.lit(1)).alias("plays"), mean_of("yards_gained").alias("mean_yards"),
        mean_finite("epa").alias("mean_epa"),
        F.avg(F.col("was_pressure").cast("double")).alias("pressure_rate"))


def participation_coverage(current: DataFrame, participation: DataFrame) -> DataFrame:
    types = ["run", "pass", "punt", "field_goal", "no_play", "qb_kneel"]
    plays = current.filter(F.col("posteam").isNotNull() & F.col("play_type").isin(*types)) \
        .select(*KEY, "season", "posteam")
    marks = _personnel(participation, []).withColumn("_covered", F.lit(1))
    rows = plays.join(marks, on=KEY, how="left")
    return rows.groupBy("season", "posteam").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("_covered").alias("covered")).withColumn(
        "coverage", F.col("covered").cast("double") / F.col("plays").cast("double"))


def player_ids(players: str | Column) -> Column:
    """Distinct, trimmed, non-empty ids of a semicolon-joined player list."""
    parts = F.transform(F.split(X.col(players), ";"), lambda p: F.trim(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def player_play_counts(participation: DataFrame) -> DataFrame:
    """Per player id: offence and defence plays, and games on the field.

    One explode, then a two-level aggregate (per player and game, then per
    player) so a player's rows are combined map-side.
    """
    sides = participation.select(
        "nflverse_game_id",
        F.explode(F.array(
            F.struct(F.lit(1).alias("off"), player_ids("offense_players").alias("ids")),
            F.struct(F.lit(0).alias("off"), player_ids("defense_players").alias("ids")))).alias("s"))
    appearances = sides.select("nflverse_game_id", F.col("s.off").alias("off"),
                               F.explode("s.ids").alias("player_id"))
    per_game = appearances.groupBy("player_id", "nflverse_game_id").agg(
        F.sum("off").alias("_off"), F.sum(1 - F.col("off")).alias("_def"))
    return per_game.groupBy("player_id").agg(
        F.sum("_off").cast("bigint").alias("offense_plays"),
        F.sum("_def").cast("bigint").alias("defense_plays"),
        F.count(F.lit(1)).alias("games"))


def approx_distinct_players(participation: DataFrame, log2_registers: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct offensive player ids per team.

    Sketches merge map-side, so a team with a large share of the plays never
    sends its raw ids through one task. With 65,536 registers the standard
    error is about 0.4%.
    """
    ids = participation.select("possession_team",
                               F.explode(player_ids("offense_players")).alias("player_id"))
    return ids.groupBy("possession_team").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", log2_registers))
        .cast("double").alias("approx_players"))
