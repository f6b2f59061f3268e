"""Grouped play-calling tendencies and outcome splits.

Every job here is one hash aggregate with partial (map-side) aggregation:
groups are small (teams, buckets, calls), so a team holding a large share of
the rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions import expressions as X


def pass_ratio() -> Column:
    return F.avg((F.col("play_type") == "pass").cast("double"))


def mean_of(c: str) -> Column:
    """Mean over non-null values; null when there are none."""
    return F.avg(F.col(c).cast("double"))


def mean_finite(c: str) -> Column:
    """Mean over values that are neither null nor NaN; null when none."""
    return F.avg(X.finite(c))


def outcome_summary(extra: list[str] | None = None) -> list[Column]:
    """plays, pass_ratio, success_rate, mean_yards, mean_epa."""
    return [F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
            mean_of("success").alias("success_rate"),
            mean_of("yards_gained").alias("mean_yards"),
            mean_finite("epa").alias("mean_epa")]


def team_tendencies(current: DataFrame) -> DataFrame:
    rows = current.filter(X.is_run_or_pass() & F.col("posteam").isNotNull())
    return rows.groupBy("posteam", "season").agg(*outcome_summary())


def situation_tendencies(current: DataFrame) -> DataFrame:
    rows = current.filter(X.is_run_or_pass() & F.col("down").isNotNull()
                          & F.col("ydstogo").isNotNull() & F.col("yardline_100").isNotNull())
    return (rows.groupBy("down", X.distance_bucket().alias("distance_bucket"),
                         X.field_zone().alias("field_zone"))
            .agg(*outcome_summary()))


def fourth_down_decisions(current: DataFrame) -> DataFrame:
    rows = current.filter((F.col("down") == 4) & F.col("ydstogo").isNotNull()
                          & F.col("yardline_100").isNotNull()
                          & F.col("play_type").isin("run", "pass", "punt", "field_goal"))
    go = X.is_run_or_pass()
    converted = go & F.coalesce(F.col("yards_gained") >= F.col("ydstogo"), F.lit(False))
    return (rows.groupBy(X.distance_bucket().alias("distance_bucket"),
                         X.field_zone().alias("field_zone"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.avg(go.cast("double")).alias("go_rate"),
                 F.avg((F.col("play_type") == "punt").cast("double")).alias("punt_rate"),
                 F.avg((F.col("play_type") == "field_goal").cast("double")).alias("fg_rate"),
                 F.try_divide(F.count_if(converted).cast("double"),
                              F.count_if(go).cast("double")).alias("go_conversion_rate")))


def two_minute_tendencies(current: DataFrame) -> DataFrame:
    rows = current.filter(X.is_run_or_pass() & (F.col("half_seconds_remaining") <= 120)
                          & F.col("score_differential").isNotNull()
                          & F.col("game_half").isin("Half1", "Half2"))
    return (rows.groupBy("game_half", X.score_state().alias("score_state"))
            .agg(F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
                 mean_of("yards_gained").alias("mean_yards")))


def _band(c: str, low: float, high: float, names: tuple[str, str, str]) -> Column:
    v = F.col(c)
    return (F.when(v.isNull(), F.lit("unknown"))
            .when(v < low, F.lit(names[0]))
            .when(v < high, F.lit(names[1]))
            .otherwise(F.lit(names[2])))


def weather_splits(current: DataFrame) -> DataFrame:
    rows = current.filter(X.is_run_or_pass())
    return (rows.groupBy("roof",
                         _band("temp", 40, 80, ("cold", "mild", "hot")).alias("temp_band"),
                         _band("wind", 10, 20, ("calm", "breezy", "windy")).alias("wind_band"))
            .agg(F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
                 mean_of("yards_gained").alias("mean_yards"),
                 mean_finite("epa").alias("mean_epa")))


def home_away_splits(current: DataFrame) -> DataFrame:
    rows = current.filter(X.is_run_or_pass() & F.col("posteam").isNotNull()
                          & F.col("posteam_type").isNotNull())
    return (rows.groupBy("posteam", "posteam_type")
            .agg(F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
                 mean_finite("epa").alias("mean_epa"),
                 mean_of("success").alias("success_rate")))


def matchup_history(current: DataFrame) -> DataFrame:
    rows = current.filter(X.is_run_or_pass() & F.col("posteam").isNotNull()
                          & F.col("defteam").isNotNull())
    return (rows.groupBy("posteam", "defteam")
            .agg(F.countDistinct("game_id").alias("games"),
                 F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
                 mean_of("yards_gained").alias("mean_yards"),
                 mean_finite("epa").alias("mean_epa")))


def division_game_splits(current: DataFrame, teams: DataFrame) -> DataFrame:
    """Splits by whether both teams share a division in the team table.

    The team table is one row per team (a fixed, small dimension), so it is
    joined by broadcast; plays are never shuffled for the join.
    """
    divisions = teams.select("team_abbr", "team_division")
    off = F.broadcast(divisions.select(F.col("team_abbr").alias("posteam"),
                                       F.col("team_division").alias("_off_div")))
    dfn = F.broadcast(divisions.select(F.col("team_abbr").alias("defteam"),
                                       F.col("team_division").alias("_def_div")))
    rows = (current.filter(X.is_run_or_pass() & F.col("posteam").isNotNull()
                           & F.col("defteam").isNotNull())
            .select("posteam", "defteam", "play_type", "epa")
            .join(off, "posteam", "left").join(dfn, "defteam", "left"))
    in_div = F.when(F.col("_off_div").isNotNull() & F.col("_def_div").isNotNull(),
                    (F.col("_off_div") == F.col("_def_div")).cast("int"))
    return (rows.groupBy("posteam", in_div.alias("in_division"))
            .agg(F.count(F.lit(1)).alias("plays"), pass_ratio().alias("pass_ratio"),
                 mean_finite("epa").alias("mean_epa")))


def play_call_success_rates(current: DataFrame) -> DataFrame:
    rows = current.select(X.play_call().alias("call"), X.success_label().alias("success_label"),
                          "yards_gained", "epa").filter(F.col("call").isNotNull())
    return (rows.groupBy("call")
            .agg(F.count(F.lit(1)).alias("plays"),
                 mean_of("success_label").alias("success_rate"),
                 mean_of("yards_gained").alias("mean_yards"),
                 mean_finite("epa").alias("mean_epa")))
