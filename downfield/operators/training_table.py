"""Every run and pass with all that was known before the snap, and its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY, MODEL_FEATURES, PRE_SNAP_CONTEXT
from downfield.operators import game_flow

DRIVE_CONTEXT = ["drive_play_count", "drive_net_yards", "drive_start_yardline",
                 "drive_elapsed_seconds"]
TEAM_EPA = ["home_rush_epa", "home_pass_epa", "away_rush_epa", "away_pass_epa"]


def training_rows(current: DataFrame, participation: DataFrame, tasks: int) -> DataFrame:
    """One row per run or pass of ``current``; missing values stay null.

    Personnel is joined on the play key, by which the current plays are
    already partitioned. All windows then run on one more exchange by game:
    drives and series lie within a game, so they need no exchange of their own.
    Every window sorts whole rows in memory, so that exchange has ``tasks`` parts.
    Drive context is null for plays without a drive or an offence. If the
    personnel feed repeats a play, its smallest entry counts.
    """
    personnel = participation.groupBy(F.col("nflverse_game_id").alias("game_id"), "play_id").agg(
        F.min("offense_personnel").alias("offense_personnel"))
    plays = (current.join(personnel, on=KEY, how="left").repartition(tasks, "game_id")
             .withColumn("_drive", F.when(F.col("posteam").isNotNull(), F.col("drive"))))
    context = {name: F.when(F.col("_drive").isNotNull(), value)
               for name, value in game_flow.drive_context_columns("_drive").items()}
    series, success_rate = game_flow.series_success_rate()
    rows = plays.withColumns(context | game_flow.team_epa_columns()).filter(X.is_run_or_pass())
    for name, value in series.items():
        rows = rows.withColumn(name, value)
    return rows.select(
        *KEY, *MODEL_FEATURES, *PRE_SNAP_CONTEXT, *DRIVE_CONTEXT,
        success_rate.alias("series_success_rate"), *TEAM_EPA, "offense_personnel", "play_type",
        X.play_call().alias("call"), "yards_gained", X.success_label().alias("success_label"))
