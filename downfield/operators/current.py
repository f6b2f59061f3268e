"""The current play table: the latest delivered version of every play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.columns import KEY


def current_plays(plays: DataFrame) -> DataFrame:
    """One row per (game_id, play_id): the row with the greatest feed_ts.

    Rows sharing game_id, play_id and feed_ts are identical copies, so the
    pick among them cannot differ. The plan is one hash shuffle on the play
    key (keys are near-unique, so it cannot skew); Spark adds a partial
    per-partition top-1 before the shuffle, and only the columns the caller
    uses are carried through it.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("feed_ts").desc())
    return (plays.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))
