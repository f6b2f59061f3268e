"""The current play table kept as a partitioned Parquet table, with merges.

The table holds one row per (game_id, play_id), every play column, and is
partitioned by season and game_date. Merging a batch of delivered versions
touches only the partitions that the plays of the batch are in or move to:
their rows are read (partition pruning), combined with the batch, reduced to
the latest version per play and written back with dynamic partition
overwrite. The merge is idempotent and order-free (the greatest feed_ts wins),
so re-running a batch after a failure, or merging batches in any order, gives
the same table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downfield.functions.columns import KEY
from downfield.sources.partitioned import exists, finished_copy, remove
from downfield.sources.partitioned import replace_gathered as replace_partitions

PARTITIONS = ["season", "game_date"]


def _ordered(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table back with the play schema (partition values keep their
    play types, e.g. game_date stays text)."""
    return _ordered(spark.read.schema(schema).parquet(path), schema)


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, staging: str,
                derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Merge one batch of delivered play versions into the table at ``path``.

    ``derived`` maps the paths of tables with the same partitions to the functions
    that make them from current plays; their partitions follow the table's.

    ``staging`` is a folder for this batch alone. The new partitions are
    complete there before any table changes. Replacing partitions is not
    atomic, so a run that stops partway can leave some of them missing; merging
    the batch again then finishes from the staged copy, which has all their
    rows. A merge removes its own copy once the table holds it.
    """
    staged = finished_copy(spark, staging)
    made_here = staged is None
    if made_here:
        touched = _touched(spark, path, batch)
        if not touched:
            return
        staged = posixpath.join(staging, uuid.uuid4().hex)
        _merged(spark, path, batch, touched).write.parquet(staged)
    rows = spark.read.schema(batch.schema).parquet(staged)
    if not made_here:
        touched = _touched(spark, path, rows)
    left = touched - _partitions(rows)
    for target, make in (derived or {}).items():
        replace_partitions(make(rows).hint("rebalance", *PARTITIONS), target, PARTITIONS)
        _empty(spark, target, left)
    replace_partitions(rows, path, PARTITIONS)
    # Last, since a merge that is done again finds these by the plays in them.
    _empty(spark, path, left)
    if made_here:
        remove(spark, staged)


def _partitions(rows: DataFrame) -> set[tuple]:
    return {tuple(r) for r in rows.select(*PARTITIONS).distinct().collect()}


def _touched(spark: SparkSession, path: str, plays: DataFrame) -> set[tuple]:
    """Where these plays belong, and where the table holds them now: a correction
    can move a game to another day. Only the table's keys are read."""
    places = plays.select(*PARTITIONS)
    if exists(spark, path):
        held = read_current(spark, path, plays.schema).select(*KEY, *PARTITIONS)
        held = held.join(plays.select(*KEY), on=KEY, how="left_semi")
        places = places.unionByName(held.select(*PARTITIONS))
    return _partitions(places)


def _merged(spark: SparkSession, path: str, batch: DataFrame, touched: set[tuple]) -> DataFrame:
    """All rows of the partitions ``touched``, once ``batch`` is merged, gathered by
    partition.

    Whole rows are shuffled once, to their partition, where the latest version of
    each play is kept. Plays with versions in several partitions are found from
    the keys alone, and only their latest place counts.
    """
    versions = batch
    if exists(spark, path):
        seasons, dates = (sorted(set(values)) for values in zip(*touched))
        versions = read_current(spark, path, batch.schema).filter(
            F.col("season").isin(seasons) & F.col("game_date").isin(dates)).unionByName(batch)
    place = F.struct(*PARTITIONS)
    moved = (versions.groupBy(*KEY)
             .agg(F.max_by(place, "feed_ts").alias("_place"), F.min(place).alias("_first"),
                  F.max(place).alias("_last"))
             .filter(F.col("_first") != F.col("_last")).select(*KEY, "_place"))
    if not moved.isEmpty():
        versions = versions.join(moved, on=KEY, how="left").filter(
            F.col("_place").isNull() | (F.col("_place") == place)).drop("_place")
    latest = Window.partitionBy(*PARTITIONS, *KEY).orderBy(F.desc("feed_ts"))
    return (versions.repartition(*PARTITIONS).withColumn("_version", F.row_number().over(latest))
            .filter(F.col("_version") == 1).drop("_version"))


def _empty(spark: SparkSession, path: str, partitions: set[tuple]) -> None:
    """Overwrite partitions whose plays have all moved away with no rows."""
    for values in sorted(partitions):
        folder = posixpath.join(path, *[f"{c}={v}" for c, v in zip(PARTITIONS, values)])
        if exists(spark, folder):
            schema = spark.read.parquet(folder).schema
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)
