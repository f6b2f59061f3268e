"""Streaming jobs: append-only ingest, the maintained current play table,
derived per-game and per-team tables, and situation scoring.

Each job runs until the source is drained (``availableNow`` trigger) and
can be started again at any time with the same checkpoint folder.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downfield.functions import expressions as X
from downfield.models import play_call as PC
from downfield.sources import current_table
from downfield.streaming.sources import read_stream

PARTITIONS = current_table.PARTITIONS


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(spark: SparkSession, source: str, schema: StructType, target: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append every source row to ``target`` exactly once.

    Spark's file sink records each batch in its own log, so a stop and
    restart neither loses nor repeats rows; repeats present in the source
    stay separate rows.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.format("parquet")
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start(target))


def scoreboard_from(current: DataFrame) -> DataFrame:
    """Per game: plays, the last play with both scores, and the home and
    away score on it."""
    scored = F.col("posteam").isNotNull() & F.col("posteam_score").isNotNull() \
        & F.col("defteam_score").isNotNull()
    home_is_off = F.col("posteam") == F.col("home_team")
    last = F.max_by(F.struct(
        F.col("play_id").alias("id"),
        F.when(home_is_off, F.col("posteam_score")).otherwise(F.col("defteam_score")).alias("h"),
        F.when(home_is_off, F.col("defteam_score")).otherwise(F.col("posteam_score")).alias("a")),
        F.when(scored, F.col("play_id")))
    return (current.groupBy(*PARTITIONS, "game_id")
            .agg(F.countDistinct("play_id").alias("plays"), last.alias("_last"))
            .select(*PARTITIONS, "game_id", "plays",
                    F.col("_last.id").alias("last_play_id"),
                    F.col("_last.h").alias("home_score"), F.col("_last.a").alias("away_score")))


def team_partials_from(current: DataFrame) -> DataFrame:
    """Additive per-team sums of one partition's run and pass plays."""
    rows = current.filter(X.is_run_or_pass() & F.col("posteam").isNotNull())
    return rows.groupBy(*PARTITIONS, "posteam").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("play_type") == "pass").alias("passes"),
        F.sum(F.col("success").cast("double")).alias("success_sum"),
        F.count("success").alias("success_n"),
        F.sum(F.col("yards_gained").cast("double")).alias("yards_sum"),
        F.count("yards_gained").alias("yards_n"),
        F.sum(X.finite("epa")).alias("epa_sum"),
        F.count(X.finite("epa")).alias("epa_n"))


DERIVED = {"scoreboard": scoreboard_from, "team_partials": team_partials_from}


def maintain_current(spark: SparkSession, source: str, schema: StructType, table: str,
                     checkpoint: str, derived: dict[str, str] | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Keep the current play table (and tables derived from it) up to date.

    Each micro-batch is merged into the table (latest feed_ts wins; late rows
    are never dropped). Derived tables named in ``derived`` (name -> path,
    names from ``DERIVED``) change in exactly the same season and game-date
    partitions. Every write replaces whole partitions with a value computed
    from the merged state, so a replayed batch changes nothing.
    """
    progress = posixpath.join(checkpoint, "progress")
    follow = {path: DERIVED[name] for name, path in (derived or {}).items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Batches are numbered from 0 again if the progress folder is lost, but
        # the stream then has a new id and takes no earlier copy for its own.
        stream_id = json.loads(spark.read.text(posixpath.join(progress, "metadata")).first()[0])["id"]
        staging = posixpath.join(checkpoint, "_staging", stream_id, str(batch_id))
        current_table.merge_batch(spark, table, batch, staging, follow)

    stream = read_stream(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", progress)
         .trigger(availableNow=True)
         .start())


def read_scoreboard(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("game_id", "plays", "last_play_id",
                                           "home_score", "away_score")


def read_team_tendencies(spark: SparkSession, path: str) -> DataFrame:
    """Per offence and season, from the per-partition sums."""
    parts = spark.read.parquet(path)
    totals = parts.groupBy("posteam", "season").agg(
        *[F.sum(c).alias(c) for c in ("plays", "passes", "success_sum", "success_n",
                                      "yards_sum", "yards_n", "epa_sum", "epa_n")])
    return totals.select(
        "posteam", F.col("season").cast("int").alias("season"),
        F.col("plays").cast("bigint").alias("plays"),
        (F.col("passes") / F.col("plays")).alias("pass_ratio"),
        F.try_divide(F.col("success_sum"), F.col("success_n")).alias("success_rate"),
        F.try_divide(F.col("yards_sum"), F.col("yards_n")).alias("mean_yards"),
        F.try_divide(F.col("epa_sum"), F.col("epa_n")).alias("mean_epa"))


def score_stream(spark: SparkSession, source: str, schema: StructType,
                 trained: PC.TrainedModel, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Score scoring requests as they arrive, appending to ``target``.

    Scoring is a stateless map, and the file sink commits each batch once,
    so a restart never scores a case twice.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    scored = PC.score_situations(trained, stream)
    _run(scored.writeStream.format("parquet")
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start(target))
