"""Streaming jobs over the tables folder, each run to completion and then
started once more from its saved progress (which must add nothing)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from downfield.functions.columns import PLAY_VIEW
from downfield.plans.modeling import trained_play_call_model
from downfield.session import run_dir
from downfield.sources import current_table, tables
from downfield.streaming import jobs


def _plays_source(spark: SparkSession, tables_dir: str):
    path = tables.table_path(tables_dir, "plays")
    return path, spark.read.parquet(path).schema


def restart_play_ingest(spark: SparkSession, tables_dir: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the play feed to a table through a restartable stream."""
    work = work or run_dir(spark, "restart_play_ingest")
    source, schema = _plays_source(spark, tables_dir)
    target = posixpath.join(work, "plays")
    for _ in range(2):
        jobs.append_stream(spark, source, schema, target, posixpath.join(work, "checkpoint"),
                           max_files_per_trigger)
    return spark.read.schema(schema).parquet(target).select(*PLAY_VIEW)


def _maintain(spark: SparkSession, tables_dir: str, work: str, derived: dict[str, str]):
    source, schema = _plays_source(spark, tables_dir)
    table = posixpath.join(work, "current_plays")
    for _ in range(2):
        jobs.maintain_current(spark, source, schema, table, posixpath.join(work, "checkpoint"),
                              derived)
    return table, schema


def stream_latest_plays(spark: SparkSession, tables_dir: str,
                        work: str | None = None) -> DataFrame:
    """The current play table maintained from the delivery stream."""
    work = work or run_dir(spark, "stream_latest_plays")
    table, schema = _maintain(spark, tables_dir, work, {})
    return current_table.read_current(spark, table, schema).select(*PLAY_VIEW)


def stream_team_tendencies(spark: SparkSession, tables_dir: str,
                           work: str | None = None) -> DataFrame:
    """Per-offence, per-season tendencies kept current as versions stream in."""
    work = work or run_dir(spark, "stream_team_tendencies")
    partials = posixpath.join(work, "team_partials")
    _maintain(spark, tables_dir, work, {"team_partials": partials})
    return jobs.read_team_tendencies(spark, partials)


def stream_game_scoreboard(spark: SparkSession, tables_dir: str,
                           work: str | None = None) -> DataFrame:
    """Each game's latest known score and play count, kept current."""
    work = work or run_dir(spark, "stream_game_scoreboard")
    board = posixpath.join(work, "scoreboard")
    _maintain(spark, tables_dir, work, {"scoreboard": board})
    return jobs.read_scoreboard(spark, board)


def stream_score_situations(spark: SparkSession, tables_dir: str, max_depth: int = 10,
                            work: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score scoring requests as they stream in, each case exactly once."""
    work = work or run_dir(spark, "stream_score_situations")
    trained = trained_play_call_model(spark, tables_dir, max_depth, model_dir)
    source = tables.table_path(tables_dir, "situations")
    schema = spark.read.parquet(source).schema
    target = posixpath.join(work, "scores")
    for _ in range(2):
        jobs.score_stream(spark, source, schema, trained, target,
                          posixpath.join(work, "checkpoint"))
    return spark.read.parquet(target).select("case_id", "predicted_call", "p_pass", "p_run")
