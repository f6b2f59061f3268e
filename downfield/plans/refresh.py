"""The daily refresh: every step of the pipeline in order, incrementally."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.models import play_call as PC
from downfield.operators import cleaning
from downfield.operators.quality import situation_problems
from downfield.plans import loading
from downfield.plans.modeling import trained_play_call_model
from downfield.session import dataset_dir
from downfield.sources import current_table, tables
from downfield.sources.csv_files import write_csv
from downfield.streaming import jobs


def nightly_refresh(spark: SparkSession, tables_dir: str, root: str | None = None,
                    max_depth: int = 10) -> DataFrame:
    """Run the daily refresh against the persistent tables under ``root``.

    1. New play deliveries are merged into the current play table by the
       restartable stream (only files not seen by earlier runs are read).
    2. The side feeds are reloaded for every season they hold; only those
       season partitions are replaced.
    3. Decision plays are cleaned and written as CSV.
    4. The play-call forest is retrained and saved (only when the play files
       changed since the model in the store was trained).
    5. Scoring requests that pass validation are scored with the new model.

    Returns one row per step with the rows it produced and where they went.
    """
    root = root or dataset_dir(spark, "nightly", tables_dir)
    steps: list[tuple[str, DataFrame, str]] = []

    plays_path = tables.table_path(tables_dir, "plays")
    schema = spark.read.parquet(plays_path).schema
    current = posixpath.join(root, "current_plays")
    jobs.maintain_current(spark, plays_path, schema, current,
                          posixpath.join(root, "checkpoints", "current_plays"))
    steps.append(("merge_plays", current_table.read_current(spark, current, schema), current))

    def seasons_of(df: DataFrame, col) -> list[int]:
        return [r[0] for r in df.select(col.alias("s")).distinct().collect() if r[0] is not None]

    part = tables.participation(spark, tables_dir)
    snaps = tables.snap_counts(spark, tables_dir)
    ngs = tables.nextgen_stats(spark, tables_dir)
    feeds = [
        ("ingest_participation", loading.ingest_participation,
         seasons_of(part, loading.participation_season()), {}),
        ("ingest_snap_counts", loading.ingest_snap_counts,
         seasons_of(snaps, F.col("season")), {}),
    ]
    for name, fn, seasons, kw in feeds:
        target = posixpath.join(root, "tables", name.removeprefix("ingest_"))
        steps.append((name, fn(spark, tables_dir, seasons=seasons, target=target, **kw), target))
    for stat_type in ("passing", "rushing", "receiving"):
        target = posixpath.join(root, "tables", "nextgen_stats")
        seasons = seasons_of(ngs.filter(F.col("stat_type") == stat_type), F.col("season"))
        steps.append((f"ingest_nextgen_{stat_type}",
                      loading.ingest_nextgen_stats(spark, tables_dir, stat_type=stat_type,
                                                   seasons=seasons, target=target), target))

    cleaned_path = posixpath.join(root, "cleaned", "plays_cleaned.csv")
    cleaned = cleaning.clean_decisions(tables.plays(spark, tables_dir))
    write_csv(cleaned, cleaned_path)
    steps.append(("clean_decisions", cleaned, cleaned_path))

    # Retrain on new plays; the model store keys models by a fingerprint of
    # the play files, so an unchanged feed reuses the model it already has.
    trained = trained_play_call_model(spark, tables_dir, max_depth)

    situations = tables.situations(spark, tables_dir)
    problems = situation_problems(situations, tables.teams(spark, tables_dir))
    accepted = situations.join(problems.select("case_id").distinct(), "case_id", "left_anti")
    scores_path = posixpath.join(root, "scores")
    PC.score_situations(trained, accepted).write.mode("overwrite").parquet(scores_path)
    steps.append(("score_situations", spark.read.parquet(scores_path), scores_path))

    summary = None
    for name, df, path in steps:
        if "rows" in df.columns and name.startswith("ingest"):
            counted = df.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
        else:
            counted = df.agg(F.count(F.lit(1)).alias("rows"))
        row = counted.select(F.lit(name).alias("step"), "rows", F.lit(path).alias("path"))
        summary = row if summary is None else summary.unionByName(row)
    return summary
