"""Data-quality jobs: null reports, repeated deliveries and rule checks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY
from downfield.operators import drift, profile, quality
from downfield.operators.current import current_plays
from downfield.session import dataset_dir, run_dir
from downfield.sources import tables
from downfield.sources.partitioned import exists, replace_partitions


def column_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_report(tables.plays(spark, tables_dir))


def profile_play_feed(spark: SparkSession, tables_dir: str,
                      profile_dir: str | None = None) -> DataFrame:
    """Rows, nulls, NaN values and estimated distinct values of every column of
    the play feed, kept up to date file by file.

    Profiles of single files are kept under ``profile_dir``. A run profiles only
    the files that have none yet and returns the sum over all present files.
    """
    store = profile_dir or posixpath.join(dataset_dir(spark, "profiles", tables_dir), "plays")
    files = profile.files_of(spark, tables.table_path(tables_dir, "plays"))
    new = files
    if exists(spark, store):
        new = files.join(spark.read.parquet(store), on=profile.FILE, how="left_anti")
    paths = [r.file_path for r in new.collect()]
    if paths:
        # Spark skips whole files by this condition before it opens them.
        rows = tables.plays(spark, tables_dir).where(F.col("_metadata.file_path").isin(paths))
        profile.file_profiles(rows).write.mode("append").parquet(store)
    return profile.merged_profile(spark.read.parquet(store), files)


def season_drift_report(spark: SparkSession, tables_dir: str,
                        profile_dir: str | None = None) -> DataFrame:
    """How far each season's model inputs and labels have moved from all earlier
    seasons: a model that learnt from those may need another look.

    Profiles of seasons are kept under ``profile_dir``. A run profiles only the
    seasons that got deliveries since theirs was made; a game must not change
    its season.
    """
    store = profile_dir or posixpath.join(dataset_dir(spark, "profiles", tables_dir), "seasons")
    plays = tables.plays(spark, tables_dir)
    delivered = plays.groupBy("season").agg(F.count("*").alias("deliveries"),
                                            F.max("feed_ts").alias("last_delivery"))
    state = delivered.columns
    new = delivered
    if exists(spark, store):
        new = delivered.join(spark.read.parquet(store), on=state, how="left_anti")
    seasons = [r.season for r in new.collect()]
    if seasons:
        rows = current_plays(plays.filter(F.col("season").isin(seasons))).filter(X.is_run_or_pass())
        replace_partitions(drift.season_profiles(rows).join(delivered, on="season"), store, ["season"])
    return drift.season_drift(spark.read.parquet(store).join(delivered, on=state, how="left_semi"))


def duplicate_play_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_play_keys(tables.plays(spark, tables_dir))


def late_play_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_play_corrections(tables.plays(spark, tables_dir))


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(current_plays(tables.plays(spark, tables_dir)))


def quarantine_invalid_plays(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Validate current plays; write clean plays and quarantined plays.

    One job writes both tables as partitions of a single dataset keyed by
    ``status`` (``clean`` or ``quarantine``), so the plays are de-duplicated
    and checked once; quarantined rows carry the names of the rules they
    break. A run replaces both tables, also with nothing. Returns one row per failing play and rule, read from the
    quarantine table just written.
    """
    target = out_dir or run_dir(spark, "quarantine_invalid_plays")
    validated = quality.with_broken_rules(current_plays(tables.plays(spark, tables_dir)))
    status = F.when(F.size("broken_rules") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    (validated.withColumn("status", status)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("status").parquet(target))
    failed = spark.read.parquet(posixpath.join(target, "status=quarantine")) \
        if _has_partition(spark, target, "status=quarantine") else validated.limit(0)
    return quality.rule_failures(failed).select(*KEY, "rule")


def _has_partition(spark: SparkSession, root: str, part: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, part))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def validate_situations(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Check scoring requests; write rejected cases and pass clean ones on.

    Writes ``rejected`` (one row per case and problem) and ``accepted``
    (requests with no problem) under the output folder and returns the
    problems.
    """
    target = out_dir or run_dir(spark, "validate_situations")
    situations = tables.situations(spark, tables_dir)
    problems = quality.situation_problems(situations, tables.teams(spark, tables_dir))
    problems.write.mode("overwrite").parquet(posixpath.join(target, "rejected"))
    rejected = spark.read.parquet(posixpath.join(target, "rejected"))
    accepted = situations.join(rejected.select("case_id").distinct(), "case_id", "left_anti")
    accepted.write.mode("overwrite").parquet(posixpath.join(target, "accepted"))
    return rejected
