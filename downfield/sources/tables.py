"""Loading the league tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` (a file or a
folder of parts) under a tables folder. Reads are lazy; Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["plays", "participation", "play_results", "snap_counts", "nextgen_stats",
          "situations", "pbp_csv_lines", "teams"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "participation")


def play_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_results")


def snap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snap_counts")


def nextgen_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nextgen_stats")


def situations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "situations")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pbp_csv_lines")


def teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams")
