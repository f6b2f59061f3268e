"""Season-partitioned tables that reload only the partitions they are given.

Writes use dynamic partition overwrite: the partitions present in the
written rows are replaced, every other partition stays as it was, and
reloading the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The path as its file system knows it, and that file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _located(spark, path)
    return fs.exists(p)


def finished_copy(spark: SparkSession, folder: str) -> str | None:
    """A dataset directly inside ``folder`` whose write finished, if any."""
    p, fs = _located(spark, folder)
    found = [s.getPath().toString() for s in fs.listStatus(p)] if fs.exists(p) else []
    return next((f for f in sorted(found) if exists(spark, f"{f}/_SUCCESS")), None)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a dataset that the caller wrote itself in this run."""
    p, fs = _located(spark, path)
    fs.delete(p, True)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it holds.

    Rows are rebalanced on the partition columns first, so each partition is
    written as few files by few tasks; adaptive execution splits a partition
    that holds an outsized share of the rows instead of sending it to one
    task.
    """
    replace_gathered(df.hint("rebalance", *partition_by), path, partition_by)


def replace_gathered(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """The same for rows that already lie together by partition: no shuffle."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
