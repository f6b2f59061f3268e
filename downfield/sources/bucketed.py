"""Tables stored in buckets by their key, which join without a shuffle.

Two tables with equally many buckets of the same key have matching rows in
buckets of the same number, already sorted. The shuffle is paid once, when a
table is written, and not again by every job that joins it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, table: str, path: str, key: list[str], buckets: int) -> None:
    """Save ``df`` at ``path`` under the catalog name ``table``, replacing it.
    Each bucket is one sorted file."""
    (df.repartition(buckets, *key).write.mode("overwrite").format("parquet")
     .bucketBy(buckets, *key).sortBy(*key).option("path", path).saveAsTable(table))


def join_bucketed(spark: SparkSession, left: str, right: str, key: list[str],
                  how: str = "left") -> DataFrame:
    """Join two tables of equal buckets by merging their sorted files."""
    return spark.table(left).join(spark.table(right).hint("merge"), on=key, how=how)
