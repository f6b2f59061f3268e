"""A quality profile that grows with the files of a table.

Every file gets one row with mergeable counts and distinct-value sketches of
all its columns. A profile of the whole table only adds these up, so a daily
run reads the files that arrived since the last one and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

FILE = ["file_path", "file_modification_time"]


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """Path and modification time of every Parquet file under ``path``. Only
    the folders are listed; no file is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path)
            .select(*[f"_metadata.{c}" for c in FILE]))


def file_profiles(rows: DataFrame) -> DataFrame:
    """One row per file of ``rows``, which must come straight from files:
    ``columns`` holds name, rows, nulls, NaN values and a sketch of the
    distinct values of each column."""
    parts = []
    for field in rows.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        label = field.name.replace("\\", "\\\\").replace("'", "\\'")
        is_double = isinstance(field.dataType, (DoubleType, FloatType))
        nans = f"count_if(isnan({name}))" if is_double else "0L"
        parts.append(f"named_struct('column_name', '{label}', 'row_count', count(1),"
                     f" 'null_count', count_if({name} IS NULL), 'nan_count', {nans},"
                     f" 'sketch', hll_sketch_agg(CAST({name} AS STRING)))")
    return (rows.select("*", F.col("_metadata").alias("_file"))
            .groupBy(*[F.col(f"_file.{c}").alias(c) for c in FILE])
            .agg(F.expr(f"array({', '.join(parts)})").alias("columns")))


def merged_profile(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """Column name, rows, nulls, NaN values and estimated distinct values over
    ``files``. Profiles of files that are gone or were replaced do not count,
    and a file that was profiled twice counts once."""
    return (profiles.dropDuplicates(FILE).join(files, on=FILE, how="left_semi")
            .select(F.inline("columns")).groupBy("column_name").agg(
                *[F.sum(c).alias(c) for c in ("row_count", "null_count", "nan_count")],
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values")))
