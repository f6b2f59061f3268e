"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with files that outlive any executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Array of the words between runs of separators; empty for null. Matching
    the words themselves takes time with the square of a text's length."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: crc32 of its id as text, modulo
    ``folds``. A null id counts as an empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % F.lit(folds)


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) that depends only on the seed and the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def join_checked(left: DataFrame, right: DataFrame, on: str | list[str], how: str,
                 right_rows: int, most_rows: int) -> DataFrame:
    """Join, broadcasting ``right`` only while it has at most ``most_rows``
    rows; beyond that Spark shuffles both sides."""
    if right_rows <= most_rows:
        right = F.broadcast(right)
    return left.join(right, on=on, how=how)


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches of a partition sorted by ``key`` so that no group of
    equal keys is cut in two. A frame may hold many groups."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(changes):
            yield pd.concat([*held, batch.iloc[:changes[-1]]], ignore_index=True)
            held = [batch.iloc[changes[-1]:]]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, then the total length."""
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate([[0], changes, [len(keys)]])
