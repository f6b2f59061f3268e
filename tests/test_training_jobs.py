"""The training table, the exact split, call suggestions and the backtest."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from downfield.functions.columns import KEY, MODEL_FEATURES
from downfield.models import features as FE
from downfield.operators.current import current_plays
from downfield.sources import tables
from tests.conftest import tables_dir


def by_key(df):
    return {(r["game_id"], r["play_id"]): r for r in df.collect()}


def test_exact_split_takes_a_rounded_up_share_in_any_partitioning(spark):
    for n in (0, 1, 4, 5, 6, 1001):
        rows = spark.range(n).select(F.concat(F.lit("g"), F.col("id") % 7).alias("game_id"),
                                     F.col("id").alias("play_id"))
        found = []
        for shuffled in (rows, rows.repartition(13), rows.orderBy(F.desc("play_id")).coalesce(1)):
            side = FE.exact_split_side(shuffled, KEY)
            found.append({r["play_id"] for r in shuffled.filter(side == "test").collect()})
        assert found[0] == found[1] == found[2] and len(found[0]) == -(-n // 5)
        assert n < 1000 or max(found[0]) > 900


def test_labels_in_a_table_of_their_own(spark):
    folder = tables_dir("odd")
    whole = current_plays(tables.plays(spark, folder)).select(*KEY, *MODEL_FEATURES, "run_location")
    features, labels = whole.drop("run_location"), whole.select(*KEY, "run_location")
    labels = labels.unionByName(labels).unionByName(
        spark.createDataFrame([("elsewhere", 1, "left")], labels.schema))
    keys = FE.complete_keys(features, labels, KEY, "run_location")
    kept = FE.keep_keys(features, keys, KEY)
    one_frame = whole.filter(FE.complete_numerics() & F.col("run_location").isNotNull())
    assert sorted(map(str, kept.collect())) == sorted(map(str, one_frame.drop("run_location").collect()))
