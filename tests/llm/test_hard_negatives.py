"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from downfield.llm.hard_negatives import hard_negatives, labelled_vectors, product
from tests.conftest import tables_dir

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, scale=256):
    rows = {(i, label, tuple(math.floor(float(x) * scale) for x in v)) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, label, v in rows:
        if i % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(window, 1)]
    return sorted(out)


def result(df):
    vectors = labelled_vectors(df, F.col("vec_id"), F.col("label"), F.col("embedding"), 256)
    return sorted(tuple(r) for r in hard_negatives(vectors, vectors.where("id % 100 = 0")).collect())


def test_matches_brute_force_on_tables(spark):
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(tables_dir(name) + "/embeddings.parquet")
        df = df.withColumn("label", F.col("vec_id").bitwiseXOR(F.col("label")) % 3)
        expected = brute_force([tuple(r) for r in df.select("vec_id", "label", "embedding").collect()])
        assert expected and result(df) == expected


def test_ties_repeats_unusable_rows_and_other_columns(spark):
    rows = [(i, i % 3, [0.5, 0.25 * (i % 2), 1.0]) for i in range(90)] + [
        (100, 1, [1.0, 2.0, 1.0]), (100, 1, [1.0, 2.0, 1.0]), (101, None, [1.0, 1.0, 1.0]),
        (102, 1, None), (103, 1, [float("nan"), 0.0, 0.0]), (104, 1, [1.0, None, 0.0]),
        (None, 1, [1.0, 1.0, 1.0]), (200, 2, [-1.0, -1.0, -1.0]), (300, 9, [1.0]),
        (400, 2, [0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert result(df.withColumns({"id": F.lit("clash"), "parts": F.lit(1), "score": F.lit(2)})) \
        == brute_force(rows)
    assert result(df.limit(0)) == []


def test_product_is_exact_for_any_shape():
    draw = np.random.default_rng(3)
    for shape in ((1, 1, 1), (33, 64, 70), (67, 35, 129), (256, 64, 999), (5, 300, 40)):
        for most in (300, 2 ** 28):
            a = draw.integers(-most, most, shape[:2])
            b = draw.integers(-most, most, shape[1:])
            assert (product(a, b) == a @ b).all()


def test_tiles_merge(spark, monkeypatch):
    monkeypatch.setattr("downfield.llm.hard_negatives.CANDIDATE_BLOCK", 90)
    monkeypatch.setattr("downfield.llm.hard_negatives.ANCHOR_BLOCK", 3)
    draw = random.Random(5)
    rows = [(i * 20, draw.randrange(4), [draw.random() for _ in range(40)]) for i in range(400)]
    assert result(spark.createDataFrame(rows, SCHEMA)) == brute_force(
        [(i, label, np.float32(v).tolist()) for i, label, v in rows])
