"""Top-k search against scoring every pair."""

import math

from pyspark.sql import functions as F

from downfield.llm.exact_top_k import integer_vectors, top_k
from downfield.llm.queries import nearest_embeddings
from tests.conftest import tables_dir


def brute_force(rows, k, step):
    vectors = {(i, tuple(math.floor(float(x) * 1024) for x in v)) for i, v in rows
               if i is not None and v is not None
               and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in vectors:
        if q % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_matches_brute_force_on_tables(spark):
    for name in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(tables_dir(name) + "/embeddings.parquet")
                .select("vec_id", "embedding").collect()]
        assert result(nearest_embeddings(spark, tables_dir(name))) == brute_force(rows, 10, 100)


def test_ties_repeats_and_unusable_vectors(spark):
    rows = [(i, [0.5, -0.25, 1.0]) for i in range(40)] + [
        (100, [3.0, 2.0, -1.0]), (100, [3.0, 2.0, -1.0]), (101, None), (102, [1.0, None, 0.0]),
        (103, [float("nan"), 0.0, 0.0]), (104, [float("inf"), 0.0, 0.0]), (None, [1.0, 1.0, 1.0]),
        (200, [0.0, 0.0, 0.0]), (300, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.withColumn("id", F.lit("clash")).withColumn("parts", F.lit(1))
    vectors = integer_vectors(df, F.col("vec_id"), F.col("embedding"), 1024)
    assert result(top_k(vectors, vectors.where("id % 100 = 0"), 10)) == brute_force(rows, 10, 100)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vectors = integer_vectors(df, F.col("vec_id"), F.col("embedding"), 1024)
    assert top_k(vectors, vectors, 10).count() == 0
