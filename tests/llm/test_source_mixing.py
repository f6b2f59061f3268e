"""Source mixing: targets, budgets and the weighted order."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from downfield.llm.queries import source_mix
from downfield.llm.source_mixing import mix, mixture
from tests.conftest import tables_dir


def expected_targets(sizes):
    """Share everything by weight, cap at three times the size, share again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        open_ = [s for s in order if target[s] < 3 * sizes[s] - 1e-9]
        unit, left = left / sum(weight[s] for s in open_), 0.0
        for s in open_:
            target[s] += unit * weight[s]
            left += max(0.0, target[s] - 3 * sizes[s])
            target[s] = min(target[s], 3 * sizes[s])
    return target


def check(docs, rows):
    """``docs``: doc_id to (source, words); ids are unique."""
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, size in docs.values():
        sizes[source] += size
    targets = expected_targets(sizes)
    assert len(rows) == len(docs)
    for r in rows:
        source, size = docs[r.doc_id]
        assert (r["size"], r.source_size) == (size, sizes[source])
        assert r.target == pytest.approx(targets[source], rel=1e-6, abs=1e-3)
        assert 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1


def test_tables(spark):
    for name in ("sf0.01", "odd"):
        docs = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in
                spark.read.parquet(tables_dir(name) + "/documents.parquet").collect()}
        rows = source_mix(spark, tables_dir(name)).collect()
        check(docs, rows)
        assert sorted(rows) == sorted(source_mix(spark, tables_dir(name)).collect())


def test_small_and_odd_sources(spark):
    docs = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "a " * 5000, "big"),
            (5, "q", None), (6, "r s", ""), (7, "t", "é"), (8, None, "none")]
    df = spark.createDataFrame([(*d, 1.0, 2) for d in docs],
                               "doc_id long, text string, source string, key double, size int")
    check({d: (s, len((t or "").split())) for d, t, s in docs}, mix(df).collect())
    assert mix(df.limit(0)).count() == 0
    assert {r.taken for r in mix(df.where("doc_id in (2, 8)")).collect()} == {0}
    twice = mix(df.union(df)).collect()
    assert len(twice) == 2 * len(docs)


def test_heavier_documents_come_first(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"),
                                  F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    weights = df.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
                        .alias("weight"))
    rows = mix(df, weights).where("source_size > target").collect()
    heavy = sum(r.taken for r in rows if r.doc_id % 2 == 0)
    assert heavy > 1.5 * sum(r.taken for r in rows if r.doc_id % 2)


def test_mixture_holds_whole_texts_near_the_targets(spark):
    """Sources of repeated and of distinct rows; each document has 10 words in
    lines of its own."""
    line = F.concat_ws("\n", *[F.concat(F.lit(f"w{i} "), F.col("id").cast("string")) for i in range(5)])
    df = spark.range(3000).select(
        F.when(F.col("id") < 1000, 7).otherwise(F.col("id")).alias("doc_id"), "id",
        F.when(F.col("id") < 1000, F.lit("one\n" * 10)).otherwise(line).alias("text"),
        (F.col("id") / 1000).cast("int").cast("string").alias("source"))
    mixed = mixture(df).cache()
    texts = {r.id: r.text for r in df.collect()}
    assert all(r.text == texts[r.id] for r in mixed.collect())
    targets = {r.source: r.target for r in mix(df).join(df.select("doc_id", "source"), on="doc_id")
               .select("source", "target").distinct().collect()}
    for r in mixed.groupBy("source").agg(F.sum("mix_words").alias("words")).collect():
        assert abs(r.words - targets[r.source]) < (0.1 * targets[r.source] if r.source == "0" else 10)
