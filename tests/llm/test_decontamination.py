"""Benchmark passages in documents against a plain search."""

import hashlib
import re

from downfield.llm.decontamination import contaminated
from downfield.llm.queries import benchmark_passages
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if items_here := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_matches_plain_search_on_tables(spark):
    for name in ("sf0.01", "odd"):
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables_dir(name)}/{t}.parquet")
                        .select(k, "text").collect()]
                       for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
        found = result(benchmark_passages(spark, tables_dir(name)))
        assert found == brute_force(docs, items)
        assert any(r[-1] for r in found)


def test_odd_rows(spark):
    ten = "Alpha beta gamma delta epsilon zeta eta theta iota kappa"
    items = [(1, ten), (2, ten + " lambda"), (10, "the"), (3, "ÉCOLE d'été"), (4, None), (5, "?!"),
             (2, ten + " lambda")]
    docs = [(1, ten.upper() + "... LAMBDA"), (2, "the x the"), (3, "école d'été"),
            (4, "ÉCOLE, D été"), (5, None), (6, ""), (7, ten[:-5]), (1, ten), (1, ten),
            (None, "a " * 50_000 + ten + " the"), (8, "x" * 500_000)]
    doc_df = spark.createDataFrame([(*d, 0, "z") for d in docs],
                                   "doc_id long, text string, words int, window string")
    item_df = spark.createDataFrame(items, "item_id long, text string")
    assert result(contaminated(doc_df, item_df)) == brute_force(docs, items)
    assert result(contaminated(doc_df, item_df.limit(0))) == brute_force(docs, [])
    assert contaminated(doc_df.limit(0), item_df).count() == 0
