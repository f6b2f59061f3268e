"""Near-duplicate groups against comparing every pair of documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from downfield.llm import near_duplicates as near_duplicates_module
from downfield.llm.common import stored
from downfield.llm.near_duplicates import TOKENS, _children, near_duplicates
from downfield.llm.queries import duplicate_documents
from tests.conftest import tables_dir


def shingle_set(text):
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = defaultdict(list)
    for i, own in enumerate(sets):
        common = Counter(j for s in own for j in seen[s])
        for j, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[j]) - n):
                parent[find(i)] = find(j)
        for s in own:
            seen[s].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((d, len(s), least[find(i)], d == least[find(i)])
                  for i, ((d, _), s) in enumerate(zip(rows, sets)))


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_matches_brute_force_on_tables(spark):
    for name in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(tables_dir(name) + "/documents.parquet")
                .select("doc_id", "text").collect()]
        assert result(duplicate_documents(spark, tables_dir(name))) == brute_force(rows)


def test_large_group_of_edited_copies(spark, monkeypatch):
    """A node larger than the limit branches and still ends up connected."""
    monkeypatch.setattr("downfield.llm.near_duplicates.NODE_CLASSES", 500)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(2500):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(df).collect()} == {0}


def test_similar_pairs_stay_together_at_any_depth(spark):
    """Of pairs that share 24 of 32 tokens, two thirds still meet in a tree
    after eight levels."""
    rng = np.random.default_rng(1)
    own = rng.integers(0, 1 << 32, (2, 1000, TOKENS), dtype=np.uint32)
    own[1] = np.where(rng.permuted(np.tile(np.arange(TOKENS) < 24, (1000, 1)), axis=1), *own)
    classes = spark.createDataFrame([(i + 1000 * k, 1, own[k, i].tobytes()) for k in (0, 1)
                                     for i in range(1000)], "class long, n long, sketch binary")
    pair = F.col("class") % 1000
    nodes = classes.withColumn("node", F.xxhash64(pair))
    for _ in range(8):
        met = _children(nodes, 2).groupBy("node", pair.alias("pair")) \
            .agg(F.collect_list("class").alias("both")).where("size(both) > 1")
        nodes = stored(met.select("node", F.explode("both").alias("class"))
                       .join(classes, on="class"), "pair-nodes")
    assert nodes.select(pair).distinct().count() > 600


def test_pairs_inside_a_large_template(spark, monkeypatch):
    """Texts share 60% with all others; each is similar to a single one. Nodes
    that may not branch further are still compared as a whole."""
    monkeypatch.setattr("downfield.llm.near_duplicates.NODE_CLASSES", 40)
    monkeypatch.setattr("downfield.llm.near_duplicates.LEVELS", 1)
    template = [f"t{i}" for i in range(70)]
    rows = [(i, " ".join(template + [f"p{i // 2}x{j}" for j in range(10)]
                         + [f"o{i}x{j}" for j in range(12)])) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(df).collect()}
    assert found == {i: i - i % 2 for i in range(200)}


def test_odd_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(60_000))
    rows = [(5, "One two THREE"), (3, "one  two\tthree "), (9, None), (8, ""), (7, " \n"),
            (6, "one two"), (4, long_text), (2, long_text + " more"), (1, "y" * 3_000_000),
            (3, "one  two\tthree ")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows],
                               "doc_id long, text string, class string, kept int")
    assert result(near_duplicates(df)) == brute_force(rows)
    orphan = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert result(near_duplicates(orphan)) == [(None, 1, None, True)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_groups_larger_than_a_slice(monkeypatch):
    """Full sets are compared slice by slice, with the links of brute force."""
    monkeypatch.setattr(near_duplicates_module, "SLICE_SHINGLES", 50)
    rng = np.random.default_rng(2)
    sets = []
    for i in range(60):
        base = np.arange(40, dtype=np.uint64) + np.uint64(1000 * (i % 7))
        base[rng.integers(0, 40, i % 9)] = rng.integers(1 << 40, 1 << 50, i % 9)
        sets.append(np.unique(np.append(base, np.arange(60000, 60000 + 90 * (i == 5), dtype=np.uint64))))
    frame = pd.DataFrame({"group": 1, "class": range(60), "shingles": [s.tobytes() for s in sets]})
    links = pd.concat(near_duplicates_module._compare([frame.iloc[:11], frame.iloc[11:]], 75))
    expected, found = list(range(60)), list(range(60))

    def merge(label, a, b):
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label[:] = [new if x == old else x for x in label]

    for i in range(60):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                merge(expected, i, j)
    for a, b in links.itertuples(index=False):
        merge(found, a, b)
    assert found == expected and 7 < len(set(found)) < 60
