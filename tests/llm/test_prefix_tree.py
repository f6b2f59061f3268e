"""The conversation tree against one built turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from downfield.llm.prefix_tree import prefix_tree
from tests.conftest import tables_dir

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]


def brute_force(rows, turnless=()):
    own = defaultdict(list, {c: [] for c in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(set)
    whole = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in own.items()}
    for conv_id, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(conv_id)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * words
    out = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == path)
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                    children.get(path, 0), leaves[path], saved[path],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def result(df, conversations=None):
    return sorted((tuple(r) for r in prefix_tree(df, conversations).select(COLUMNS).collect()), key=str)


def test_tables(spark):
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(tables_dir(name) + "/conversations.parquet")
        # Short texts make beginnings that conversations share.
        df = df.groupBy("conv_id", "turn").agg(
            F.min("role").alias("role"), F.min(F.substring("text", 1, 1)).alias("text"))
        assert result(df) == brute_force([tuple(r) for r in df.collect()])


def test_shared_repeated_and_empty_conversations(spark, monkeypatch):
    """Made-up turns; every conversation draws from few texts."""
    monkeypatch.setattr("downfield.llm.prefix_tree.MANY_CHILDREN", 3)
    monkeypatch.setattr("downfield.llm.prefix_tree.IDS_TOGETHER", 4)
    draw = random.Random(2)
    texts = ["yes", "no no", "", None, "a b\tc  ", "long " * 5000]
    rows = [(c, t, draw.choice(["user", None]), draw.choice(texts))
            for c in range(300) for t in range(draw.choice([0, 1, 2, 3, 5]))]
    rows += [(400 + c, None, "user", "same") for c in range(50)]
    rows += [(500, 1, "user", "twice"), (500, 1, "user", "twice"), (None, 1, "user", "lost")]
    df = spark.createDataFrame(rows, SCHEMA)
    convs = spark.createDataFrame([(c,) for c in [*range(300), None, 7]], "conv_id long")
    crowded = df.withColumns({"node": F.lit(1), "depth": F.lit("x"), "words": F.lit(None)})
    assert result(crowded, convs) == brute_force(rows, range(300))


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert result(empty) == []
    convs = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert result(empty, convs) == brute_force([], (3, 12))
