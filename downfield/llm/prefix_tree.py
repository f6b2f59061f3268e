"""The tree of all conversation beginnings, with counts for every node.

Whole-sequence collapse: identical conversations become one weighted sequence
with the list of conversations that end there. Only one conversation of each
sequence is then followed turn by turn; an anti-join drops the sequences that
others continue, which leaves the leaves, and the weighted prefixes are added
up per node. A node is known by a 128-bit hash of its turns, so no text is
moved once the turns are hashed.

Sums over subtrees need no walk through the tree. Each node belongs to the
smallest conversation through it, so what a conversation owns is the end of
its path, and its share in the subtree of any node on the path is a difference
of two running word counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.common import split_words, stored

MANY_CHILDREN = 100_000     # parents with more are sent to their children, not shuffled
IDS_TOGETHER = 50_000       # conversation ids joined into one text before hashing


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name (``conv_id``) conversations without turns too.
    Turns are in order of ``turn``, null first; equal ones follow their role
    and a hash of their text. Null roles and texts count as empty, repeated
    rows as repeated turns, rows without a conv_id are left out.

    Returns conv_id (the smallest conversation that begins so), depth (turns;
    0 is the root), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves, saved_tokens (words that would be stored once instead of once a
    conversation, in the whole subtree), ends_sha256 (of the ids of the
    conversations that end there, ascending, joined by commas). Without any
    conversation there is no root.
    """
    steps = stored(_steps(turns), "conversation-steps")
    ends = steps.where("last").select("conv_id", "node", F.col("words_to").alias("total"))
    if conversations is not None:
        turnless = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            ends.select("conv_id"), on="conv_id", how="left_anti")
        ends = ends.unionByName(turnless.select("conv_id", _root().alias("node"),
                                                F.lit(0).cast("long").alias("total")))
    ends = stored(ends, "conversation-ends")
    sequences = stored(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.min("total").alias("total")),
        "distinct-conversations")

    nodes, paths = _paths(steps, sequences)
    nodes = stored(nodes, "tree-of-beginnings")
    leaves = sequences.join(nodes.where("continued"), on="node", how="left_anti") \
        .select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.min("words_before").alias("owned_from"))
    shares = (sequences.select("conv_id", "total").join(leaves, on="conv_id", how="left")
              .join(owned, on="conv_id", how="left"))
    repeated = F.col("n") * (F.col("total") - F.col("words_before"))
    once = F.col("total") - F.greatest(F.coalesce("owned_from", "total"), "words_before")
    sums = paths.join(shares, on="conv_id").groupBy("node").agg(
        F.count("leaf").alias("n_leaves"), F.sum(repeated - once).alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    whole = stored(nodes.join(sums, on="node").join(children, on="node", how="left")
                   .join(_id_digests(ends), on="node", how="left"), "counted-beginnings")
    return _with_parents(whole).select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn with its place and the node it leads to. A node's hash
    combines the hashes of its turns, each taken together with its place."""
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")
    ).select("conv_id", "turn", "role", F.xxhash64(F.lit(1), "role", "text").alias("a"),
             F.xxhash64(F.lit(2), "text", "role").alias("b"),
             F.size(split_words(F.col("text"))).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = hashed.select(
        "conv_id", "words", "turn", "role", "a", "b",
        F.row_number().over(order).cast("long").alias("depth"),
        F.lead("conv_id").over(order).isNull().alias("last"))
    own = {c: F.xxhash64(F.lit(3), "depth", c) for c in ("a", "b")}
    upto = (Window.partitionBy("conv_id").orderBy("depth")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    node = {c: F.bit_xor(c).over(upto) for c in ("a", "b")}
    return (placed.withColumns(own)
            .select("conv_id", "depth", "last", "words", "a", "b",
                    F.struct(node["a"].alias("a"), node["b"].alias("b")).alias("node"),
                    F.sum("words").over(upto).alias("words_to"))
            .select("conv_id", "depth", "last", "node", "words_to",
                    F.struct(F.col("node.a").bitwiseXOR(F.col("a")).alias("a"),
                             F.col("node.b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
                    (F.col("words_to") - F.col("words")).alias("words_before")))


def _paths(steps: DataFrame, sequences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes, and the weighted steps from the root along one conversation
    of each sequence."""
    root = sequences.select(
        "conv_id", "n", F.lit(0).cast("long").alias("depth"), (F.col("node") == _root()).alias("last"),
        _root().alias("node"), _root().alias("parent"), F.lit(0).cast("long").alias("words_before"))
    paths = stored(steps.join(sequences.select("conv_id", "n"), on="conv_id").drop("words_to")
                   .unionByName(root), "weighted-steps")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.min("words_before").alias("words_before"),
        F.sum("n").alias("n_convs"), F.max(~F.col("last")).alias("continued"))
    return nodes, paths.select("conv_id", "n", "node", "words_before")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. A parent with very many children would draw
    them all into one task of a shuffled join. There is at most one such parent
    in ``MANY_CHILDREN`` nodes, so these few are broadcast."""
    many = F.coalesce("n_children", F.lit(0)) > MANY_CHILDREN
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           many.alias("many"))
    below = nodes.where("depth > 0").withColumn("row", F.struct("*")).select("row", "parent")
    heavy = F.broadcast(parents.where("many"))
    found = below.join(heavy, on="parent").unionByName(
        below.join(heavy, on="parent", how="left_anti").join(parents.where("not many"), on="parent"))
    return found.select("row.*", "parent_conv_id").unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node where conversations end. Ids are joined
    in many tasks first, even those of one node; the hash then reads the joined
    texts one after the other and never holds a whole list."""
    flat = ends.select("node.a", "node.b", "conv_id")
    joined = (flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
              .mapInPandas(_join_ids, "a long, b long, first long, ids string"))
    return (joined.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInPandas(_hash_ids, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _join_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for (a, b), ids in batch.groupby(["a", "b"], sort=False)["conv_id"]:
            for at in range(0, len(ids), IDS_TOGETHER):
                some = ids.iloc[at:at + IDS_TOGETHER].tolist()
                rows.append((a, b, some[0], ",".join(map(str, some))))
        yield pd.DataFrame(rows, columns=["a", "b", "first", "ids"])


def _hash_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest = None, hashlib.sha256()
    columns = ["a", "b", "ends_sha256"]
    for batch in batches:
        rows = []
        for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
            if key == (a, b):
                digest.update(b",")
            else:
                if key:
                    rows.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(rows, columns=columns)
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=columns)
