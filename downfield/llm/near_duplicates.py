"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets form a
class, which is compared once. Every class carries a sketch of minwise
tokens. A tree sends a class along a path: at each node one or two of its
minwise tokens are chosen, and classes that share the token meet in the child.
Nodes that are small enough are compared exhaustively, if need be as pairs of
blocks; larger ones branch again. A pair at similarity 0.75 has 1.25 common
children per node on average, so by the theory of branching processes it stays
together in two of three trees at any depth. The 8 trees choose from one
sketch, which some pairs share less of than others, so after eight levels all
of them together miss about one such pair in 150. Every link is confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import group_bounds, join_checked, stored, whole_groups
from downfield.llm.components import connected_components
from downfield.llm.shingles import mix, shingle_sets, text_slices

TOKENS = 32             # minwise tokens in a sketch
TREES = 8
NODE_CLASSES = 2500     # a node up to this size is compared exhaustively
NODE_SHINGLES = 4_000_000
SLICE_SHINGLES = 1 << 18     # compared with one set at a time
FEW = 16                # so few classes are always compared
BLOCKS = 8              # a node up to so many blocks is compared in pairs of them
LEVELS = 8              # what still shares its tokens then is compared in pairs of blocks
BROADCAST_ROWS = 2_000_000

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(docs: DataFrame, similarity_percent: int = 75, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets are similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if 100 * |intersection| >= similarity_percent *
    |union|. Returns one row per input row: doc_id, n_shingles,
    component_id (smallest doc_id reachable over links), kept (doc_id =
    component_id).

    Words are runs of non-white-space after lower-casing A-Z. A text with
    fewer than ``words`` words is a single shingle. Null, empty and blank
    texts have no shingles and are linked with nothing, nor are rows without a
    doc_id (their component_id is null and they are kept). Rows that repeat a
    doc_id are separate documents.
    """
    return _grouped(docs, similarity_percent, words).drop("text_key")


def drop_near_duplicates(docs: DataFrame, similarity_percent: int = 75,
                         words: int = 5) -> DataFrame:
    """``docs`` with one row left of every group of near-duplicates: that with
    the smallest doc_id. Rows without words or without a doc_id stay."""
    grouped = stored(_grouped(docs, similarity_percent, words)
                     .where("n_shingles > 0 and doc_id is not null"), "document-groups")
    row = F.struct("doc_id", "text_key")
    firsts = grouped.groupBy("component_id").agg(F.min(row).alias("first"))
    keys = (grouped.groupBy("component_id", "doc_id", "text_key").agg(F.count("*").alias("copies"))
            .join(firsts, on="component_id").withColumn("is_first", row == F.col("first")))
    extra = stored(keys.where(~F.col("is_first") | (F.col("copies") > 1))
                   .select(row.alias("key"), "is_first"), "extra-documents")
    keyed = docs.select(F.struct("*").alias("doc"),
                        F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    n = extra.count()
    kept = join_checked(keyed, extra.select("key"), "key", "left_anti", n, BROADCAST_ROWS)
    repeated = extra.where("is_first").select("key")
    if not repeated.isEmpty():
        kept = kept.unionByName(join_checked(keyed, repeated, "key", "left_semi", n, BROADCAST_ROWS)
                                .dropDuplicates(["key"]))
    return kept.select("doc.*")


def _grouped(docs: DataFrame, similarity_percent: int, words: int) -> DataFrame:
    """As :func:`near_duplicates`, with the hash of the text (``text_key``)."""
    sets = stored(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(
            lambda batches: _sketches(batches, words),
            "doc_id long, text_key long, n_shingles long, class long, sketch binary"), "sketches")
    linked = sets.where("class is not null and doc_id is not null")
    classes = stored(
        linked.groupBy("class").agg(F.min("doc_id").alias("first_doc"),
                                    F.first("n_shingles").alias("n"),
                                    F.first("sketch").alias("sketch")), "classes")
    groups = stored(_candidate_groups(classes, similarity_percent), "candidate-groups")
    links = _confirmed_links(docs, classes, groups, similarity_percent, words)
    members = connected_components(links)
    roots = stored(classes.select("class", "first_doc")
                   .join(members.withColumnRenamed("node", "class"), on="class", how="left")
                   .withColumn("root", F.coalesce("root", "class")), "roots")
    labels = roots.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_class = roots.join(labels, on="root").select("class", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sets.drop("sketch").join(of_class, on="class", how="left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _encoded(texts: pd.Series) -> list[bytes]:
    return ["".encode() if t is None else t.encode("utf-8", "surrogatepass") for t in texts]


def _sketches(batches: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, texts = batch["doc_id"], _encoded(batch["text"])
        for rows in text_slices(texts):
            shingles, sizes = shingle_sets(texts[rows], words)
            full = np.flatnonzero(sizes)
            keys, sketches = np.zeros(0, np.int64), np.zeros((0, TOKENS), np.uint32)
            if len(full):
                starts = (np.cumsum(sizes) - sizes)[full]
                keys = mix(np.add.reduceat(shingles, starts)
                           ^ mix(np.add.reduceat(mix(shingles), starts))).view(np.int64)
                sketches = np.stack([np.minimum.reduceat(
                    ((shingles ^ (shingles >> np.uint64(29))) * seed) >> np.uint64(32), starts)
                    for seed in _SEEDS], axis=1).astype(np.uint32)
            classes = pd.Series([None] * len(sizes), dtype="Int64")
            packed = np.full(len(sizes), None, object)
            classes.iloc[full] = keys
            packed[full] = [row.tobytes() for row in sketches]
            yield pd.DataFrame({"doc_id": ids.iloc[rows].astype("Int64").to_numpy(),
                                "text_key": batch["text_key"].iloc[rows].to_numpy(),
                                "n_shingles": sizes, "class": classes, "sketch": packed})


def _children(nodes: DataFrame, branches: int) -> DataFrame:
    """Follow ``branches`` chosen tokens from every node; the last of them
    only from two thirds of the nodes. The expected number of common paths of
    a similar pair grows with every level."""
    def child(i: int):
        choice = F.xxhash64("node", F.lit(i))
        coordinate = F.pmod(choice, F.lit(TOKENS)).cast("int")
        token = F.col("sketch").substr(coordinate * 4 + 1, F.lit(4))
        return F.when(F.lit(i < branches - 1) | (F.pmod(choice, F.lit(3)) > 0),
                      F.xxhash64("node", coordinate, token))

    return (nodes.select("class", "n", F.explode(F.array_compact(F.array_distinct(
        F.array(*[child(i) for i in range(branches)])))).alias("node")))


def _block_pairs(nodes: DataFrame) -> DataFrame:
    """Cut every node into ``blocks`` and make a node of every two of them."""
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    return (nodes.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .where("own != other")
            .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
                    .alias("node"), "class"))


def _candidate_groups(classes: DataFrame, similarity_percent: int) -> DataFrame:
    """Groups (``group``, ``class``) of classes with similar sketches."""
    least = round(TOKENS * similarity_percent / 100 * 0.54)
    roots = classes.withColumn(
        "node", F.explode(F.array(*[F.lit(tree).cast("long") for tree in range(TREES)])))
    frontier, small = _children(roots, 2), []
    for level in range(LEVELS):
        sizes = frontier.groupBy("node").agg(F.count("*").alias("members"),
                                             F.sum("n").alias("weight")).where("members > 1")
        sized = stored(frontier.join(sizes, on="node"), "tree-nodes")
        fits = (F.col("members") <= FEW) | (
            (F.col("members") <= NODE_CLASSES) & (F.col("weight") <= NODE_SHINGLES))
        small.append(sized.where(fits).select("node", "class"))
        blocks = F.ceil(F.greatest(F.col("members") * 2 / NODE_CLASSES,
                                   F.col("weight") * 2 / NODE_SHINGLES))
        large = sized.where(~fits).withColumn("blocks", blocks)
        if large.isEmpty():
            break
        paired = F.lit(level == LEVELS - 1) | (F.col("blocks") <= BLOCKS)
        small.append(_block_pairs(large.where(paired)))
        large = large.where(~paired).select("node", "class", "n")
        if large.isEmpty():
            break
        large = large.join(classes.select("class", "sketch"), on="class")
        frontier = _children(large, 2)
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.unionByName(more)
    return (nodes.join(classes.select("class", "sketch"), on="class")
            .repartition("node").sortWithinPartitions("node", "class")
            .mapInPandas(lambda batches: _similar_sketches(batches, least),
                         "group long, class long")
            .distinct())


def _similar_sketches(batches: Iterable[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Within each node, connect classes that agree on ``least`` tokens or
    more. A group's key depends on its members alone, so that a group found
    in several trees is confirmed once."""
    for frame in whole_groups(batches, "node"):
        sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint32).reshape(-1, TOKENS)
        classes = frame["class"].to_numpy()
        bounds = group_bounds(frame["node"].to_numpy())
        keys, members = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for group in _connected(end - start, lambda i: np.count_nonzero(
                    sketches[start:end] == sketches[start + i], axis=1) >= least):
                own = classes[start:end][group]
                keys.append(np.full(len(own), int(mix(own.view(np.uint64)).sum()
                                                  .astype(np.uint64).view(np.int64))))
                members.append(own)
        if keys:
            yield pd.DataFrame({"group": np.concatenate(keys), "class": np.concatenate(members)})


def _connected(n: int, similar_to) -> list[np.ndarray]:
    """Members of each connected group of two or more among ``n`` items.

    ``similar_to(i)`` marks the items linked with i. Items of the largest
    group are not asked once all others have been: every link between two
    groups has an end among the others.
    """
    label = np.arange(n)
    asked = np.zeros(n, bool)
    while True:
        largest = np.bincount(label).argmax()
        open_ = np.flatnonzero(~asked & (label != largest))
        i = 0 if not asked[0] else open_[0] if len(open_) else None
        if i is None:
            break
        asked[i] = True
        met = np.unique(np.append(label[similar_to(i)], label[i]))
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    sizes = np.bincount(label)
    return [np.flatnonzero(label == x) for x in np.flatnonzero(sizes > 1)]


def _confirmed_links(docs: DataFrame, classes: DataFrame, groups: DataFrame,
                     similarity_percent: int, words: int) -> DataFrame:
    """Links (``a``, ``b``) between classes, confirmed on full shingle sets.
    Of each confirmed group a star of links is returned: enough to connect it."""
    asked = stored(groups.select("class").distinct()
                   .join(classes.select("class", "first_doc"), on="class")
                   .select("class", F.col("first_doc").alias("doc_id")), "asked-classes")
    n = asked.count()
    texts = join_checked(docs.select("doc_id", "text"), asked.select("doc_id").distinct(),
                         "doc_id", "left_semi", n, BROADCAST_ROWS)
    sets = texts.mapInPandas(lambda batches: _sets(batches, words), "class long, shingles binary")
    sets = join_checked(sets, asked.select("class"), "class", "left_semi", n, BROADCAST_ROWS)
    one_each = sets.groupBy("class").agg(F.first("shingles").alias("shingles"))
    return (groups.join(one_each, on="class")
            .repartition("group").sortWithinPartitions("group", "class")
            .mapInPandas(lambda batches: _compare(batches, similarity_percent), "a long, b long"))


def _sets(batches: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = _encoded(batch["text"])
        for rows in text_slices(texts):
            shingles, sizes = shingle_sets(texts[rows], words)
            sizes = sizes[sizes > 0]
            if len(sizes):
                ends = np.cumsum(sizes)
                starts = ends - sizes
                keys = mix(np.add.reduceat(shingles, starts)
                           ^ mix(np.add.reduceat(mix(shingles), starts))).view(np.int64)
                yield pd.DataFrame({"class": keys, "shingles": [
                    shingles[a:b].tobytes() for a, b in zip(starts, ends)]})


def _compare(batches: Iterable[pd.DataFrame], similarity_percent: int) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(batches, "group"):
        bounds = group_bounds(frame["group"].to_numpy())
        classes, packed = frame["class"].to_numpy(), frame["shingles"].to_numpy()
        links = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sets = packed[start:end]
            sizes = np.fromiter((len(s) // 8 for s in sets), np.int64, end - start)
            slices = group_bounds(np.cumsum(sizes) // SLICE_SHINGLES).tolist()

            def similar_to(i: int) -> np.ndarray:
                own = np.frombuffer(sets[i], np.uint64)
                common = np.concatenate([_common(own, sets[a:b], sizes[a:b])
                                         for a, b in zip(slices, slices[1:])])
                return 100 * common >= similarity_percent * (sizes + sizes[i] - common)

            for group in _connected(end - start, similar_to):
                own = classes[start:end][group]
                links.append(np.stack([own[1:], np.full(len(own) - 1, own[0])], axis=1))
        if links:
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def _common(own: np.ndarray, sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each of ``sets`` has in common with ``own``."""
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
    return np.add.reduceat(own[at] == shingles, np.cumsum(sizes) - sizes, dtype=np.int64)
