"""Hard negatives for training on vectors: unlike labels, nearly the same score.

Anchors meet candidates in tiles of bounded size. A tile's scores are an
integer matrix product by Strassen's recursion: seven half-size products and
exact additions in place of eight products, with zeros filling odd sides. Of a
tile only small heaps leave the task: the best rows of the anchor's own label,
then, for every such positive, the best rows of other labels inside its score
window. Heaps of several tiles merge into one by keeping the best of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.common import stored

ANCHOR_BLOCK = 8192
CANDIDATE_BLOCK = 16384
STRIP = 256         # anchors of a tile that are scored at once
LEAF = 32           # sides up to this are multiplied directly


def labelled_vectors(df: DataFrame, vec_id: Column, label: Column, vector: Column,
                     scale: int) -> DataFrame:
    """Columns ``id``, ``label`` and ``parts``: floor(scale * x) per component.

    Rows without an id or label, and vectors that are null or hold a null or
    non-finite component, are left out. Equal rows count once.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (df.where(vec_id.isNotNull() & label.isNotNull() & vector.isNotNull()).where(usable)
            .select(vec_id.cast("long").alias("id"), label.cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale))
                                .cast("long")).alias("parts"))
            .distinct())


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5,
                   negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100) -> DataFrame:
    """For every anchor and each of its ``positives`` nearest rows of the same
    label, the nearest ``negatives`` rows of other labels whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's.

    Both inputs have the columns of :func:`labelled_vectors`; ``anchors`` are
    rows of ``vectors``. Scores are inner products; higher ones come first,
    ties by smaller id. With fewer rows all are returned; an anchor without
    positives, and a positive without rows in its window, return nothing. Rows
    with the anchor's id are not compared with it. An id that carries several
    vectors or labels has each as an anchor of its own. Missing trailing
    components count as 0. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    vectors = stored(vectors, "negative-candidates")
    anchors = stored(anchors.withColumn("variant", F.xxhash64("label", "parts")),
                     "negative-anchors")
    c_blocks = max(1, math.ceil(vectors.count() / CANDIDATE_BLOCK))
    a_blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    placed = vectors.withColumns({
        "c_block": F.pmod(F.xxhash64("id"), F.lit(c_blocks)),
        "a_block": F.explode(_numbers(a_blocks))})

    def tiles(asked: DataFrame, task, schema: str) -> DataFrame:
        spread = asked.withColumns({
            "a_block": F.pmod(F.xxhash64("id"), F.lit(a_blocks)),
            "c_block": F.explode(_numbers(c_blocks))})
        return (spread.groupBy("a_block", "c_block")
                .cogroup(placed.groupBy("a_block", "c_block")).applyInPandas(task, schema))

    own = ["anchor_id", "variant"]
    near = _best(tiles(anchors, lambda a, c: _positives(a, c, positives),
                       "anchor_id long, variant long, vec_id long, score long"), own, positives)
    windows = near.groupBy(*own).agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("scores"))
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "id"), on=["id", "variant"])
    found = tiles(asked, lambda a, c: _negatives(a, c, negatives, least_percent, most_percent),
                  "anchor_id long, variant long, positive_id long, positive_score long, "
                  "vec_id long, score long")
    return _best(found, [*own, "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def _best(heaps: DataFrame, key: list[str], most: int) -> DataFrame:
    """Merge the heaps of all tiles."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of int64 matrices, by Strassen's recursion."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    out = np.empty((2 * r, 2 * c), np.int64)
    p = product(a11 + a22, b11 + b22)
    out[:r, :c], out[r:, c:] = p, p
    p = product(a21 + a22, b11)
    out[r:, :c] = p
    out[r:, c:] -= p
    p = product(a11, b12 - b22)
    out[:r, c:] = p
    out[r:, c:] += p
    p = product(a22, b21 - b11)
    out[:r, :c] += p
    out[r:, :c] += p
    p = product(a11 + a12, b22)
    out[:r, :c] -= p
    out[:r, c:] += p
    out[r:, c:] += product(a21 - a11, b11 + b12)
    out[:r, :c] += product(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles hold the products exactly while they stay below 2**53, and are
    much faster; larger values are multiplied as integers."""
    if a.size and b.size and a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _matrix(parts: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(parts), width), np.int64)
    for row, values in zip(out, parts):
        row[:len(values)] = values
    return out


def _strips(a: pd.DataFrame, c: pd.DataFrame):
    """Anchors of the tile in strips, with their scores against all candidates
    and the pairs that share an id or a label."""
    width = max(map(len, [*a["parts"], *c["parts"]]))
    anchors, candidates = _matrix(a["parts"], width), _matrix(c["parts"], width).T
    ids, labels = c["id"].to_numpy(), c["label"].to_numpy()
    for at in range(0, len(a), STRIP):
        strip = a.iloc[at:at + STRIP]
        yield (strip, product(anchors[at:at + STRIP], candidates),
               strip["id"].to_numpy()[:, None] == ids, strip["label"].to_numpy()[:, None] == labels)


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` entries of each group, best first."""
    order = np.lexsort((ids, -score, group))
    _, starts, sizes = np.unique(group[order], return_index=True, return_counts=True)
    return order[np.arange(len(order)) - np.repeat(starts, sizes) < most]


def _positives(a: pd.DataFrame, c: pd.DataFrame, most: int) -> pd.DataFrame:
    """The tile's best candidates of each anchor's own label."""
    found = [pd.DataFrame({"anchor_id": [], "variant": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(a) and len(c):
        ids = c["id"].to_numpy()
        for strip, scores, same_id, same_label in _strips(a, c):
            known = same_label & ~same_id
            masked = np.where(known, scores, np.iinfo(np.int64).min)
            least = np.partition(masked, -min(most, len(c)), axis=1)[:, -min(most, len(c))]
            row, at = np.nonzero(known & (scores >= least[:, None]))
            keep = _first(row, scores[row, at], ids[at], most)
            row, at = row[keep], at[keep]
            found.append(pd.DataFrame({
                "anchor_id": strip["id"].to_numpy()[row], "variant": strip["variant"].to_numpy()[row],
                "vec_id": ids[at], "score": scores[row, at]}))
    return pd.concat(found)


def _negatives(a: pd.DataFrame, c: pd.DataFrame, most: int, least_percent: int,
               most_percent: int) -> pd.DataFrame:
    """The tile's best candidates of other labels in each positive's window."""
    names = ["anchor_id", "variant", "positive_id", "positive_score", "vec_id", "score"]
    found = [pd.DataFrame({n: [] for n in names}, dtype="int64")]
    if len(a) and len(c):
        ids = c["id"].to_numpy()
        for strip, scores, _, same_label in _strips(a, c):
            for i in range(max(map(len, strip["scores"]))):
                has = np.flatnonzero([len(s) > i for s in strip["scores"]])
                positive = np.array([s[i] for s in strip["scores"].iloc[has]], np.int64)
                names_of = np.array([p[i] for p in strip["positive_ids"].iloc[has]], np.int64)
                low = -(-least_percent * positive // 100)
                high = most_percent * positive // 100
                row, at = np.nonzero(~same_label[has] & (scores[has] >= low[:, None])
                                     & (scores[has] <= high[:, None]))
                keep = _first(row, scores[has][row, at], ids[at], most)
                row, at = row[keep], at[keep]
                found.append(pd.DataFrame({
                    "anchor_id": strip["id"].to_numpy()[has][row],
                    "variant": strip["variant"].to_numpy()[has][row],
                    "positive_id": names_of[row], "positive_score": positive[row],
                    "vec_id": ids[at], "score": scores[has][row, at]}))
    return pd.concat(found)
