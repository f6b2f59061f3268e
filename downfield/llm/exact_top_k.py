"""Exact top-k search by inner product, with a uniform threshold.

A vector's score is the sum of its part scores over a few groups of
dimensions, so each group gives a score list of its own. Three phases find
the best k vectors of every query:

1. every block of candidates returns the total scores of the vectors that
   head its local lists; the k-th best of them is a cutoff that no true
   result can fall below;
2. the cutoff goes back to the blocks with the query. A total that reaches
   it needs at least one part score of cutoff / lists, so only entries above
   that uniform threshold are collected;
3. the missing parts of the collected entries are resolved exactly.

Queries and candidates meet in blocks of bounded size. Equal vectors are
compared once: of each distinct vector only the k + 1 smallest ids can ever
appear in a result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.common import stored

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
STRIP = 256  # queries scored at once inside a block


def integer_vectors(df: DataFrame, vec_id: Column, vector: Column, scale: int) -> DataFrame:
    """Columns ``id`` and ``parts``: floor(scale * x) of every component.

    Rows without an id, and vectors that are null or hold a null or
    non-finite component, are left out. Rows repeating both id and vector
    count once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (df.where(vec_id.isNotNull() & vector.isNotNull()).where(finite)
            .select(vec_id.cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale))
                                .cast("long")).alias("parts"))
            .distinct())


def top_k(candidates: DataFrame, queries: DataFrame, k: int, lists: int = 2) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both inputs have ``id`` and ``parts`` as :func:`integer_vectors` makes
    them. A candidate with the query's own id is left out; ties go to the
    smaller id; with fewer than k candidates all are returned. Missing
    trailing components count as 0. An id that carries several different
    vectors gets a result for each. Returns query_id, rank, vec_id, score.
    """
    first_ids = Window.partitionBy("parts").orderBy("id")
    candidates = stored(
        candidates.withColumn("n", F.row_number().over(first_ids))
        .where(F.col("n") <= k + 1).drop("n"), "top-k-candidates")
    queries = stored(queries.withColumn("variant", F.xxhash64("parts")), "top-k-queries")
    c_blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))
    q_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    placed = candidates.select(
        "id", "parts", F.pmod(F.xxhash64("id"), F.lit(c_blocks)).alias("c_block"),
        F.explode(_numbers(q_blocks)).alias("q_block"))

    def meet(asked: DataFrame, task, schema: str) -> DataFrame:
        spread = asked.withColumns({
            "q_block": F.pmod(F.xxhash64("id"), F.lit(q_blocks)),
            "c_block": F.explode(_numbers(c_blocks))})
        return (spread.groupBy("q_block", "c_block")
                .cogroup(placed.groupBy("q_block", "c_block"))
                .applyInPandas(task, schema))

    heads = meet(queries, lambda q, c: _heads(q, c, k, lists),
                 "query_id long, variant long, score long")
    best_first = Window.partitionBy("query_id", "variant").orderBy(F.desc("score"))
    cutoffs = (heads.withColumn("rank", F.row_number().over(best_first))
               .where(F.col("rank") == k)
               .select(F.col("query_id").alias("id"), "variant", F.col("score").alias("cutoff")))
    entries = meet(queries.join(cutoffs, on=["id", "variant"], how="left"),
                   lambda q, c: _collect(q, c, k, lists),
                   "query_id long, variant long, vec_id long, score long")
    order = Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    return (entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _matrices(q: pd.DataFrame, c: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as matrices of one width. Doubles hold the products exactly
    while they stay below 2**53; larger values are multiplied as integers."""
    width = max(map(len, [*q["parts"], *c["parts"]]))

    def matrix(parts: pd.Series) -> np.ndarray:
        out = np.zeros((len(parts), max(1, width)), np.int64)
        for row, values in zip(out, parts):
            row[:len(values)] = values
        return out

    a, b = matrix(q["parts"]), matrix(c["parts"])
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return a.astype(np.float64), b.astype(np.float64)
    return a, b


def _strips(q: pd.DataFrame, c: pd.DataFrame, lists: int):
    """For each strip of queries: its rows, both matrices, the part scores of
    every list and a mask of the pairs that share an id."""
    a, b = _matrices(q, c)
    spans = [s for s in np.array_split(np.arange(a.shape[1]), lists) if len(s)]
    query_ids, ids = q["id"].to_numpy(), c["id"].to_numpy()
    for at in range(0, len(q), STRIP):
        rows = slice(at, at + STRIP)
        parts = [a[rows, s[0]:s[-1] + 1] @ b[:, s[0]:s[-1] + 1].T for s in spans]
        yield rows, a[rows], b, parts, query_ids[rows, None] == ids[None, :]


def _heads(q: pd.DataFrame, c: pd.DataFrame, k: int, lists: int) -> pd.DataFrame:
    """Total scores of the entries that head a block's local lists."""
    found = []
    if len(q) and len(c):
        for rows, a, b, parts, own in _strips(q, c, lists):
            take = min(k + 1, len(c))
            heads = np.sort(np.concatenate(
                [np.argpartition(-p, take - 1, axis=1)[:, :take] for p in parts], axis=1), axis=1)
            valid = ~np.take_along_axis(own, heads, axis=1)
            valid[:, 1:] &= heads[:, 1:] != heads[:, :-1]
            r, h = np.nonzero(valid)
            scores = np.einsum("nd,nd->n", a[r], b[heads[r, h]]).astype(np.int64)
            frame = pd.DataFrame({"query_id": q["id"].to_numpy()[rows][r],
                                  "variant": q["variant"].to_numpy()[rows][r], "score": scores})
            found.append(frame.sort_values("score", ascending=False)
                         .groupby(["query_id", "variant"], sort=False).head(k))
    return pd.concat(found) if found else pd.DataFrame(
        {"query_id": [], "variant": [], "score": []}, dtype="int64")


def _collect(q: pd.DataFrame, c: pd.DataFrame, k: int, lists: int) -> pd.DataFrame:
    """Entries above the uniform threshold, resolved; the block's best k."""
    found = []
    if len(q) and len(c):
        known = q["cutoff"].notna().to_numpy()
        cutoff = q["cutoff"].fillna(0).to_numpy().astype(np.int64)
        ids = c["id"].to_numpy()
        for rows, a, b, parts, own in _strips(q, c, lists):
            least, open_ = cutoff[rows, None], ~known[rows, None]
            reach = np.zeros(own.shape, bool)
            for p in parts:
                reach |= p * len(parts) >= least
            r, h = np.nonzero((reach | open_) & ~own)
            scores = parts[0][r, h]
            for p in parts[1:]:
                scores = scores + p[r, h]
            scores = scores.astype(np.int64)
            keep = (scores >= cutoff[rows][r]) | ~known[rows][r]
            r, h, scores = r[keep], h[keep], scores[keep]
            frame = pd.DataFrame({"query_id": q["id"].to_numpy()[rows][r],
                                  "variant": q["variant"].to_numpy()[rows][r],
                                  "vec_id": ids[h], "score": scores})
            found.append(frame.sort_values(["score", "vec_id"], ascending=[False, True])
                         .groupby(["query_id", "variant"], sort=False).head(k))
    return pd.concat(found) if found else pd.DataFrame(
        {"query_id": [], "variant": [], "vec_id": [], "score": []}, dtype="int64")
