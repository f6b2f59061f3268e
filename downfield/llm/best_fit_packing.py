"""Pack token pieces into sequences of a fixed capacity.

Exact-complement hashing: the sums of one, two and three available lengths are
indexed, so that whatever exactly fills the gap of an opened sequence is found
at once and used as often as the counts of its lengths allow. Where nothing
fills a gap exactly, the longest piece that fits goes in, and the smaller gap
is looked up again.

Only lengths matter for this, so the plan is made on the number of pieces per
length. It has at most ``capacity`` entries however many documents there are,
and its result says which ranks of each length go into which sequences. Every
piece then finds its own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.byte_tokens import encoder
from downfield.llm.common import stored

RANKED_TOGETHER = 100_000   # pieces of one length that one window task numbers


def tokenizer_file() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder with the tokenizer files, "
                           "or pass the path of one")
    return os.path.join(folder, "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, capacity: int = 1024, end_token: int = 2,
                 tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, cut where they exceed ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    text gets ``end_token`` behind its ids, so null and empty texts are one
    token long. Of a longer document all pieces have ``capacity`` tokens but
    the first, which may be shorter. Returns doc_id, piece (from 0), start
    (the document's tokens before it), length, ids (little-endian unsigned
    32-bit). Rows that repeat a doc_id, or have none, are documents too.
    """
    spec = Path(tokenizer or tokenizer_file()).read_text(encoding="utf-8")
    spec = docs.sparkSession.sparkContext.broadcast(spec)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").slice(at, 256).to_pylist(),
                                        texts.slice(at, 256).to_pylist()):
                    ids = np.append(encode(text or ""), end_token).astype("<u4")
                    first = (len(ids) - 1) % capacity + 1
                    bounds = [0, *range(first, len(ids) + 1, capacity)]
                    rows += [(doc_id, piece, a, b - a, ids[a:b].tobytes())
                             for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence and a place in it, in few sequences.

    ``pieces`` needs ``length``, from 1 to ``capacity``; any other length, null
    included, is an error. Returns its columns with sequence_id and offset
    (tokens of the sequence before the piece) added or replaced. Sequences have
    no gaps and no order. Repeated rows are packed once each.
    """
    rows = stored(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.col("length").cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")), "pieces-to-pack")
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().limit(capacity + 1).collect()}
    if any(size is None or not 0 < size <= capacity for size in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    whole = rows.where(F.col("size") == capacity).select(
        "piece.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    counts.pop(capacity, None)
    places = Places(plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return places.find(size.to_numpy(), rank.to_numpy())

    buckets = max(1, math.ceil(sum(counts.values()) / RANKED_TOGETHER))
    parts = rows.where(F.col("size") < capacity).withColumn(
        "bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    earlier = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("size", "bucket").count().select(
        "size", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("row")) - 1
    ranked = parts.withColumn("rank", rank).join(before, on=["size", "bucket"])
    return whole.unionByName(
        ranked.select("piece", place("size", F.col("rank") + F.col("before")).alias("place"))
        .select("piece.*", "place.sequence_id", "place.offset"))


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings of a sequence, each a list of lengths, and how often to use
    each, so that all pieces counted in ``counts`` are used up."""
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    index = SumIndex(left)
    fillings = []
    while index.open.any():
        free, gap, filling = left.copy(), capacity, []
        while gap:
            exact = index.exact(free, gap) if filling else []
            fitting = exact or np.flatnonzero(free[:gap + 1])[-1:].tolist()
            if not fitting:
                break
            for size in fitting:
                free[size] -= 1
            filling += fitting
            gap -= sum(fitting)
        used = Counter(filling)
        times = min(int(left[size]) // n for size, n in used.items())
        fillings.append((filling, times))
        for size, n in used.items():
            left[size] -= n * times
            if not left[size]:
                index.close(size)
    return fillings


class SumIndex:
    """Which sums one, two or three of the open lengths can make."""

    def __init__(self, left: np.ndarray):
        self.open = left > 0
        n = len(left)
        self.pairs = np.zeros(n, np.int64)    # ordered pairs of open lengths by their sum
        for size in np.flatnonzero(self.open):
            self.pairs[size:] += self.open[:n - size]

    def close(self, size: int) -> None:
        n = len(self.open)
        self.pairs[size:] -= 2 * self.open[:n - size]
        if 2 * size < n:
            self.pairs[2 * size] += 1
        self.open[size] = False

    def exact(self, free: np.ndarray, gap: int) -> list[int]:
        """One to three lengths with free pieces whose sum is ``gap``: as few
        as possible, the longest first. Empty if there are none."""
        if free[gap]:
            return [gap]
        if pair := self._pair(free, gap):
            return pair
        sizes = np.arange(gap - 2, 0, -1)
        for size in sizes[(free[sizes] > 0) & (self.pairs[gap - sizes] > 0)].tolist():
            free[size] -= 1
            pair = self._pair(free, gap - size)
            free[size] += 1
            if pair:
                return [size, *pair]
        return []

    def _pair(self, free: np.ndarray, gap: int) -> list[int]:
        if not self.pairs[gap]:
            return []
        short = np.arange(1, gap // 2 + 1)
        fits = (free[short] > 0) & (free[gap - short] > (short * 2 == gap))
        return [gap - int(short[fits][0]), int(short[fits][0])] if fits.any() else []


class Places:
    """Where each rank of each length goes, for a list of fillings."""

    def __init__(self, fillings: list[tuple[list[int], int]]):
        slots, sequence, taken = [], 0, Counter()
        for filling, times in fillings:
            offset = 0
            for size in filling:
                slots.append((size, taken[size], sequence, offset))
                taken[size] += times
                offset += size
            sequence += times
        table = np.array(sorted(slots), np.int64).reshape(-1, 4).T
        self.span = max(taken.values(), default=0) + 1
        self.keys = table[0] * self.span + table[1]
        self.first, self.sequence, self.offset = table[1:]

    def find(self, size: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
        at = np.searchsorted(self.keys, size * self.span + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": self.sequence[at] + rank - self.first[at],
                             "offset": self.offset[at]})
