"""k-means clustering of situations, refined to an exact fixed point.

Many plays share a situation, so the work is done on distinct points weighted
by their number of plays: there are only so many of them, however many plays
there are. MLlib's k-means (k-means|| initialisation) gives the starting
centres. Its stopping rule is a tolerance on centre movement, so a few rows can
still sit nearer another centre. Lloyd steps are then run until the assignment
is stable: every row is nearest (first on ties) to the mean of its own
cluster. Many plays mean many steps, so a step is one pass over points that are
kept as arrays, without a plan of its own to compile. It returns k sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.rdd import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from downfield.session import checkpoint_dir


def _distance(inputs: list[str], centre: list[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(inputs, centre):
        d = F.col(c) - F.lit(float(v))
        total = total + d * d
    return total


def nearest(inputs: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (the first one on ties)."""
    dists = [_distance(inputs, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in reversed(list(enumerate(dists))):
        expr = F.when(d == best, F.lit(i)) if expr is None else F.when(d == best, F.lit(i)).otherwise(expr)
    return expr


def _packed(points: DataFrame, inputs: list[str]) -> RDD:
    """Arrays of many points at a time: a row for each input, then the number of plays."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([column.to_numpy() for column in batch.columns])
            yield pa.RecordBatch.from_pydict({"points": [values.tobytes()]})

    rows = len(inputs) + 1
    return (points.select(*[F.col(c).cast("double") for c in [*inputs, "_plays"]])
            .mapInArrow(pack, "points binary").rdd
            .map(lambda r: np.frombuffer(r.points, np.float64).reshape(rows, -1)))


def _nearest_of(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """What ``nearest`` gives for the points in ``values``, added up in the same order."""
    total = np.zeros((len(centres), values.shape[1]))
    for x, c in zip(values, centres.T):
        total += (x - c[:, None]) ** 2
    return total.argmin(axis=0)


def _step(packed: RDD, before: np.ndarray | None, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """By cluster, the sums of all inputs and the number of plays; and how many
    points were in another cluster with the centres ``before``."""
    def sums(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        total = np.zeros((len(centres), centres.shape[1] + 2))
        for points in batches:
            *values, plays = points
            own = _nearest_of(points[:-1], centres)
            moved = np.ones(len(own)) if before is None else own != _nearest_of(points[:-1], before)
            for i, value in enumerate([*[v * plays for v in values], plays, moved]):
                total[:, i] += np.bincount(own, value, minlength=len(centres))
        yield total

    total = packed.mapPartitions(sums).treeReduce(np.add)
    return total[:, :-1], int(total[:, -1].sum())


def kmeans_fixed_point(rows: DataFrame, key: list[str], inputs: list[str], k: int = 8,
                       seed: int = 42) -> DataFrame:
    """(key..., cluster) with cluster in 0..k-1, no cluster empty."""
    checkpoint_dir(rows.sparkSession)
    points = rows.groupBy(*inputs).agg(F.count(F.lit(1)).alias("_plays")).checkpoint()
    n = points.count()
    if n < k:
        raise ValueError(f"cannot form {k} non-empty clusters from {n} different rows")
    vec = VectorAssembler(inputCols=inputs, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", weightCol="_plays", maxIter=50).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # Fewer starting centres than asked for: the missing ones are placed below.
    centres += [centres[0]] * (k - len(centres))

    packed = _packed(points, inputs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before, centres = None, np.array(centres)
        while True:
            sums, moved = _step(packed, before, centres)
            if not moved:
                return rows.select(*key, nearest(inputs, centres.tolist()).cast("int").alias("cluster"))
            empty = np.flatnonzero(sums[:, -1] == 0)
            means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            if len(empty):
                # Re-seed an empty cluster with the point farthest from its centre.
                far = F.least(*[_distance(inputs, c) for c in centres.tolist()], F.lit(float("inf")))
                taken = points.orderBy(far.desc(), *inputs).limit(len(empty)).collect()
                for i, r in zip(empty, taken):
                    means[i] = [float(r[c]) for c in inputs]
            before, centres = None if len(empty) else centres, means
    finally:
        packed.unpersist()
