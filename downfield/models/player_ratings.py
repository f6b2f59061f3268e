"""Rating players by what plays gained while they were on the field.

Team-mates share the field, so a player's plain average says little about that
player. One ridge regression over all plays tells them apart: expected points
added are explained by everybody on the field at once, and ratings that rest on
few plays are held near 0.

A few players are solved for in one pass. For more, the table of who played with
whom grows too large, so conjugate gradients find the ratings step by step. Each
step adds up the plays once, and what is left of the equations tells how far the
ratings can still be from the exact ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.rdd import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

RATING_SCHEMA = "player_id string, side string, plays bigint, rating double"
SIDES = {"offense": 1.0, "defense": -1.0}
ONE_PASS_PLAYERS = 4096     # up to so many players are solved for directly
STEPS = 1000
ERROR = 5e-5                # at most so far from the exact ratings, all together


def rate_players(lineups: DataFrame, penalty: float = 100.0) -> DataFrame:
    """One rating per player and side, higher being better on both sides.

    ``lineups`` has a row per play: ``epa`` and the ids in ``offense`` and
    ``defense``, without repeats. The ratings minimise the squared error over
    all plays plus ``penalty`` times their squares. Spark's driver holds a few
    numbers per player, never plays.
    """
    spark = lineups.sparkSession
    rows = lineups.select(F.col("epa").cast("double").alias("epa"), *SIDES).cache()
    try:
        on_field = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("ids"))
                                       for s in SIDES]))
        counts = (rows.select(on_field.alias("_on")).select("_on.side", F.explode("_on.ids").alias("player_id"))
                  .groupBy("player_id", "side").agg(F.count("*").alias("plays")).collect())
        players = {side: {r["player_id"]: r["plays"] for r in sorted(counts) if r["side"] == side}
                   for side in SIDES}
        solve = _in_one_pass if len(counts) <= ONE_PASS_PLAYERS else _step_by_step
        ratings = iter(solve(rows, players, penalty) if counts else [])
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(player, side, plays, float(next(ratings)) * sign)
         for side, sign in SIDES.items() for player, plays in players[side].items()], RATING_SCHEMA)


def _in_one_pass(rows: DataFrame, players: dict[str, dict[str, int]], penalty: float) -> np.ndarray:
    n, spread = rows.agg(F.count("*"), F.coalesce(F.stddev_pop("epa"), F.lit(0.0))).first()
    data, sides = rows, [side for side in SIDES if players[side]]
    for side in sides:
        data = CountVectorizerModel.from_vocabulary(
            list(players[side]), inputCol=side, outputCol=f"_{side}", binary=True).transform(data)
    vectors = VectorAssembler(inputCols=[f"_{side}" for side in sides], outputCol="players").transform(data)
    # Spark takes the mean of the squared errors, and the penalty in units of
    # the label's standard deviation.
    return LinearRegression(featuresCol="players", labelCol="epa", regParam=penalty * spread / n,
                            elasticNetParam=0.0, standardization=False, solver="normal",
                            ).fit(vectors.select("players", "epa")).coefficients.toArray()


def _step_by_step(rows: DataFrame, players: dict[str, dict[str, int]], penalty: float) -> np.ndarray:
    plays = np.array([n for side in SIDES for n in players[side].values()], np.float64)
    packed = _packed(rows, [list(players[side]) for side in SIDES]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, mean = rows.agg(F.count("*"), F.avg("epa")).first()
        # The constant is the mean of what the ratings leave, which takes it out
        # of the equations.
        left = _player_sums(packed, len(plays), lambda epa, play, player: epa - mean)
        enough = max(ERROR * penalty, 1e-12 * np.linalg.norm(left))
        ratings, scale = np.zeros(len(plays)), plays + penalty
        step = left / scale
        for _ in range(STEPS):
            # No rating is farther from the exact one than this norm over the penalty.
            if not np.linalg.norm(left) > enough:
                break
            moved = _player_sums(packed, len(plays), lambda epa, play, player, step=step: np.bincount(
                play, step[player], minlength=len(epa)))
            moved += penalty * step - plays * (plays @ step / n)
            before = left @ (left / scale)
            length = before / (step @ moved)
            ratings, left = ratings + length * step, left - length * moved
            step = left / scale + (left @ (left / scale)) / before * step
    finally:
        packed.unpersist()
    return ratings


def _packed(rows: DataFrame, players: list[list[str]]) -> RDD:
    """Arrays for many plays at a time: ``epa`` of each, then for everybody on
    the field the number of the play and the player's place among all."""
    shared = rows.sparkSession.sparkContext.broadcast(players)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [pa.array(ids, pa.string()) for ids in shared.value]
        for batch in batches:
            play, player, first = [], [], 0
            for side, ids in zip(SIDES, known):
                play.append(pc.list_parent_indices(batch[side]).to_numpy())
                player.append(first + pc.index_in(pc.list_flatten(batch[side]), ids).to_numpy())
                first += len(ids)
            yield pa.RecordBatch.from_pydict({
                "epa": [batch["epa"].to_numpy().tobytes()],
                "play": [np.concatenate(play).astype(np.int32).tobytes()],
                "player": [np.concatenate(player).astype(np.int32).tobytes()]})

    return rows.mapInArrow(pack, "epa binary, play binary, player binary").rdd.map(lambda r: (
        np.frombuffer(r.epa, np.float64), np.frombuffer(r.play, np.int32), np.frombuffer(r.player, np.int32)))


def _player_sums(packed: RDD, size: int, of_play: Callable[..., np.ndarray]) -> np.ndarray:
    """For every player, the sum of ``of_play`` over the plays on the field."""
    def sums(batches: Iterable[tuple]) -> Iterator[np.ndarray]:
        total = np.zeros(size)
        for epa, play, player in batches:
            total += np.bincount(player, of_play(epa, play, player)[play], minlength=size)
        yield total

    return packed.mapPartitions(sums).treeReduce(np.add)
