"""Approximate summaries and seeded sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY


def approx_yards_quantiles(current: DataFrame, probabilities=(0.1, 0.5, 0.9),
                           accuracy: int = 10000) -> DataFrame:
    """Per run and pass: approximate yards quantiles (Greenwald-Khanna
    sketches merged map-side; rank error at most 1/accuracy)."""
    rows = current.filter(X.is_run_or_pass() & F.col("yards_gained").isNotNull())
    q = F.percentile_approx(F.col("yards_gained"), list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return (rows.groupBy("play_type").agg(q.alias("_q"))
            .select("play_type", *[F.col("_q")[i].cast("double").alias(n)
                                   for i, n in enumerate(names)]))


def sample_plays_by_type(current: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each run or pass with probability ``fraction``, decided by a
    seeded hash of its key alone (rerun- and partition-independent)."""
    rows = current.filter(X.is_run_or_pass())
    return (rows.filter(X.unit_hash(seed, "game_id", "play_id") < F.lit(fraction))
            .select(*KEY, "play_type"))


def approx_top_calls(current: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent named calls.

    Calls are a small vocabulary (directions times gaps, lengths times
    locations), so the counts come from one partial aggregate and are exact;
    only n rows leave the final top-n.
    """
    calls = current.select(X.play_call().alias("call")).filter(F.col("call").isNotNull())
    return (calls.groupBy("call").agg(F.count(F.lit(1)).cast("double").alias("approx_plays"))
            .orderBy(F.col("approx_plays").desc(), F.col("call"))
            .limit(n))
