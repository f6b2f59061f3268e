"""Ranking play calls by what they have gained in similar situations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.operators.tendencies import mean_finite

BUCKET = ["down", "distance_bucket", "field_zone"]


def rank_play_calls(current: DataFrame, k: int = 3, min_plays: int = 20) -> DataFrame:
    """Top k calls per down, distance and field-zone bucket by mean yards.

    One partial aggregate down to (bucket, call) rows, then a window over
    those few rows; ties go to the smaller call name.
    """
    rows = (current.select("down", "ydstogo", "yardline_100", "yards_gained", "epa",
                           X.play_call().alias("call"))
            .filter(F.col("call").isNotNull() & F.col("down").isNotNull()
                    & F.col("ydstogo").isNotNull() & F.col("yardline_100").isNotNull()
                    & F.col("yards_gained").isNotNull()))
    stats = (rows.groupBy("down", X.distance_bucket().alias("distance_bucket"),
                          X.field_zone().alias("field_zone"), "call")
             .agg(F.count(F.lit(1)).alias("plays"),
                  F.avg(F.col("yards_gained").cast("double")).alias("mean_yards"),
                  mean_finite("epa").alias("mean_epa"))
             .filter(F.col("plays") >= min_plays))
    w = Window.partitionBy(*BUCKET).orderBy(F.col("mean_yards").desc(), F.col("call").asc())
    return (stats.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(*BUCKET, "rank", "call", "plays", "mean_yards", "mean_epa"))


def recommend_calls(situations: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each requested situation gets the ranked calls of its bucket.

    The ranked table holds at most k rows per bucket and the buckets are a
    fixed grid over the downs present, so it is broadcast; the situations
    are never shuffled.
    """
    cases = (situations
             .filter(F.col("down").isNotNull() & F.col("ydstogo").isNotNull()
                     & F.col("yardline_100").isNotNull())
             .select("case_id", "down", X.distance_bucket().alias("distance_bucket"),
                     X.field_zone().alias("field_zone")))
    calls = F.broadcast(ranked.select(*BUCKET, "rank", "call", "plays", "mean_yards"))
    return cases.join(calls, on=BUCKET, how="inner").select(
        "case_id", "rank", "call", "plays", "mean_yards")


def expected_yards_by_call(current: DataFrame) -> DataFrame:
    """Mean and expected yards of every call per bucket, and expected EPA.

    Expected values are drawn from a call's own mean toward the bucket's, the
    more so the fewer plays the call has (empirical Bayes), so that one long
    gain does not put a rare call first. Ranks start at 1 in each bucket. One
    partial aggregate leads to (bucket, call) rows; all else works on those.
    """
    epa = X.finite("epa")
    rows = current.select("down", X.distance_bucket().alias("distance_bucket"),
                          X.field_zone().alias("field_zone"), X.play_call().alias("call"),
                          F.col("yards_gained").cast("double").alias("yards"), epa.alias("epa"),
                          "ydstogo", "yardline_100")
    stats = (rows.dropna(subset=["call", "down", "ydstogo", "yardline_100", "yards"])
             .groupBy(*BUCKET, "call")
             .agg(F.count("yards").alias("plays"), F.avg("yards").alias("mean_yards"),
                  F.var_pop("yards").alias("_var_yards"), F.count("epa").alias("_epa_plays"),
                  F.avg("epa").alias("_mean_epa"), F.var_pop("epa").alias("_var_epa")))
    valued = _with_shrunken_mean(stats, "expected_yards", "plays", "mean_yards", "_var_yards")
    valued = _with_shrunken_mean(valued, "expected_epa", "_epa_plays", "_mean_epa", "_var_epa")

    def rank(value: str):
        order = Window.partitionBy(*BUCKET).orderBy(F.desc_nulls_last(value), "call")
        return F.when(F.col(value).isNotNull(), F.row_number().over(order))

    return valued.select(*BUCKET, "call", "plays", "mean_yards", "expected_yards",
                         rank("expected_yards").alias("yards_rank"), "expected_epa",
                         rank("expected_epa").alias("epa_rank"))


def _with_shrunken_mean(stats: DataFrame, out: str, plays: str, mean: str,
                        variance: str) -> DataFrame:
    """Add ``out``: each call's mean drawn toward its bucket's. The spread
    between calls is what their means vary beyond the noise within calls."""
    n, m = F.col(plays), F.col(mean)
    bucket = Window.partitionBy(*BUCKET)
    sums = stats.withColumns({
        "_n": F.sum(n).over(bucket), "_calls": F.count(m).over(bucket),
        "_squares": F.sum(n * n).over(bucket),
        "_within": F.sum(n * F.col(variance)).over(bucket),
        "_centre": F.try_divide(F.sum(n * m).over(bucket), F.sum(n).over(bucket))})
    apart = F.sum(n * F.pow(m - F.col("_centre"), F.lit(2))).over(bucket)
    others = F.col("_calls") - 1
    noise = F.try_divide(F.col("_within"), F.col("_n") - F.col("_calls"))
    spread = F.try_divide(apart - noise * others,
                          F.col("_n") - F.try_divide(F.col("_squares"), F.col("_n")))
    share = F.try_divide(n * F.col("_spread"), n * F.col("_spread") + F.col("_noise"))
    drawn = F.col("_centre") + (m - F.col("_centre")) * share
    return (sums.withColumns({"_noise": noise, "_spread": spread})
            .withColumn(out, F.when(n > 0, F.when((others > 0) & (F.col("_spread") > 0), drawn)
                                    .otherwise(F.col("_centre"))))
            .drop("_n", "_calls", "_squares", "_within", "_centre", "_noise", "_spread"))


def backtest_recommended_calls(current: DataFrame, k: int = 3, min_plays: int = 20) -> DataFrame:
    """Per season but the first, what plays gained that followed the top ``k``
    calls of all earlier seasons, and what other plays gained.

    ``gain`` compares plays of the same down, distance bucket and field zone.
    Plays are summed up per season, bucket and call in one pass; all else,
    earlier seasons included, works on these few sums.
    """
    sums = (current.select("season", "down", "ydstogo", "yardline_100", "yards_gained",
                           X.distance_bucket().alias("distance_bucket"),
                           X.field_zone().alias("field_zone"), X.play_call().alias("call"))
            .dropna(subset=["call", "down", "ydstogo", "yardline_100", "yards_gained"])
            .groupBy("season", *BUCKET, "call")
            .agg(F.count("*").alias("plays"), F.sum("yards_gained").alias("yards")))
    season_bucket = ["season", *BUCKET]
    last = F.max("season").over(Window.partitionBy(*BUCKET))
    best = Window.partitionBy(*season_bucket).orderBy(F.desc("_mean"), "call")
    recommended = (sums.withColumn("_last", last).filter(F.col("season") < F.col("_last"))
                   .withColumn("season", F.explode(F.sequence(F.col("season") + 1, F.col("_last"))))
                   .groupBy(*season_bucket, "call")
                   .agg(F.sum("plays").alias("_plays"), (F.sum("yards") / F.sum("plays")).alias("_mean"))
                   .filter(F.col("_plays") >= min_plays)
                   .withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= k)
                   .groupBy(*season_bucket).agg(F.collect_set("call").alias("_calls")))
    follows = F.array_contains("_calls", F.col("call"))

    def total(value: str, among):
        return F.coalesce(F.sum(F.when(among, F.col(value))), F.lit(0))

    buckets = sums.join(recommended, on=season_bucket, how="left").groupBy(*season_bucket).agg(
        total("plays", follows).alias("followed"), total("yards", follows).alias("followed_yards"),
        total("plays", ~follows).alias("other"), total("yards", ~follows).alias("other_yards"))
    both = (F.col("followed") > 0) & (F.col("other") > 0)
    expected = F.col("followed") * F.try_divide(F.col("other_yards"), F.col("other"))
    seasons = buckets.groupBy("season").agg(
        F.sum("followed").alias("followed_plays"), F.sum("other").alias("other_plays"),
        F.try_divide(F.sum("followed_yards"), F.sum("followed")).alias("followed_yards"),
        F.try_divide(F.sum("other_yards"), F.sum("other")).alias("other_yards"),
        F.try_divide(F.sum(F.when(both, F.col("followed_yards") - expected)),
                     F.sum(F.when(both, F.col("followed")))).alias("gain"))
    return (seasons.withColumn("_place", F.row_number().over(Window.orderBy("season")))
            .filter(F.col("_place") > 1).drop("_place"))
