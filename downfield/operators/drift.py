"""How far a season's values have moved from those of earlier seasons.

A season is reduced to a profile of every feature: its missing values, a
quantile sketch of its numbers and the counts of its texts. Profiles add up, so
earlier seasons are compared without reading their plays again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import CATEGORICAL_FEATURES, MODEL_FEATURES

TEXTS = [*CATEGORICAL_FEATURES, "play_type"]
FEATURES = [*MODEL_FEATURES, "play_type", "yards_gained"]
SKETCH_SIZE = 4096  # ranks are right to about 0.001
STEPS = 1000  # quantiles that stand for a sketch in comparisons


def season_profiles(plays: DataFrame) -> DataFrame:
    """One row per season and feature: ``plays``, ``missing`` (null or NaN), and
    either a ``sketch`` of its numbers or the counts of its ``texts``.

    Rows are summed up where they are read; what is shuffled are sums per season,
    feature and text.
    """
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 (no_number if c in TEXTS else X.finite(F.col(c).cast("double"))).alias("number"),
                 (F.col(c) if c in TEXTS else no_text).alias("text")) for c in FEATURES]))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = (plays.select("season", values.alias("value")).select("season", "value.*")
              .groupBy("season", "feature", "text")
              .agg(F.count("*").alias("plays"), F.count_if(~known).alias("missing"),
                   F.count("number").alias("numbers"),
                   F.kll_sketch_agg_double("number", SKETCH_SIZE).alias("sketch")))
    entry = F.when(F.col("text").isNotNull(), F.struct("text", "plays"))
    return counts.groupBy("season", "feature").agg(
        F.sum("plays").alias("plays"), F.sum("missing").alias("missing"),
        F.max(F.when(F.col("numbers") > 0, F.col("sketch"))).alias("sketch"),
        F.collect_list(entry).alias("texts"))


def _largest_gaps(now: DataFrame, then: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the largest difference between two sketches' shares of values up
    to any value. Each sketch stands for ``STEPS`` quantiles of equal weight."""
    ranks = ", ".join(f"{(i + 0.5) / STEPS}D" for i in range(STEPS))
    values = F.expr(f"explode(kll_sketch_get_quantile_double(sketch, array({ranks})))").alias("value")
    sides = [df.filter(F.col("sketch").isNotNull()).select(*key, values, F.lit(sign).alias("gap"))
             for df, sign in ((now, 1), (then, -1))]
    up_to = (Window.partitionBy(*key).orderBy("value")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sides[0].unionByName(sides[1]).groupBy(*key, "value").agg(F.sum("gap").alias("gap"))
            .select(*key, F.abs(F.sum("gap").over(up_to)).alias("gap"))
            .groupBy(*key).agg((F.max("gap") / STEPS).alias("_number_shift")))


def season_drift(profiles: DataFrame) -> DataFrame:
    """Every season but the first against all seasons before it, per feature:
    the change in the share of missing values, and the ``shift`` of the others
    from 0 (unchanged) to 1 (nothing in common).

    For numbers, shift is the Kolmogorov-Smirnov distance, for texts the total
    variation distance; it is null if either side has no values.
    """
    key = ["season", "feature"]
    last = F.max("season").over(Window.partitionBy("feature"))
    before = (profiles.withColumn("_last", last).filter(F.col("season") < F.col("_last"))
              .withColumn("season", F.explode(F.sequence(F.col("season") + 1, F.col("_last")))))
    earlier = before.groupBy(*key).agg(
        F.sum("plays").alias("_plays"), F.sum("missing").alias("_missing"),
        F.count("sketch").alias("_sketches"))
    merged = before.filter(F.col("sketch").isNotNull()).groupBy(*key).agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))

    def text_counts(df: DataFrame, name: str) -> DataFrame:
        return (df.select(*key, F.inline("texts")).groupBy(*key, "text")
                .agg(F.sum("plays").alias(name)))

    def share(name: str) -> Column:
        n = F.coalesce(F.col(name), F.lit(0))
        return F.try_divide(n, F.sum(n).over(Window.partitionBy(*key)))

    texts = (text_counts(profiles, "_now").join(text_counts(before, "_then"), on=[*key, "text"],
                                                how="full")
             .select(*key, F.abs(share("_now") - share("_then")).alias("_gap"))
             .groupBy(*key).agg((F.sum("_gap") / 2).alias("_text_shift")))
    both = F.col("sketch").isNotNull() & (F.col("_sketches") > 0)
    return (profiles.join(earlier, on=key).join(texts, on=key, how="left")
            .join(_largest_gaps(profiles, merged, key), on=key, how="left")
            .select(*key, "plays", (F.col("missing") / F.col("plays")
                                    - F.col("_missing") / F.col("_plays")).alias("missing_change"),
                    F.coalesce("_text_shift", F.when(both, F.col("_number_shift"))).alias("shift")))
