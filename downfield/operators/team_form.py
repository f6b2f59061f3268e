"""Both teams' season form as it was known when a situation was requested.

Corrections keep arriving for years, so the current play table cannot say what
was known at an earlier moment. The delivered versions can: each one takes back
what the version before it added to a team's totals and adds its own values.
Summing these changes up to a moment gives the totals known then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY

TEAM = ["side", "team", "season"]
TOTALS = ["plays", "passes", "epa_plays", "epa"]
HOUR = 3_600_000_000  # microseconds


def _changes(state: Column, sign: int) -> list[Column]:
    """What one version of a play adds to (or takes from) its two teams."""
    value = X.finite(state["epa"])
    return [F.struct(
        F.lit(side).alias("side"), state[team].alias("team"), state["season"].alias("season"),
        (F.lit(sign) * X.is_run_or_pass(state["play_type"]).cast("bigint")).alias("plays"),
        (F.lit(sign) * (state["play_type"] == "pass").cast("bigint")).alias("passes"),
        (F.lit(sign) * value.isNotNull().cast("bigint")).alias("epa_plays"),
        (F.lit(sign) * F.coalesce(value, F.lit(0.0))).alias("epa"),
    ) for side, team in (("offense", "posteam"), ("defense", "defteam"))]


def total_changes(plays: DataFrame) -> DataFrame:
    """Changes of every team's season totals, with the moment ``at`` (in
    microseconds) they became known. Repeated rows change nothing."""
    state = F.struct("season", "posteam", "defteam", "play_type", "epa")
    earlier = F.lag("now").over(Window.partitionBy(*KEY).orderBy("feed_ts"))
    versions = (plays.select(*KEY, "feed_ts", state.alias("now")).withColumn("before", earlier)
                .filter(~F.col("now").eqNullSafe(F.col("before"))))
    changes = F.explode(F.array(*_changes(F.col("now"), 1), *_changes(F.col("before"), -1)))
    return (versions.select(F.unix_micros("feed_ts").alias("at"), changes.alias("change"))
            .select("at", "change.*").filter(F.col("team").isNotNull() & (F.col("plays") != 0)))


def _running_totals(changes: DataFrame) -> DataFrame:
    """Totals after each moment. They are summed within hours first, so that no
    task has to go through all changes of a team."""
    hour = F.floor(F.col("at") / HOUR)
    moments = (changes.groupBy(*TEAM, "at").agg(*[F.sum(c).alias(c) for c in TOTALS],
                                                F.max("asked").alias("asked"))
               .withColumn("_hour", hour))
    so_far = (Window.partitionBy(*TEAM, "_hour").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours_before = (Window.partitionBy(*TEAM).orderBy("_hour")
                    .rowsBetween(Window.unboundedPreceding, -1))
    hours = (changes.groupBy(*TEAM, hour.alias("_hour")).agg(*[F.sum(c).alias(c) for c in TOTALS])
             .select(*TEAM, "_hour", *[F.coalesce(F.sum(c).over(hours_before), F.lit(0))
                                       .alias(f"_{c}") for c in TOTALS]))
    return (moments
            .select(*TEAM, "at", "asked", "_hour", *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
            .filter("asked").join(hours, on=[*TEAM, "_hour"])
            .select(*TEAM, "at", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in TOTALS]))


def team_form_at_request(situations: DataFrame, plays: DataFrame) -> DataFrame:
    """Per case, the offence's and the defence's plays, pass ratio and mean EPA
    in the latest season of which any of their runs or passes were known.

    ``plays`` holds delivered versions, not current plays. Defence columns tell
    what the defence's opponents did. A team that is null or unknown by then
    has 0 plays and nulls.
    """
    at = F.unix_micros("requested_at").alias("at")
    sides = [("offense", "posteam"), ("defense", "defteam")]

    def both(df: DataFrame, *others: str | Column) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(s).alias("side"), F.col(t).alias("team")) for s, t in sides])
        return (df.select(F.explode(pairs).alias("_pair"), *others).select("_pair.*", "*").drop("_pair")
                .filter(F.col("team").isNotNull()).distinct())

    # A request is a moment without changes in each season its team has played.
    requests = both(situations, at).join(both(plays, "season"), on=["side", "team"])
    nothing = [F.lit(0).cast("double" if c == "epa" else "bigint").alias(c) for c in TOTALS]
    changes = total_changes(plays).withColumn("asked", F.lit(False)).unionByName(
        requests.select("at", *TEAM, *nothing, F.lit(True).alias("asked")))
    known = (_running_totals(changes).filter(F.col("plays") > 0).groupBy("side", "team", "at")
             .agg(F.max_by(F.struct("season", *TOTALS), "season").alias("form")))

    result = situations.select("case_id", "posteam", "defteam", at)
    for side, team in sides:
        form = known.filter(F.col("side") == side).select(
            F.col("team").alias(team), "at", F.col("form.season").alias(f"{side}_season"),
            F.col("form.plays").alias(f"{side}_plays"),
            (F.col("form.passes") / F.col("form.plays")).alias(f"{side}_pass_ratio"),
            F.when(F.col("form.epa_plays") > 0, F.col("form.epa") / F.col("form.epa_plays"))
            .alias(f"{side}_epa"))
        result = result.join(form, on=[team, "at"], how="left").fillna(0, [f"{side}_plays"])
    return result.select("case_id", *[f"{side}_{c}" for side, _ in sides
                                      for c in ("season", "plays", "pass_ratio", "epa")])
