"""Comparing the choices on fourth down by the points that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY
from downfield.operators.game_flow import with_next_score_points


def fourth_down_options(current: DataFrame, results: DataFrame, reach: int = 10,
                        min_plays: int = 20) -> DataFrame:
    """What going for it, punting and kicking have led to around each yard line.

    Going for it is told apart by distance bucket; the other choices have a null
    one. Plays are summed up per yard line first, and only these few sums are
    added up over the lines within ``reach``. ``results`` may repeat rows.
    """
    kicks = results.groupBy(*KEY).agg(F.max("field_goal_result").alias("_kick"))
    go = X.is_run_or_pass()
    made = (F.when(go, F.coalesce(F.col("yards_gained") >= F.col("ydstogo"), F.lit(False)))
            .when(F.col("play_type") == "field_goal", F.col("_kick") == "made"))
    past = (with_next_score_points(current)
            .filter((F.col("down") == 4) & F.col("yardline_100").isNotNull()
                    & ((go & F.col("ydstogo").isNotNull())
                       | F.col("play_type").isin("punt", "field_goal")))
            .join(kicks, on=KEY, how="left")
            .groupBy(F.when(go, "go").otherwise(F.col("play_type")).alias("choice"),
                     F.when(go, X.distance_bucket()).alias("distance_bucket"), "yardline_100")
            .agg(F.count("*").alias("plays"), F.sum("next_score_points").alias("points"),
                 F.count(made).alias("tried"), F.count_if(made).alias("made")))
    near = F.explode(F.sequence(F.col("yardline_100") - reach, F.col("yardline_100") + reach))
    return (past.withColumn("yardline_100", near)
            .groupBy("choice", "distance_bucket", "yardline_100")
            .agg(F.sum("plays").alias("plays"),
                 (F.sum("points") / F.sum("plays")).alias("expected_points"),
                 F.try_divide(F.sum("made"), F.sum("tried")).alias("success_rate"))
            .filter(F.col("plays") >= min_plays))


def advise_fourth_downs(situations: DataFrame, options: DataFrame) -> DataFrame:
    """Every requested fourth down with its choices, best expected points first.

    Choices are ranked once per yard line and distance bucket, not per case.
    """
    spot = ["_bucket", "yardline_100"]
    cases = (situations.filter((F.col("down") == 4) & F.col("ydstogo").isNotNull()
                               & F.col("yardline_100").isNotNull())
             .select("case_id", X.distance_bucket().alias("_bucket"), "yardline_100"))
    order = Window.partitionBy(*spot).orderBy(F.desc("expected_points"), "choice")
    ranked = (cases.select(*spot).distinct().join(options, on="yardline_100")
              .filter(F.coalesce(F.col("distance_bucket") == F.col("_bucket"), F.lit(True)))
              .withColumn("rank", F.row_number().over(order)))
    return cases.join(ranked, on=spot).select(
        "case_id", "choice", "rank", "plays", "expected_points", "success_rate")
