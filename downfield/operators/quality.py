"""Data-quality reports and rule-based validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from downfield.functions.columns import KEY, KNOWN_PLAY_TYPES, MODEL_FEATURES

PLAY_RULES = ["down_range", "ydstogo_range", "yardline_range", "qtr_range",
              "timeout_range", "score_mismatch", "play_type_unknown"]

SITUATION_PROBLEMS = ["unknown_posteam", "unknown_defteam", "missing_input", "down_range",
                      "yardline_range", "probability_range", "half_unknown"]

GAME_HALVES = ["Half1", "Half2", "Overtime"]


def _unpivot(one_row: DataFrame, items: list[tuple[str, list[Column]]],
             names: list[str]) -> DataFrame:
    """Turn one wide row into one row per item."""
    structs = [F.struct(F.lit(key).alias(names[0]),
                        *[c.alias(n) for c, n in zip(values, names[1:])])
               for key, values in items]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def column_null_report(plays: DataFrame) -> DataFrame:
    """Nulls and NaN values of every column, counted in a single pass.

    The aggregate and the unpivot are each one SQL expression list, so the
    plan is built in a handful of calls however wide the table is.
    """
    aggs = ["count(1) AS _rows"]
    items = []
    for i, field in enumerate(plays.schema.fields):
        name = "`" + field.name.replace("`", "``") + "`"
        is_double = isinstance(field.dataType, (DoubleType, FloatType))
        aggs.append(f"count_if({name} IS NULL) AS _n{i}")
        aggs.append(f"count_if(isnan({name})) AS _x{i}" if is_double else f"CAST(0 AS BIGINT) AS _x{i}")
        label = field.name.replace("\\", "\\\\").replace("'", "\\'")
        items.append(f"'{label}', _rows, _n{i}, _x{i}")
    wide = plays.selectExpr(*aggs)
    stack = f"stack({len(items)}, {', '.join(items)}) AS (column_name, row_count, null_count, nan_count)"
    return wide.selectExpr(stack)


def duplicate_play_keys(plays: DataFrame) -> DataFrame:
    """Play keys delivered more than once.

    Rows equal in (game_id, play_id, feed_ts) are identical copies, so the
    distinct rows of a key are its distinct feed_ts values and only the key
    and timestamp are shuffled.
    """
    return (plays.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("feed_ts").alias("versions"),
                 F.min("feed_ts").alias("first_feed_ts"),
                 F.max("feed_ts").alias("last_feed_ts"))
            .filter(F.col("rows") > 1)
            .select(*KEY, "rows", "versions",
                    (F.col("rows") - F.col("versions")).alias("exact_repeats"),
                    "first_feed_ts", "last_feed_ts"))


def play_rule_checks(df: DataFrame) -> list[tuple[str, Column]]:
    """(rule, broken) pairs; a rule is only checked when its inputs are set."""
    c = F.col

    def outside(name: str, low: int, high: int) -> Column:
        return c(name).isNotNull() & ~c(name).between(low, high)

    timeouts = ["posteam_timeouts_remaining", "defteam_timeouts_remaining"]
    return [
        ("down_range", outside("down", 1, 4)),
        ("ydstogo_range", outside("ydstogo", 0, 99)),
        ("yardline_range", outside("yardline_100", 1, 99)),
        ("qtr_range", outside("qtr", 1, 5)),
        ("timeout_range", c(timeouts[0]).isNotNull() & c(timeouts[1]).isNotNull()
         & (~c(timeouts[0]).between(0, 3) | ~c(timeouts[1]).between(0, 3))),
        ("score_mismatch", c("score_differential").isNotNull() & c("posteam_score").isNotNull()
         & c("defteam_score").isNotNull()
         & (c("score_differential") != c("posteam_score") - c("defteam_score"))),
        ("play_type_unknown", c("play_type").isNotNull() & ~c("play_type").isin(*KNOWN_PLAY_TYPES)),
    ]


def broken_rules(df: DataFrame) -> Column:
    """Array of the rule names a row breaks (empty when it is clean)."""
    flagged = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in play_rule_checks(df)])
    return F.filter(flagged, lambda r: r.isNotNull())


def with_broken_rules(current: DataFrame) -> DataFrame:
    return current.withColumn("broken_rules", broken_rules(current))


def rule_failures(validated: DataFrame) -> DataFrame:
    """One row per play and broken rule."""
    return validated.select(*KEY, F.explode("broken_rules").alias("rule"))


def rule_violations(current: DataFrame) -> DataFrame:
    """Plays breaking each rule, all rules listed, in one pass."""
    checks = play_rule_checks(current)
    wide = current.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(checks)])
    return _unpivot(wide, [(rule, [F.col(f"_r{i}")]) for i, (rule, _) in enumerate(checks)],
                    ["rule", "plays"])


def situation_problems(situations: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per scoring request and problem found.

    Team codes are checked against the team table, a fixed 32-row dimension,
    joined by broadcast.
    """
    codes = teams.select("team_abbr").distinct()
    known_pos = F.broadcast(codes.select(F.col("team_abbr").alias("_pos_known")))
    known_def = F.broadcast(codes.select(F.col("team_abbr").alias("_def_known")))
    df = (situations
          .join(known_pos, F.col("posteam") == F.col("_pos_known"), "left")
          .join(known_def, F.col("defteam") == F.col("_def_known"), "left"))
    c = F.col
    doubles = ["wp", "vegas_wp", "ep"]
    missing = F.lit(False)
    for name in MODEL_FEATURES:
        missing = missing | c(name).isNull()
    for name in doubles:
        missing = missing | F.isnan(c(name))

    def outside(name: str, low, high) -> Column:
        return c(name).isNotNull() & ~c(name).between(low, high)

    checks = [
        ("unknown_posteam", c("posteam").isNotNull() & c("_pos_known").isNull()),
        ("unknown_defteam", c("defteam").isNotNull() & c("_def_known").isNull()),
        ("missing_input", missing),
        ("down_range", outside("down", 1, 4)),
        ("yardline_range", outside("yardline_100", 1, 99)),
        ("probability_range", outside("wp", 0, 1) | outside("vegas_wp", 0, 1)),
        ("half_unknown", c("game_half").isNotNull() & ~c("game_half").isin(*GAME_HALVES)),
    ]
    flagged = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return df.select("case_id", F.explode(flagged).alias("problem"))


def late_play_corrections(plays: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per game: plays, corrected plays and versions delivered late.

    Versions are shuffled once, by game; the per-version, per-play and
    per-game aggregates all reuse that partitioning.
    """
    versions = plays.select("game_id", "play_id", "feed_ts")
    game_first = F.min("feed_ts").over(Window.partitionBy("game_id"))
    versions = versions.withColumn("_late", F.col("feed_ts") > game_first
                                   + F.make_interval(hours=F.lit(late_after_hours)))
    distinct = versions.groupBy("game_id", "play_id", "feed_ts").agg(F.max("_late").alias("_late"))
    per_play = distinct.groupBy("game_id", "play_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.count_if("_late").alias("_late_versions"),
        F.max("feed_ts").alias("_last"))
    return per_play.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_versions") > 1).alias("corrected_plays"),
        F.sum("_late_versions").cast("bigint").alias("late_versions"),
        F.max("_last").alias("last_feed_ts"))
