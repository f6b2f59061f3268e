"""Cleaning of the delivered play table into situation and decision sets.

These jobs read plays as delivered (repeats and superseded versions
included): they are projections and filters only, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import (
    DECISION, DECISION_PLAY_TYPES, DECISION_REQUIRED, RUN_OUTCOME, SITUATION)


class MissingColumnError(ValueError):
    """A column the job cannot work without is absent from its input."""


def require_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise MissingColumnError(f"input lacks required column(s): {', '.join(missing)}")


def select_existing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def decision_plays(df: DataFrame) -> DataFrame:
    """Rows whose play_type is exactly run, pass, field_goal or punt."""
    return df.filter(F.col("play_type").isin(*DECISION_PLAY_TYPES))


def drop_missing_critical(df: DataFrame) -> DataFrame:
    """Drop rows with a null down, ydstogo or yardline_100."""
    return df.filter(F.col("down").isNotNull() & F.col("ydstogo").isNotNull()
                     & F.col("yardline_100").isNotNull())


def clean_decisions(plays: DataFrame, columns: list[str] = DECISION) -> DataFrame:
    """Decision plays with a known situation, projected to the decision columns.

    The four required columns are checked before anything else; other
    decision columns are kept when present. Idempotent on its own output.
    """
    require_columns(plays, DECISION_REQUIRED)
    return drop_missing_critical(decision_plays(select_existing(plays, columns)))


def select_situation(df: DataFrame) -> DataFrame:
    require_columns(df, SITUATION)
    return df.select(*SITUATION)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows where any column is null (blank text is not null)."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def clean_situations(plays: DataFrame) -> DataFrame:
    """The 16 situation columns, rows missing any of them dropped."""
    return drop_incomplete(select_situation(plays))


def run_outcomes(plays: DataFrame) -> DataFrame:
    """Situation plus run outcome columns for every row; nulls kept."""
    require_columns(plays, RUN_OUTCOME)
    return plays.select(*RUN_OUTCOME)


def cleaning_audit(plays: DataFrame) -> DataFrame:
    """Rows and columns of the situation projection before and after the
    null drop, counted in one pass."""
    proj = select_situation(plays)
    complete = F.lit(True)
    for c in SITUATION:
        complete = complete & F.col(c).isNotNull()
    width = len(SITUATION)
    counts = proj.agg(F.count(F.lit(1)).alias("before"),
                      F.count_if(complete).alias("after"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("before").alias("stage"), F.col("before").alias("rows"),
                 F.lit(width).alias("columns")),
        F.struct(F.lit("after").alias("stage"), F.col("after").alias("rows"),
                 F.lit(width).alias("columns")))).alias("s")).select("s.*")


def first_plays(plays: DataFrame, n: int = 50) -> DataFrame:
    """The n cleaned situation rows smallest by (game_id, play_id, feed_ts).

    Sort plus limit runs as a per-partition top-n followed by a merge of n
    rows per partition, never a full sort.
    """
    complete = F.lit(True)
    for c in SITUATION:
        complete = complete & F.col(c).isNotNull()
    return (plays.select(*SITUATION, "feed_ts")
            .filter(complete)
            .orderBy("game_id", "play_id", "feed_ts")
            .limit(n)
            .select(*SITUATION))
