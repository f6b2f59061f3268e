"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and push down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from downfield.functions.columns import RUN_PASS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_run_or_pass(play_type: str | Column = "play_type") -> Column:
    """True when play_type is exactly run or pass (case and blanks matter)."""
    return col(play_type).isin(*RUN_PASS)


def finite(c: str | Column) -> Column:
    """The value, with NaN turned into null."""
    c = col(c)
    return F.when(~F.isnan(c), c)



def distance_bucket(ydstogo: str | Column = "ydstogo") -> Column:
    """1-3, 4-7 or 8+ yards to go; null stays null."""
    y = col(ydstogo)
    return (F.when(y <= 3, F.lit("1-3"))
            .when(y <= 7, F.lit("4-7"))
            .when(y.isNotNull(), F.lit("8+")))


def field_zone(yardline_100: str | Column = "yardline_100") -> Column:
    """1-20, 21-50, 51-80 or 81+ yards from the opponent's end zone."""
    y = col(yardline_100)
    return (F.when(y <= 20, F.lit("1-20"))
            .when(y <= 50, F.lit("21-50"))
            .when(y <= 80, F.lit("51-80"))
            .when(y.isNotNull(), F.lit("81+")))


def score_state(score_differential: str | Column = "score_differential") -> Column:
    """trailing, tied or leading, from the offence's view."""
    s = col(score_differential)
    return (F.when(s < 0, F.lit("trailing"))
            .when(s == 0, F.lit("tied"))
            .when(s > 0, F.lit("leading")))


def two_minute(half_seconds_remaining: str | Column = "half_seconds_remaining") -> Column:
    """1 inside the last two minutes of a half, else 0; null stays null."""
    h = col(half_seconds_remaining)
    return F.when(h.isNotNull(), (h <= 120).cast("int"))


def success_label(down: str | Column = "down", ydstogo: str | Column = "ydstogo",
                  yards_gained: str | Column = "yards_gained") -> Column:
    """1 when the gain reaches 40% of the distance on first down, 60% on
    second and all of it on later downs; integer arithmetic, null on null."""
    d, togo, gain = col(down), col(ydstogo), col(yards_gained)
    need = (F.when(d == 1, F.lit(4)).when(d == 2, F.lit(6)).otherwise(F.lit(10))
            * togo.cast("bigint"))
    ok = gain.cast("bigint") * 10 >= need
    return F.when(d.isNotNull() & togo.isNotNull() & gain.isNotNull(),
                  ok.cast("int"))


def play_call(play_type: str | Column = "play_type",
              run_location: str | Column = "run_location",
              run_gap: str | Column = "run_gap",
              pass_length: str | Column = "pass_length",
              pass_location: str | Column = "pass_location") -> Column:
    """run_<location>[_<gap>] or pass_<length>_<location>; else null."""
    pt, rl, rg = col(play_type), col(run_location), col(run_gap)
    pl, ploc = col(pass_length), col(pass_location)
    run_call = F.when(rg.isNotNull(), F.concat(F.lit("run_"), rl, F.lit("_"), rg)) \
        .otherwise(F.concat(F.lit("run_"), rl))
    return (F.when((pt == "run") & rl.isNotNull(), run_call)
            .when((pt == "pass") & pl.isNotNull() & ploc.isNotNull(),
                  F.concat(F.lit("pass_"), pl, F.lit("_"), ploc)))


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) fixed by the seed and the given values only.

    Uses the 64-bit xxHash of the seed and the values, so the result does not
    depend on partitioning, order or other rows.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])
    return (F.shiftright(h, 11).cast("double") + F.lit(float(2 ** 52))) / F.lit(float(2 ** 53))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
