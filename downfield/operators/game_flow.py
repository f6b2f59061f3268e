"""Drive and game context from ordered plays, with window functions.

Windows are partitioned by game (or game and drive): a game is a few hundred
plays, so partitions stay small however large the league history grows,
and no value of a play uses that play's own outcome unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY


def _rp() -> Column:
    return X.is_run_or_pass()


def drive_context_columns(drive: str = "drive") -> dict[str, Column]:
    """What was known of a play's drive before the snap, over windows by game
    and the given drive column."""
    order = Window.partitionBy("game_id", drive).orderBy("play_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rp = _rp()
    yards = F.when(rp, F.coalesce(F.col("yards_gained"), F.lit(0))).cast("bigint")
    return {
        "drive_play_count": F.coalesce(F.sum(rp.cast("bigint")).over(before), F.lit(0)).cast("bigint"),
        "drive_net_yards": F.coalesce(F.sum(yards).over(before), F.lit(0)).cast("bigint"),
        "drive_start_yardline": F.min_by(F.col("yardline_100"), F.when(rp, F.col("play_id"))).over(upto),
        "drive_elapsed_seconds": (F.first(F.col("game_seconds_remaining")).over(upto)
                                  - F.col("game_seconds_remaining"))}


def running_drive_context(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("drive").isNotNull() & F.col("posteam").isNotNull())
    return rows.select(*KEY, "drive", *[c.alias(n) for n, c in drive_context_columns().items()])


def series_success_rate(drive: str = "drive") -> tuple[dict[str, Column], Column]:
    """The share of successful plays so far in a play's series of downs.

    Over run and pass plays, a series starts at the first play of a drive and
    at every later first down. Returns the columns to add first (the number of
    the play's series within its drive) and the rate over them: null on a
    series' first play and outside drives.
    """
    order = Window.partitionBy("game_id", drive).orderBy("play_id")
    starts = F.coalesce(F.col("down") == 1, F.lit(False)) & (F.lag("play_id").over(order).isNotNull())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (Window.partitionBy("game_id", drive, "_series").orderBy("play_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    rate = F.when(F.col(drive).isNotNull(), F.avg(F.col("success").cast("double")).over(before))
    return {"_starts": starts.cast("int"), "_series": F.sum("_starts").over(upto)}, rate


def team_epa_columns() -> dict[str, Column]:
    """Each team's rushing and passing EPA in the game before the snap."""
    before = (Window.partitionBy("game_id").orderBy("play_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    epa = F.coalesce(X.finite("epa"), F.lit(0.0))

    def running(play_type: str, side: str) -> Column:
        hit = (F.col("play_type") == play_type) & (F.col("posteam") == F.col(side))
        return F.coalesce(F.sum(F.when(hit, epa).otherwise(F.lit(0.0))).over(before),
                          F.lit(0.0))

    return {"home_rush_epa": running("run", "home_team"), "home_pass_epa": running("pass", "home_team"),
            "away_rush_epa": running("run", "away_team"), "away_pass_epa": running("pass", "away_team")}


def cumulative_team_epa(current: DataFrame) -> DataFrame:
    return current.select(*KEY, *[c.alias(n) for n, c in team_epa_columns().items()])


def drive_summaries(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("drive").isNotNull() & F.col("posteam").isNotNull())
    rp = _rp()
    return rows.groupBy("game_id", "drive").agg(
        F.min_by("posteam", "play_id").alias("posteam"),
        F.count_if(rp).alias("plays"),
        F.min_by(F.col("yardline_100"), F.when(rp, F.col("play_id"))).alias("start_yardline"),
        F.coalesce(F.sum(F.when(rp, F.coalesce(F.col("yards_gained"), F.lit(0))).cast("bigint")),
                   F.lit(0)).cast("bigint").alias("yards"),
        (F.max("game_seconds_remaining") - F.min("game_seconds_remaining")).alias("seconds_used"),
        F.coalesce(F.max((F.col("touchdown") == 1).cast("int")), F.lit(0)).alias("touchdown"))


def game_box_scores(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("posteam").isNotNull())
    rp = _rp()
    yards = F.coalesce(F.col("yards_gained"), F.lit(0)).cast("bigint")

    def total(c: Column, zero) -> Column:
        return F.coalesce(F.sum(c), F.lit(zero))

    return rows.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count_if(rp).alias("plays"),
        total(F.when(F.col("play_type") == "run", yards), 0).cast("bigint").alias("rush_yards"),
        total(F.when(F.col("play_type") == "pass", yards), 0).cast("bigint").alias("pass_yards"),
        F.sum(F.col("touchdown").cast("bigint")).alias("touchdowns"),
        total(F.when(rp, F.coalesce(X.finite("epa"), F.lit(0.0))), 0.0).alias("epa_total"),
        F.avg(F.when(rp, F.col("success").cast("double"))).alias("success_rate"))


def with_next_score_points(current: DataFrame) -> DataFrame:
    """Add next_score_points: net points of the half's next score, from the
    offence's view (0 when the half has no later score change).

    Scores are a step function over the plays of a half. A row whose totals
    differ from the previous row's starts a new step; the next score for any
    row is the first such step start after it: the last one before it when
    the half is read backwards, so each row is visited once.
    """
    rows = current.filter(F.col("posteam").isNotNull() & F.col("posteam_score").isNotNull()
                          & F.col("defteam_score").isNotNull())
    home_is_off = F.col("posteam") == F.col("home_team")
    away_is_off = F.col("posteam") == F.col("away_team")
    rows = rows.withColumn(
        "_home", F.when(home_is_off, F.col("posteam_score")).otherwise(F.col("defteam_score"))
    ).withColumn(
        "_away", F.when(away_is_off, F.col("posteam_score")).otherwise(F.col("defteam_score")))
    w = Window.partitionBy("game_id", "game_half").orderBy("play_id")
    prev_home = F.lag("_home").over(w)
    prev_away = F.lag("_away").over(w)
    changed = prev_home.isNull() | (prev_home != F.col("_home")) | (prev_away != F.col("_away"))
    rows = rows.withColumn("_step", F.when(changed, F.struct(F.col("_home").alias("h"),
                                                              F.col("_away").alias("a"))))
    backwards = (Window.partitionBy("game_id", "game_half").orderBy(F.desc("play_id"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.last("_step", ignorenulls=True).over(backwards)
    rows = rows.withColumn("_next", nxt)
    d_home = F.col("_next.h") - F.col("_home")
    d_away = F.col("_next.a") - F.col("_away")
    net = F.when(home_is_off, d_home - d_away).otherwise(d_away - d_home)
    return (rows.withColumn("next_score_points",
                            F.coalesce(net, F.lit(0)).cast("int"))
            .drop("_home", "_away", "_step", "_next"))


def next_score_points(current: DataFrame) -> DataFrame:
    return with_next_score_points(current).select(*KEY, "next_score_points")


def empirical_expected_points(current: DataFrame) -> DataFrame:
    rows = with_next_score_points(current).filter(
        _rp() & F.col("down").isNotNull() & F.col("ydstogo").isNotNull()
        & F.col("yardline_100").isNotNull())
    return (rows.groupBy("down", X.distance_bucket().alias("distance_bucket"),
                         X.field_zone().alias("field_zone"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.avg(F.col("next_score_points").cast("double")).alias("expected_points")))


def team_week_trend(current: DataFrame) -> DataFrame:
    """EPA per play of every team and game, and its mean over that game and
    the team's two before.

    A team's games are numbered within each year, and each year goes on where
    the one before it stopped. A game then counts towards its own number and
    the next two, so no task needs all games of a team.
    """
    rows = current.filter(_rp() & F.col("posteam").isNotNull() & X.finite("epa").isNotNull())
    games = rows.groupBy("posteam", "game_id").agg(
        F.min("game_date").alias("game_date"), F.count(F.lit(1)).alias("plays"),
        F.avg("epa").alias("epa_per_play")
    ).withColumn("_year", F.substring("game_date", 1, 4))
    in_year = Window.partitionBy("posteam", "_year").orderBy("game_date", "game_id")
    earlier_years = (Window.partitionBy("posteam").orderBy("_year")
                     .rowsBetween(Window.unboundedPreceding, -1))
    shifts = games.groupBy("posteam", "_year").agg(F.count(F.lit(1)).alias("_games")).select(
        "posteam", "_year", F.coalesce(F.sum("_games").over(earlier_years), F.lit(0)).alias("_shift"))
    numbered = (games.withColumn("_place", F.row_number().over(in_year))
                .join(shifts, on=["posteam", "_year"])
                .withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))))
    own = F.when(F.col("_later") == 0, F.struct("game_id", "game_date", "plays", "epa_per_play"))
    return (numbered.groupBy("posteam", (F.col("_place") + F.col("_shift") + F.col("_later"))
                             .alias("_number"))
            .agg(F.max(own).alias("_game"), F.avg("epa_per_play").alias("rolling3_epa"))
            .filter(F.col("_game").isNotNull())
            .select("posteam", "_game.*", "rolling3_epa"))


def drive_outcome_rates(current: DataFrame, results: DataFrame) -> DataFrame:
    """Per offence and season, the share of drives that end in a turnover,
    touchdown, field goal or punt. A drive has at most one outcome, the first
    of these that any of its plays shows; a turnover returned for a touchdown
    is a turnover. ``results`` may repeat rows."""
    lost = (F.col("interception") == 1) | (F.col("fumble_lost") == 1)
    of_play = results.groupBy(*KEY).agg(
        F.max(lost).alias("_lost"), F.max(F.col("field_goal_result") == "made").alias("_made"))
    rows = (current.filter(F.col("drive").isNotNull() & F.col("posteam").isNotNull())
            .select(*KEY, "drive", "posteam", "season", "touchdown", "play_type")
            .join(of_play, on=KEY, how="left"))
    outcome = (F.when(F.max("_lost"), "turnover")
               .when(F.max(F.col("touchdown") == 1), "touchdown")
               .when(F.max("_made"), "field_goal")
               .when(F.max(F.col("play_type") == "punt"), "punt").otherwise("none"))
    drives = rows.groupBy("game_id", "drive").agg(
        F.min_by("posteam", "play_id").alias("posteam"),
        F.min_by("season", "play_id").alias("season"), outcome.alias("outcome"))
    return drives.groupBy("posteam", "season").agg(
        F.count("*").alias("drives"),
        *[F.avg((F.col("outcome") == o).cast("double")).alias(f"{o}_rate")
          for o in ("touchdown", "field_goal", "punt", "turnover")])
