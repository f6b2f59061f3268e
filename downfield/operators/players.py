"""Player-level summaries from snap counts and tracking stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_snaps(snap_counts: DataFrame, cols: list[str]) -> DataFrame:
    """Snap rows with exact repeats counted once.

    Rows equal in (game_id, pfr_player_id) are identical copies, so keeping
    that key among the projected columns makes projected-distinct equal to
    row-distinct while shuffling only the projection.
    """
    keep = list(dict.fromkeys(["game_id", "pfr_player_id", *cols]))
    return snap_counts.select(*keep).distinct()


def player_snap_shares(snap_counts: DataFrame) -> DataFrame:
    rows = distinct_snaps(snap_counts, ["season", "offense_snaps", "defense_snaps",
                                        "st_snaps", "offense_pct"])
    return rows.groupBy("pfr_player_id", "season").agg(
        F.countDistinct("game_id").alias("games"),
        F.sum("offense_snaps").cast("bigint").alias("offense_snaps"),
        F.sum("defense_snaps").cast("bigint").alias("defense_snaps"),
        F.coalesce(F.sum(F.coalesce("st_snaps", F.lit(0))), F.lit(0)).cast("bigint")
        .alias("st_snaps"),
        F.avg("offense_pct").alias("mean_offense_pct"))


def snap_play_reconcile(current: DataFrame, snap_counts: DataFrame) -> DataFrame:
    """Offensive plays per game and team against the most snaps any player
    logged; both sides are aggregated before the full outer join."""
    plays = (current.filter(F.col("posteam").isNotNull()
                            & F.col("play_type").isin("run", "pass", "no_play", "qb_kneel"))
             .groupBy("game_id", F.col("posteam").alias("team"))
             .agg(F.count(F.lit(1)).alias("offense_plays")))
    snaps = (snap_counts.groupBy("game_id", "team")
             .agg(F.max("offense_snaps").cast("bigint").alias("max_offense_snaps")))
    both = plays.join(snaps, on=["game_id", "team"], how="full_outer")
    op = F.coalesce("offense_plays", F.lit(0)).cast("bigint")
    ms = F.coalesce("max_offense_snaps", F.lit(0)).cast("bigint")
    return both.select("game_id", "team", op.alias("offense_plays"),
                       ms.alias("max_offense_snaps"), (op - ms).alias("difference"))


def receiving(nextgen: DataFrame) -> DataFrame:
    return nextgen.filter(F.col("stat_type") == "receiving")


def nextgen_leaders(nextgen: DataFrame, k: int = 10) -> DataFrame:
    """Top k receivers per season by tracked yards (ties by player id).

    The per-season window runs over one row per player and season, and the
    rank filter lets Spark keep only k rows per season before the shuffle.
    """
    totals = receiving(nextgen).groupBy("season", "player_gsis_id").agg(
        F.sum(F.coalesce("yards", F.lit(0))).cast("bigint").alias("yards"),
        F.sum(F.coalesce("receptions", F.lit(0))).cast("bigint").alias("receptions"),
        F.sum(F.coalesce("targets", F.lit(0))).cast("bigint").alias("targets"))
    w = Window.partitionBy("season").orderBy(F.col("yards").desc(), F.col("player_gsis_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("season", "rank", "player_gsis_id", "yards", "receptions", "targets"))


def nextgen_rolling_form(nextgen: DataFrame) -> DataFrame:
    rows = receiving(nextgen).select("player_gsis_id", "season", "week",
                                     F.coalesce("yards", F.lit(0)).cast("int").alias("yards"))
    w = (Window.partitionBy("player_gsis_id", "season").orderBy("week")
         .rowsBetween(-2, Window.currentRow))
    return rows.withColumn("rolling3_yards", F.avg("yards").over(w))


def link_player_ids(snap_counts: DataFrame, nextgen: DataFrame) -> DataFrame:
    """Pairs of ids that mean the same player in the snap-count and tracking
    feeds. Rows match on season, week, team and name (but for case and outer
    blanks); ids that match several others are left out."""
    def named(df: DataFrame, player_id: str, team: str, name: str) -> DataFrame:
        return df.select("season", "week", F.col(team).alias("team"),
                         F.lower(F.trim(name)).alias("name"), player_id).dropna().distinct()

    matches = named(snap_counts, "pfr_player_id", "team", "player").join(
        named(nextgen, "player_gsis_id", "team_abbr", "player_display_name"),
        on=["season", "week", "team", "name"])
    pairs = matches.groupBy("pfr_player_id", "player_gsis_id").agg(
        F.count_distinct("season", "week").alias("weeks"))
    partners = {f"_{c}": F.count("*").over(Window.partitionBy(c))
                for c in ("pfr_player_id", "player_gsis_id")}
    return (pairs.withColumns(partners).filter(" and ".join(f"{c} = 1" for c in partners))
            .drop(*partners))


def player_stats_to_date(current: DataFrame) -> DataFrame:
    """Season totals of every player as they stood before each game: one row
    per player and game with a part as passer, receiver or rusher. Totals per
    game come first, so a window holds one player's games of one season."""
    yards = F.coalesce("yards_gained", F.lit(0)).cast("bigint")

    def part(play_type: str, player: str, role: str):
        return F.when(F.col("play_type") == play_type, F.struct(
            F.col(player).alias("player_id"), F.lit(role).alias("role")))

    parts = F.array(part("pass", "passer_player_id", "pass"),
                    part("pass", "receiver_player_id", "target"),
                    part("run", "rusher_player_id", "rush"))
    rows = (current.filter(F.col("play_type").isin("run", "pass"))
            .select("game_id", "season", "game_date", yards.alias("yards"),
                    F.explode(parts).alias("part"))
            .filter("part.player_id is not null")
            .select("game_id", "season", "game_date", "yards", "part.*"))
    totals = {}
    for role, count, total in (("pass", "pass_plays", "pass_yards"),
                               ("rush", "rushes", "rush_yards"),
                               ("target", "targets", "receiving_yards")):
        own = F.col("role") == role
        totals[count] = F.count_if(own)
        totals[total] = F.sum(F.when(own, F.col("yards")).otherwise(0))
    games = rows.groupBy("player_id", "game_id", "season", "game_date").agg(
        F.lit(1).alias("games"), *[c.alias(name) for name, c in totals.items()])
    earlier = (Window.partitionBy("player_id", "season").orderBy("game_date", "game_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    return games.select("player_id", "game_id", "season", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("bigint").alias(c)
        for c in ("games", *totals)])
