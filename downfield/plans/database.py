"""One clean, linked set of tables from all feeds."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators.current import current_plays
from downfield.session import run_dir
from downfield.sources import tables


def games_of(current: DataFrame) -> DataFrame:
    """One row per game, as its first play describes it."""
    columns = ["season", "season_type", "week", "game_date", "home_team", "away_team"]
    return (current.groupBy("game_id").agg(F.min_by(F.struct(*columns), "play_id").alias("_first"))
            .select("game_id", "_first.*"))


def count_orphans(rows: DataFrame, references: list[tuple[list[str], DataFrame]]) -> DataFrame:
    """One row: how many ``rows`` there are, and how many have a reference that
    leads nowhere (``orphans``).

    A reference is a list of columns and the keys it must be found among. One
    with a null in it is not broken.
    """
    broken = F.lit(False)
    needed = list(dict.fromkeys(c for columns, _ in references for c in columns))
    rows = rows.select(*needed)
    for i, (columns, keys) in enumerate(references):
        names = [f"_key{i}_{j}" for j in range(len(columns))]
        known = keys.toDF(*names).distinct()
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(columns, names)])
        rows = rows.join(known, on=same, how="left")
        given = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        broken = broken | (given & F.col(names[0]).isNull())
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(broken).alias("orphans"))


def build_play_database(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write games, current plays, teams and the side feeds as linked tables.

    Exact repeats are stored once; no other row is dropped, so rows whose
    references lead nowhere stay and are counted. Returns one row per table:
    table_name, rows, orphans.
    """
    root = out_dir or run_dir(spark, "play_database")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        path = posixpath.join(root, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    plays = keep("plays", current_plays(tables.plays(spark, tables_dir)))
    games = keep("games", games_of(plays))
    side = {name: keep(name, tables.read_table(spark, tables_dir, name).distinct())
            for name in ("teams", "participation", "play_results", "snap_counts", "nextgen_stats")}
    codes, play_keys = side["teams"].select("team_abbr"), plays.select("game_id", "play_id")
    references = {
        "games": [(["home_team"], codes), (["away_team"], codes)],
        "plays": [(["posteam"], codes), (["defteam"], codes)],
        "teams": [],
        "participation": [(["nflverse_game_id", "play_id"], play_keys)],
        "play_results": [(["game_id", "play_id"], play_keys)],
        "snap_counts": [(["team"], codes), (["opponent"], codes),
                        (["game_id"], games.select("game_id"))],
        "nextgen_stats": [(["team_abbr"], codes)],
    }
    stored = {"games": games, "plays": plays, **side}
    report = [count_orphans(stored[name], found).select(F.lit(name).alias("table_name"),
                                                        "rows", "orphans")
              for name, found in references.items()]
    return reduce(DataFrame.unionByName, report)
