"""Jobs that write: partitioned ingest, CSV export, merges and streams."""

from __future__ import annotations

import math
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from downfield.functions.columns import PLAY_VIEW
from downfield.operators.current import current_plays
from downfield.plans import cleaning, quality, streams
from downfield.sources import current_table, tables
from downfield.streaming import jobs
from tests.conftest import tables_dir

SF = "sf0.01"


def _value(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def _rows(df, cols=None):
    rows = [tuple(_value(x) for x in r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_situation_counts_come_with_the_table(spark, scratch_dir):
    folder = tables_dir(SF)
    kept = cleaning.clean_situation_plays(spark, folder, out_dir=scratch_dir)
    counts = spark.read.json(os.path.join(scratch_dir, "counts")).first()
    audit = {r["stage"]: r["rows"] for r in cleaning.cleaning_audit(spark, folder).collect()}
    assert {"before": counts["before"], "after": counts["after"]} == audit
    assert kept.count() == audit["after"] < audit["before"]


def test_merges_in_any_order_equal_the_current_table(spark, scratch_dir):
    folder = tables_dir(SF)
    plays = tables.plays(spark, folder)
    batch_of = F.pmod(F.xxhash64("game_id", "play_id", "feed_ts"), F.lit(4))
    order = [2, 0, 3, 1]
    path = os.path.join(scratch_dir, "current")
    for b in order:
        current_table.merge_batch(spark, path, plays.filter(batch_of == b),
                                  os.path.join(scratch_dir, "staging"))
    merged = current_table.read_current(spark, path, plays.schema)
    want = current_plays(plays)
    assert _rows(merged, PLAY_VIEW) == _rows(want, PLAY_VIEW)
    before = _rows(merged, PLAY_VIEW)
    current_table.merge_batch(spark, path, plays.filter(batch_of == 0),
                              os.path.join(scratch_dir, "staging"))
    assert _rows(current_table.read_current(spark, path, plays.schema), PLAY_VIEW) == before
    assert set(merged.columns) == set(plays.columns)


def test_stopped_merge_finishes_from_its_staged_copy(spark, scratch_dir, monkeypatch):
    plays = tables.plays(spark, tables_dir(SF))
    batch_of = F.pmod(F.xxhash64("game_id", "play_id", "feed_ts"), F.lit(2))
    path = os.path.join(scratch_dir, "current")
    stages = [os.path.join(scratch_dir, "staging", str(b)) for b in (0, 1)]
    current_table.merge_batch(spark, path, plays.filter(batch_of == 0), stages[0])
    assert os.listdir(stages[0]) == []

    def stop_partway(df, table, partition_by):
        # An old partition is gone and its new rows are not yet in place.
        shutil.rmtree(os.path.join(table, "season=2023"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(current_table, "replace_partitions", stop_partway)
        with pytest.raises(RuntimeError, match="stopped"):
            current_table.merge_batch(spark, path, plays.filter(batch_of == 1), stages[1])
    current_table.merge_batch(spark, path, plays.filter(batch_of == 1), stages[1])
    merged = current_table.read_current(spark, path, plays.schema)
    assert _rows(merged, PLAY_VIEW) == _rows(current_plays(plays), PLAY_VIEW)


def _land(spark, plays, folder, parts: list[int], n: int):
    """Write delivered plays as separate files in a landing folder."""
    part = F.pmod(F.xxhash64("game_id", "play_id", "feed_ts"), F.lit(n))
    for p in parts:
        plays.filter(part == p).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"delivery_{p:03d}"))


def test_streams_survive_restart(spark, scratch_dir):
    folder = tables_dir(SF)
    plays = tables.plays(spark, folder)
    schema = plays.schema
    landing = os.path.join(scratch_dir, "landing")
    parts = list(range(6))
    random.Random(5).shuffle(parts)
    source = os.path.join(landing, "*")
    table = os.path.join(scratch_dir, "current")
    appended = os.path.join(scratch_dir, "appended")
    derived = {"scoreboard": os.path.join(scratch_dir, "board"),
               "team_partials": os.path.join(scratch_dir, "partials")}
    for chunk in (parts[:2], parts[2:5], parts[5:]):
        _land(spark, plays, landing, chunk, len(parts))
        # Each run drains what has landed, then stops; the next run resumes.
        jobs.append_stream(spark, source, schema, appended,
                           os.path.join(scratch_dir, "ck_append"), max_files_per_trigger=1)
        jobs.maintain_current(spark, source, schema, table, os.path.join(scratch_dir, "ck_cur"),
                              derived, max_files_per_trigger=1)
    got = spark.read.schema(schema).parquet(appended)
    assert _rows(got, PLAY_VIEW) == _rows(plays, PLAY_VIEW)
    cur = current_table.read_current(spark, table, schema)
    assert _rows(cur, PLAY_VIEW) == _rows(current_plays(plays), PLAY_VIEW)
    from downfield.operators.tendencies import team_tendencies

    def rounded(rows):
        return [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows]

    assert rounded(_rows(jobs.read_team_tendencies(spark, derived["team_partials"]))) == \
        rounded(_rows(team_tendencies(current_plays(plays))))


def test_quarantine_splits_every_current_play(spark, scratch_dir):
    folder = tables_dir("odd")
    failures = quality.quarantine_invalid_plays(spark, folder, out_dir=scratch_dir).collect()
    clean = spark.read.parquet(os.path.join(scratch_dir, "status=clean"))
    bad = spark.read.parquet(os.path.join(scratch_dir, "status=quarantine"))
    total = current_plays(tables.plays(spark, folder)).count()
    assert clean.count() + bad.count() == total
    assert len({(r[0], r[1]) for r in failures}) == bad.count()


def test_restart_play_ingest_keeps_repeats(spark):
    folder = tables_dir("odd")
    out = streams.restart_play_ingest(spark, folder)
    assert _rows(out) == _rows(tables.plays(spark, folder), PLAY_VIEW)


def test_validation_splits_requests(spark, scratch_dir):
    folder = tables_dir("odd")
    problems = quality.validate_situations(spark, folder, out_dir=scratch_dir)
    rejected = {r[0] for r in problems.select("case_id").distinct().collect()}
    accepted = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, "accepted"))
                .select("case_id").collect()}
    everything = {r[0] for r in tables.situations(spark, folder).select("case_id").collect()}
    assert rejected and accepted
    assert rejected.isdisjoint(accepted) and rejected | accepted == everything


def test_a_game_that_moves_to_another_day_leaves_its_old_one(spark, scratch_dir):
    folders = [os.path.join(scratch_dir, f) for f in ("table", "scores", "stage1", "stage2", "stage3")]
    table, scores, *stages = folders
    plays = tables.plays(spark, tables_dir("sf0.01")).filter("season = 2019")
    follow = {scores: jobs.scoreboard_from}
    current_table.merge_batch(spark, table, plays, stages[0], follow)
    first, second = [r[0] for r in plays.select("game_id").distinct().orderBy("game_id").take(2)]
    # Made-up corrections: one game moves as a whole, of another only one play.
    moved = (plays.withColumn("game_date", F.lit("2019-12-31"))
             .withColumn("feed_ts", F.expr("feed_ts + INTERVAL 900 DAYS")))
    one = moved.filter(F.col("game_id") == second).orderBy("play_id").limit(1)
    batches = [moved.filter(F.col("game_id") == first), one]
    for batch, stage in zip(batches, stages[1:]):
        current_table.merge_batch(spark, table, batch, stage, follow)
    merged = current_table.read_current(spark, table, plays.schema)
    expected = current_plays(plays.unionByName(batches[0]).unionByName(one))
    view = [*PLAY_VIEW, "game_date"]
    assert _rows(merged, view) == _rows(expected, view)
    assert {r.game_date for r in merged.filter(F.col("game_id") == first).collect()} == {"2019-12-31"}
    board = ["game_id", "plays", "last_play_id", "home_score", "away_score"]
    assert _rows(spark.read.parquet(scores), board) == _rows(jobs.scoreboard_from(expected), board)


def test_a_merge_gathers_whole_rows_by_partition(spark, scratch_dir):
    # Made-up versions: 20 days, and every tenth play is later moved to the last one.
    day = F.concat(F.lit("2019-10-"), F.lpad((F.col("id") % 20 + 10).cast("string"), 2, "0"))
    plays = spark.range(400).select(
        F.concat(F.lit("g"), F.col("id") % 40).alias("game_id"), F.col("id").alias("play_id"),
        F.timestamp_seconds("id").alias("feed_ts"), F.lit(2019).alias("season"), day.alias("game_date"))
    moved = plays.filter("play_id % 10 = 0").withColumns(
        {"game_date": F.lit("2019-10-29"), "feed_ts": F.expr("feed_ts + INTERVAL 1 DAY")})
    batch = plays.unionByName(moved).repartition(8)
    merged = current_table._merged(spark, os.path.join(scratch_dir, "none"), batch, set())
    assert _rows(merged) == _rows(current_plays(batch))
    places = merged.select("game_date", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len({r["game_date"] for r in places})
