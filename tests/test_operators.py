"""Operators on small made-up rows, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from downfield.functions import expressions as X
from downfield.operators.cleaning import MissingColumnError, clean_decisions
from downfield.operators.current import current_plays
from downfield.operators.game_flow import next_score_points, running_drive_context


def test_cleaner_checks_required_columns_first(spark):
    df = spark.createDataFrame([("g", "run", 1, 10)], "game_id string, play_type string, down int, ydstogo int")
    with pytest.raises(MissingColumnError, match="yardline_100"):
        clean_decisions(df)


def test_cleaner_keeps_exact_types_and_present_columns(spark):
    rows = [("g", "run", 1, 10, 20, 1.5), ("g", "Run", 1, 10, 20, 1.5), ("g", " pass", 2, 5, 40, 0.1),
            ("g", None, 1, 10, 20, 0.0), ("g", "punt", None, 10, 20, 0.0), ("g", "punt", 4, 10, 20, None)]
    df = spark.createDataFrame(rows, "game_id string, play_type string, down int, ydstogo int, "
                                     "yardline_100 int, epa double")
    out = clean_decisions(df)
    assert out.columns == ["game_id", "down", "ydstogo", "yardline_100", "play_type", "epa"]
    assert sorted(r["play_type"] for r in out.collect()) == ["punt", "run"]


def test_buckets_and_success_edges(spark):
    rows = [(1, 3, 20, 2, 4), (2, 4, 21, 0, 3), (3, 7, 50, -1, 2), (4, 8, 51, 5, 7), (1, 10, 80, None, 3),
            (2, None, 81, 1, None), (None, 1, None, None, 1)]
    df = spark.createDataFrame(rows, "down int, ydstogo int, yardline_100 int, score_differential int, "
                                     "yards_gained int")
    got = df.select(X.distance_bucket().alias("d"), X.field_zone().alias("z"),
                    X.score_state().alias("s"), X.success_label().alias("ok")).collect()
    ok = [r["ok"] for r in got]
    # Integer rule: 10 x gain >= 4, 6 or 10 x distance on downs 1, 2, 3-4.
    assert ok == [1, 1, 0, 0, 0, None, None]
    assert [r["d"] for r in got] == ["1-3", "4-7", "4-7", "8+", "8+", None, "1-3"]
    assert [r["z"] for r in got] == ["1-20", "21-50", "21-50", "51-80", "51-80", "81+", None]
    assert [r["s"] for r in got] == ["leading", "tied", "trailing", "leading", None, "leading", None]


def test_play_call_names(spark):
    rows = [("run", "left", "tackle", None, None), ("run", "middle", None, None, None),
            ("Run", "left", None, None, None), ("run", None, "end", None, None),
            ("pass", None, None, "deep", "right"), ("pass", None, None, "short", None),
            ("punt", "left", None, None, None)]
    df = spark.createDataFrame(rows, "play_type string, run_location string, run_gap string, "
                                     "pass_length string, pass_location string")
    assert [r[0] for r in df.select(X.play_call()).collect()] == [
        "run_left_tackle", "run_middle", None, None, "pass_deep_right", None, None]


def _ts(h):
    return dt.datetime(2030, 9, 8, h, 0, 0)


def test_current_plays_latest_version_wins(spark):
    rows = [("g", 1, _ts(1), 3), ("g", 1, _ts(5), 7), ("g", 1, _ts(5), 7), ("g", 2, _ts(2), 1),
            ("h", 1, _ts(9), None)]
    df = spark.createDataFrame(rows, "game_id string, play_id bigint, feed_ts timestamp, yards_gained int")
    got = sorted(tuple(r) for r in current_plays(df).collect())
    assert got == [("g", 1, _ts(5), 7), ("g", 2, _ts(2), 1), ("h", 1, _ts(9), None)]


SCHEMA = ("game_id string, play_id bigint, feed_ts timestamp, game_half string, home_team string, "
          "away_team string, posteam string, posteam_score int, defteam_score int, drive int, "
          "play_type string, yards_gained int, yardline_100 int, game_seconds_remaining int")


def test_next_score_points_by_hand(spark):
    # Made-up game: home H scores 7, then away A scores 3; a new half resets.
    rows = [
        ("g", 1, _ts(1), "Half1", "H", "A", "H", 0, 0, 1, "run", 5, 75, 3600),
        ("g", 2, _ts(1), "Half1", "H", "A", "H", 0, 0, 1, "pass", 70, 70, 3550),
        ("g", 3, _ts(1), "Half1", "H", "A", "A", 0, 7, 2, "run", 2, 75, 3500),
        ("g", 4, _ts(1), "Half1", "H", "A", "A", 0, 7, 2, "pass", 40, 73, 3450),
        ("g", 5, _ts(1), "Half1", "H", "A", "H", 7, 3, 3, "run", 1, 75, 3400),
        ("g", 6, _ts(1), "Half2", "H", "A", "H", 7, 3, 4, "run", 1, 75, 1800),
        ("g", 7, _ts(1), "Half2", "H", "A", None, None, None, None, None, None, None, 1700),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["play_id"]: r["next_score_points"] for r in next_score_points(df).collect()}
    # Plays 1-2 (H on offence): next change is H +7 -> +7.
    # Play 3-4 (A on offence): next change is A +3 -> +3.
    # Play 5: nothing later in the half -> 0; play 6: nothing later -> 0.
    assert got == {1: 7, 2: 7, 3: 3, 4: 3, 5: 0, 6: 0}


def test_drive_context_uses_only_earlier_plays(spark):
    rows = [
        ("g", 1, _ts(1), "Half1", "H", "A", "H", 0, 0, 1, "kickoff", 0, 35, 3600),
        ("g", 2, _ts(1), "Half1", "H", "A", "H", 0, 0, 1, "run", 5, None, 3590),
        ("g", 3, _ts(1), "Half1", "H", "A", "H", 0, 0, 1, "pass", None, 70, 3560),
        ("g", 4, _ts(1), "Half1", "H", "A", "H", 0, 0, 1, "run", 3, 70, 3520),
    ]
    got = {r["play_id"]: r for r in running_drive_context(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i]["drive_play_count"] for i in (1, 2, 3, 4)] == [0, 0, 1, 2]
    assert [got[i]["drive_net_yards"] for i in (1, 2, 3, 4)] == [0, 0, 5, 5]
    # The first run or pass has a null yard line, and it stays the start.
    assert [got[i]["drive_start_yardline"] for i in (1, 2, 3, 4)] == [None, None, None, None]
    assert [got[i]["drive_elapsed_seconds"] for i in (1, 2, 3, 4)] == [0, 10, 40, 80]
    assert got[4]["drive"] == 1
