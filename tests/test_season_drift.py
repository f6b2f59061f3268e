"""Season drift against exact distances, and its upkeep from stored profiles."""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from downfield.functions.columns import MODEL_FEATURES
from downfield.operators import drift
from downfield.plans import quality
from downfield.sources import tables
from tests.compare import duckdb_rows
from tests.conftest import tables_dir

CURRENT = """
SELECT * FROM (SELECT * FROM plays
               QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1)
WHERE play_type IN ('run', 'pass')
"""


def distance(now, then):
    if not now or not then:
        return None
    if isinstance(now[0], str):
        a, b = Counter(now), Counter(then)
        return sum(abs(a[v] / len(now) - b[v] / len(then)) for v in a | b) / 2
    now, then = sorted(now), sorted(then)
    return max(abs(bisect_right(now, v) / len(now) - bisect_right(then, v) / len(then))
               for v in {*now, *then})


def expected_drift(folder):
    columns, rows = duckdb_rows(folder, CURRENT)
    plays = [dict(zip(columns, r)) for r in rows]
    out = {}
    for season in sorted({p["season"] for p in plays})[1:]:
        for feature in [*MODEL_FEATURES, "play_type", "yards_gained"]:
            now = [p[feature] for p in plays if p["season"] == season]
            then = [p[feature] for p in plays if p["season"] < season]
            known = [[v for v in side if v is not None and v == v] for side in (now, then)]
            missing = [1 - len(k) / len(side) for k, side in zip(known, (now, then))]
            out[season, feature] = len(now), missing[0] - missing[1], distance(*known)
    return out


def assert_drift(df, expected):
    got = {(r.season, r.feature): (r.plays, r.missing_change, r["shift"]) for r in df.collect()}
    assert got.keys() == expected.keys() and len(got) == df.count()
    for key, (plays, missing, shift) in expected.items():
        assert got[key][0] == plays and math.isclose(got[key][1], missing, abs_tol=1e-9), key
        assert got[key][2] == (None if shift is None else pytest.approx(shift, abs=0.01)), key


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_drift_is_the_exact_distance(spark, dataset, scratch_dir):
    folder = tables_dir(dataset)
    df = quality.season_drift_report(spark, folder, os.path.join(scratch_dir, "profiles"))
    assert_drift(df, expected_drift(folder))


def test_only_seasons_with_new_deliveries_are_profiled(spark, scratch_dir, monkeypatch):
    plays = tables.plays(spark, tables_dir("sf0.01"))
    feed, store = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "profiles")
    landed = os.path.join(feed, "plays.parquet")
    profiled = []
    make = drift.season_profiles

    def watched(rows):
        profiled.append({r.season for r in rows.select("season").distinct().collect()})
        return make(rows)

    monkeypatch.setattr(drift, "season_profiles", watched)
    plays.filter("season < 2023").write.parquet(landed)
    quality.season_drift_report(spark, feed, store).collect()
    plays.filter("season = 2023").write.mode("append").parquet(landed)
    # A made-up late correction of one play of 2019.
    (plays.filter("season = 2019 AND play_type = 'run'").orderBy("game_id", "play_id").limit(1)
     .withColumn("feed_ts", F.expr("feed_ts + INTERVAL 900 DAYS")).withColumn("yards_gained", F.lit(99))
     .write.mode("append").parquet(landed))
    grown = quality.season_drift_report(spark, feed, store)
    assert profiled[1:] == [{2019, 2023}]
    whole = quality.season_drift_report(spark, feed, os.path.join(scratch_dir, "again"))
    assert_drift(grown, {(r.season, r.feature): (r.plays, r.missing_change, r["shift"])
                         for r in whole.collect()})
    quality.season_drift_report(spark, feed, store)
    assert len(profiled) == 3


def test_nothing_to_compare(spark):
    plays = tables.plays(spark, tables_dir("sf0.01"))
    for rows in (plays.limit(0), plays.filter("season = 2019")):
        assert drift.season_drift(drift.season_profiles(rows)).collect() == []
