"""Approximate, sampled and split jobs within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.operators.current import current_plays
from downfield.plans import analysis, modeling
from downfield.sources import tables
from tests.conftest import tables_dir


def test_split_share_and_partition_independence(spark):
    folder = tables_dir("sf0.1")
    sides = modeling.split_plays(spark, folder)
    rows = sides.collect()
    assert len(rows) >= 10_000
    share = sum(1 for r in rows if r["side"] == "test") / len(rows)
    assert abs(share - 0.2) <= 0.01
    shuffled = modeling.split_plays(spark, folder).repartition(13, "play_id")
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))


def test_sample_size_and_stability(spark):
    folder = tables_dir("sf0.1")
    cur = current_plays(tables.plays(spark, folder)).filter(X.is_run_or_pass())
    n = {r["play_type"]: r["count"] for r in cur.groupBy("play_type").count().collect()}
    sample = analysis.sample_plays_by_type(spark, folder).collect()
    for t, total in n.items():
        kept = sum(1 for r in sample if r["play_type"] == t)
        sd = math.sqrt(total * 0.1 * 0.9)
        assert abs(kept - total * 0.1) <= 3 * sd
    again = analysis.sample_plays_by_type(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


def test_distinct_players_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    approx = {r[0]: r[1] for r in analysis.approx_distinct_players(spark, folder).collect()}
    part = tables.participation(spark, folder)
    ids = part.select("possession_team", F.explode(F.split("offense_players", ";")).alias("p")) \
        .select("possession_team", F.trim("p").alias("p")).filter(F.col("p") != "")
    exact = {r[0]: r[1] for r in ids.groupBy("possession_team").agg(F.countDistinct("p")).collect()}
    assert set(approx) == set(exact)
    for team, n in exact.items():
        assert abs(approx[team] - n) <= 0.05 * n


def test_yards_quantiles_rank_bounds(spark):
    folder = tables_dir("sf0.1")
    out = {r["play_type"]: r for r in analysis.approx_yards_quantiles(spark, folder).collect()}
    cur = current_plays(tables.plays(spark, folder)).filter(
        X.is_run_or_pass() & F.col("yards_gained").isNotNull())
    for t in ("run", "pass"):
        values = sorted(r[0] for r in cur.filter(F.col("play_type") == t)
                        .select("yards_gained").collect())
        n = len(values)
        for p, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            v = out[t][name]
            below = sum(1 for x in values if x < v) / n
            at_or_below = sum(1 for x in values if x <= v) / n
            assert v in values
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_top_calls_within_tolerance(spark):
    folder = tables_dir("sf0.1")
    out = analysis.approx_top_calls(spark, folder).collect()
    calls = current_plays(tables.plays(spark, folder)).select(X.play_call().alias("c")) \
        .filter(F.col("c").isNotNull())
    exact = {r[0]: r[1] for r in calls.groupBy("c").count().collect()}
    n = sum(exact.values())
    assert len(out) == min(10, len(exact))
    for r in out:
        assert abs(r["approx_plays"] - exact[r["call"]]) <= 0.01 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r["call"] for r in out}
    assert all(c in got for c, v in exact.items() if v > tenth + 0.02 * n)
