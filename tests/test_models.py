"""Model jobs checked by their laws and by held-out quality bars."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.operators.current import current_plays
from downfield.plans import modeling
from downfield.sources import tables
from tests.conftest import tables_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return tables_dir(SF)


def _accuracy(rows, truth, predicted):
    hits = sum(1 for r in rows if truth[(r["game_id"], r["play_id"])] == r[predicted])
    return hits / len(rows)


def _label_free_baseline(spark, folder, rows, truth, label_of):
    """Held-out accuracy of always predicting the training side's most
    common class: the best a model can do when the inputs carry no signal."""
    train = modeling.PC.prepared_rows(rows).filter(F.col("side") == "train")
    counts = {}
    for r in train.collect():
        counts[label_of(r)] = counts.get(label_of(r), 0) + 1
    top = min(counts, key=lambda c: (-counts[c], c))
    return top


def test_run_direction_at_least_label_free_baseline(spark, folder):
    out = modeling.predict_run_direction(spark, folder).collect()
    cur = current_plays(tables.plays(spark, folder)).filter(
        (F.col("play_type") == "run") & F.col("run_location").isNotNull())
    truth = {(r["game_id"], r["play_id"]): r["run_location"] for r in cur.collect()}
    for r in out:
        probs = [r["p_left"], r["p_middle"], r["p_right"]]
        if probs[0] is None:
            continue
        assert abs(sum(probs) - 1) < 1e-9
        assert ["left", "middle", "right"][probs.index(max(probs))] == r["predicted_location"]
    top = _label_free_baseline(spark, folder, cur, truth, lambda r: r["run_location"])
    baseline = sum(1 for r in out if truth[(r["game_id"], r["play_id"])] == top) / len(out)
    assert _accuracy(out, truth, "predicted_location") >= baseline - 0.02


def test_pass_target_at_least_label_free_baseline(spark, folder):
    out = modeling.predict_pass_target(spark, folder).collect()
    cur = current_plays(tables.plays(spark, folder)).filter(
        (F.col("play_type") == "pass") & F.col("pass_length").isNotNull()
        & F.col("pass_location").isNotNull())
    def label_of(r):
        return f"{r['pass_length']}_{r['pass_location']}"

    truth = {(r["game_id"], r["play_id"]): label_of(r) for r in cur.collect()}
    assert all(0 <= r["probability"] <= 1 for r in out if r["probability"] is not None)
    top = _label_free_baseline(spark, folder, cur, truth, label_of)
    baseline = sum(1 for r in out if truth[(r["game_id"], r["play_id"])] == top) / len(out)
    assert _accuracy(out, truth, "predicted_target") >= baseline - 0.02


def test_yards_regression_beats_mean(spark, folder):
    sides = {r["side"]: r for r in modeling.yards_regression(spark, folder).collect()}
    assert set(sides) == {"train", "test"}
    rows = modeling._outcome_rows(spark, folder)
    train_mean = rows.filter(F.col("side") == "train").agg(F.avg("yards_gained")).first()[0]
    baseline = rows.filter(F.col("side") == "test").agg(
        F.sqrt(F.avg(F.pow(F.col("yards_gained") - F.lit(train_mean), 2)))).first()[0]
    assert sides["test"]["rmse"] <= baseline


def test_success_model_beats_base_rate(spark, folder):
    out = {(r["game_id"], r["play_id"]): r["p_success"]
           for r in modeling.success_model(spark, folder).collect()}
    rows = modeling._outcome_rows(spark, folder).filter(F.col("success_label").isNotNull())
    share = rows.filter(F.col("side") == "train").agg(F.avg("success_label")).first()[0]
    test = rows.filter(F.col("side") == "test").select("game_id", "play_id", "success_label").collect()
    assert len(test) == len(out)

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(out[(r[0], r[1])], r[2]) for r in test) / len(test)
    base_loss = sum(loss(share, r[2]) for r in test) / len(test)
    assert all(0 <= p <= 1 for p in out.values())
    assert model_loss <= base_loss


def test_clusters_are_a_fixed_point(spark, folder):
    k = 8
    out = modeling.cluster_situations(spark, folder, k=k)
    inputs = ["down", "ydstogo", "yardline_100", "game_seconds_remaining", "score_differential"]
    cur = current_plays(tables.plays(spark, folder)).filter(X.is_run_or_pass())
    for c in inputs:
        cur = cur.filter(F.col(c).isNotNull())
    rows = cur.select("game_id", "play_id", *inputs).join(out, ["game_id", "play_id"]).collect()
    assert len(rows) == cur.count() == out.count()
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append([float(r[c]) for c in inputs])
    assert sorted(members) == list(range(k))
    centres = {c: [sum(v[i] for v in vs) / len(vs) for i in range(5)] for c, vs in members.items()}
    for c, vs in members.items():
        for v in vs:
            own = sum((a - b) ** 2 for a, b in zip(v, centres[c]))
            best = min(sum((a - b) ** 2 for a, b in zip(v, m)) for m in centres.values())
            assert own <= best + 1e-6


def test_model_selection_picks_one_per_task(spark, folder):
    out = modeling.select_model_by_game_folds(spark, folder).collect()
    chosen = [r for r in out if r["chosen"]]
    assert sorted(r["task"] for r in chosen) == ["play_call", "yards"]
    assert all(r["metric"] is not None and not math.isnan(r["metric"]) for r in out)


def test_expected_points_model_beats_mean(spark, folder):
    sides = {r["side"]: r for r in modeling.expected_points_model(spark, folder).collect()}
    assert sides["test"]["rmse"] <= sides["test"]["baseline_rmse"]
