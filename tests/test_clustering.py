"""k-means steps: a stable result without a plan to compile for every step."""

from __future__ import annotations

import random

import numpy as np

from downfield.models import clustering


def test_steps_need_no_plans_of_their_own(spark, monkeypatch):
    plans, nearest = [], clustering.nearest
    monkeypatch.setattr(clustering, "nearest", lambda *a: plans.append(a) or nearest(*a))
    rng = random.Random(8)
    rows = [(i, rng.randrange(60), rng.randrange(60)) for i in range(900)]
    found = clustering.kmeans_fixed_point(
        spark.createDataFrame(rows, "id int, x int, y int"), ["id"], ["x", "y"], k=6).collect()
    assert len(plans) == 1
    points = np.array([r[1:] for r in rows], float)
    own = np.array([r["cluster"] for r in sorted(found)])
    assert len(found) == len(rows) and set(own) == set(range(6))
    centres = np.array([points[own == i].mean(axis=0) for i in range(6)])
    apart = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (apart[np.arange(len(rows)), own] <= apart.min(axis=1) + 1e-6).all()


def test_empty_clusters_are_filled(spark):
    """As many clusters as different points, nearly all rows on one of them."""
    rows = [(i, 0 if i > 3 else i) for i in range(200)]
    found = clustering.kmeans_fixed_point(spark.createDataFrame(rows, "id int, x int"), ["id"], ["x"], k=4)
    assert {r["cluster"] for r in found.collect()} == {0, 1, 2, 3}
