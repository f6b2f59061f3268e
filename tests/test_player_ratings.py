"""Player ratings against the closed form of the same regression."""

from __future__ import annotations

import numpy as np
import pytest

from downfield.models import player_ratings
from downfield.models.player_ratings import rate_players

LINEUPS = """
SELECT epa, offense_players, defense_players
FROM (SELECT * FROM plays
      QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1) p
JOIN participation r ON r.nflverse_game_id = p.game_id AND r.play_id = p.play_id
WHERE play_type IN ('run', 'pass') AND epa IS NOT NULL AND NOT isnan(epa)
"""


def solved(lineups, penalty):
    """{(player, side): (plays, rating)} from the normal equations."""
    players = sorted({(p, s) for _, *sides in lineups for s, ids in zip((1, -1), sides) for p in ids})
    place = {p: i for i, p in enumerate(players)}
    x = np.zeros((len(lineups), len(players) + 1))
    x[:, -1] = 1
    for row, (_, *sides) in zip(x, lineups):
        for s, ids in zip((1, -1), sides):
            row[[place[p, s] for p in ids]] = s
    held = penalty * np.eye(len(players) + 1)
    held[-1, -1] = 0
    w = np.linalg.solve(x.T @ x + held, x.T @ np.array([epa for epa, *_ in lineups]))
    return {(p, "offense" if s == 1 else "defense"): (int(np.abs(x[:, i]).sum()), w[i])
            for (p, s), i in place.items()}


def assert_solved(df, lineups, penalty=100.0):
    expected = solved(lineups, penalty)
    got = {(r.player_id, r.side): (r.plays, r.rating) for r in df.collect()}
    assert got.keys() == expected.keys() and len(got) == df.count()
    for key, (plays, rating) in expected.items():
        assert got[key] == (plays, pytest.approx(rating, abs=1e-4)), key


@pytest.mark.parametrize("one_pass_players", [player_ratings.ONE_PASS_PLAYERS, 0])
def test_one_sided_equal_and_empty_lineups(spark, monkeypatch, one_pass_players):
    monkeypatch.setattr(player_ratings, "ONE_PASS_PLAYERS", one_pass_players)
    schema = "epa double, offense array<string>, defense array<string>"
    one_side = [(1.0, ["a", "b"], []), (0.0, ["a"], []), (-2.0, ["b", "c"], [])]
    assert_solved(rate_players(spark.createDataFrame(one_side, schema), 1.0), one_side, 1.0)
    equal = [(0.5, ["a"], ["a"]), (0.5, ["b"], ["a"])]
    assert_solved(rate_players(spark.createDataFrame(equal, schema)), equal)
    for nobody in ([], [(1.0, [], [])]):
        assert rate_players(spark.createDataFrame(nobody, schema)).collect() == []


def test_many_players_take_few_passes(spark, monkeypatch):
    """Some players are on nearly every play, most on a handful."""
    monkeypatch.setattr(player_ratings, "ONE_PASS_PLAYERS", 0)
    monkeypatch.setattr(player_ratings, "STEPS", 60)
    rng = np.random.default_rng(5)
    lineups = [(float(rng.normal()), *[[f"p{i}" for i in {int(x) for x in 300 * rng.random(11) ** 4}]
                                       for _ in range(2)]) for _ in range(3000)]
    schema = "epa double, offense array<string>, defense array<string>"
    assert_solved(rate_players(spark.createDataFrame(lineups, schema)), lineups)
