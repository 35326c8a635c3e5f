"""Nearest players against a search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crease.operators.similar import nearest, phase_profiles

PROFILES = "list string, player_id string, profile array<double>"
BALLS = "batter_id string, bowler_id string, phase string, runs_batter int, is_bowler_wicket int, is_wide int"


def test_nine_of_ten_neighbours_are_found_in_few_cells(spark):
    points = np.random.default_rng(4).normal(size=(3000, 12))
    players = spark.createDataFrame([("batters", f"p{i}", p.tolist()) for i, p in enumerate(points)], PROFILES)
    found = {}
    for r in nearest(players, k=10, cell=20).collect():
        i, j = int(r.player_id[1:]), int(r.similar_id[1:])
        assert i != j and math.isclose(r.distance, np.linalg.norm(points[i] - points[j]))
        found.setdefault(i, {})[j] = r.distance
    assert len(found) == 3000 and {len(f) for f in found.values()} == {10}
    good = 0
    for i, near in found.items():
        tenth = np.sort(np.linalg.norm(points - points[i], axis=1))[10]
        good += sum(distance <= tenth + 1e-9 for distance in near.values())
    assert good >= 0.9 * 30_000


def test_small_lists_and_equal_players_are_searched_exactly(spark):
    rows = [("batters", "a", [0.0]), ("batters", "b", [0.0]), ("batters", "c", [3.0]), ("bowlers", "a", [0.0]), ("bowlers", "z", [1.0])]
    found = sorted((r.list, r.player_id, r.similar_id, r.distance) for r in nearest(spark.createDataFrame(rows, PROFILES), k=2).collect())
    assert found == [
        ("batters", "a", "b", 0.0), ("batters", "a", "c", 3.0), ("batters", "b", "a", 0.0), ("batters", "b", "c", 3.0),
        ("batters", "c", "a", 3.0), ("batters", "c", "b", 3.0), ("bowlers", "a", "z", 1.0), ("bowlers", "z", "a", 1.0),
    ]
    assert nearest(spark.createDataFrame(rows[:0], PROFILES)).collect() == []


def test_profiles_are_standardised_shares_of_the_whole_record(spark):
    balls = [("a", "x", "powerplay", 4, 0, 0), ("a", "x", "death", 1, 1, 0), ("a", "x", "death", 0, 0, 1)]
    balls += [("b", "x", "powerplay", 0, 0, 0)] * 2 + [("c", "x", "powerplay", 6, 0, 0)]
    found = {(r.list, r.player_id): r.profile for r in phase_profiles(spark.createDataFrame(balls, BALLS), 2).collect()}
    assert found.keys() == {("batters", "a"), ("batters", "b"), ("bowlers", "x")}
    # Death, middle and powerplay: balls, runs, boundaries and wickets each. Of two players, one lies a deviation above the mean.
    assert found["batters", "a"] == pytest.approx([1, 1, 0, 1, 0, 0, 0, 0, -1, 1, 1, 0])
    assert found["batters", "b"] == pytest.approx([-1, -1, 0, -1, 0, 0, 0, 0, 1, -1, -1, 0])
    assert found["bowlers", "x"] == [0.0] * 12
