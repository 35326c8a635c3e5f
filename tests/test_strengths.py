"""Strengths of batters and bowlers against the normal equations of a small league."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crease.operators.strengths import matchup_strengths

BALLS = "batter_id string, batter string, bowler_id string, bowler string, runs_batter int, is_wide int"


@pytest.mark.parametrize("shrink", [200.0, 5.0])
def test_effects_solve_the_least_squares(spark, shrink):
    rng = random.Random(2)
    balls = []
    for _ in range(4000):
        i, j = min(rng.randrange(12), rng.randrange(12)), rng.randrange(9)
        balls.append((f"p{i}", f"P{i}", f"p{j}", f"Q{j}", rng.choice([0, 1, 4]) + (i > j), int(rng.random() < 0.1)))
    found = {(r.role, r.player_id): r for r in matchup_strengths(spark.createDataFrame(balls, BALLS), shrink).collect()}
    faced = [b for b in balls if not b[5]]
    names = sorted({("batter", b[0]) for b in faced} | {("bowler", b[2]) for b in faced})
    x = np.zeros((len(faced), len(names)))
    for row, b in enumerate(faced):
        x[row, names.index(("batter", b[0]))] = x[row, names.index(("bowler", b[2]))] = 1
    y = np.array([b[4] for b in faced])
    effects = np.linalg.solve(x.T @ x + shrink * np.eye(len(names)), x.T @ (y - y.mean()))
    assert found.keys() == set(names)
    assert np.allclose([found[n].strength for n in names], 100 * (y.mean() + effects), atol=1e-7)
    assert np.allclose([found[n].raw_rate for n in names], 100 * (x.T @ y) / x.sum(0))
    sums = [sum(e for e, n in zip(effects, names) if n[0] == role) for role in ("batter", "bowler")]
    assert sums[0] == pytest.approx(sums[1])


def test_no_balls_and_equal_players(spark):
    assert matchup_strengths(spark.createDataFrame([], BALLS)).collect() == []
    rows = matchup_strengths(spark.createDataFrame([("a", "A", "b", "B", 2, 0)] * 3 + [("a", "A", "b", "B", 9, 1)], BALLS)).collect()
    assert {(r.role, r.balls, r.raw_rate, r.strength) for r in rows} == {("batter", 3, 200.0, 200.0), ("bowler", 3, 200.0, 200.0)}
