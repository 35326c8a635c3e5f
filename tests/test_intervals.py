"""Intervals of rates and ranks against plain redraws of whole matches."""

from __future__ import annotations

import random

import numpy as np

from crease.operators import intervals

BALLS = "match_id string, batter_id string, bowler_id string, runs_batter int, runs_total int, is_wide int, is_legal int"


def league(seed: int, matches: int) -> list[tuple]:
    rng = random.Random(seed)
    balls = []
    for match in range(matches):
        pace = rng.random()
        for _ in range(30):
            runs, wide = (4 if rng.random() < pace / 2 else rng.choice([0, 1])), rng.random() < 0.05
            balls.append((str(match), f"p{rng.randrange(4)}", f"p{rng.randrange(5)}", 0 if wide else runs, 1 if wide else runs, int(wide), int(not wide)))
    return balls


def redrawn(balls: list[tuple], role: str, redraws: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Rates and positions of a list's players: as they are in the first column, then in every redraw."""
    column, runs, counted, factor = (1, 3, 5, 100) if role == "batters" else (2, 4, 6, 6)
    players, matches = sorted({b[column] for b in balls}), sorted({b[0] for b in balls})
    sums = np.zeros((2, len(players), len(matches)))
    for b in balls:
        at = players.index(b[column]), matches.index(b[0])
        sums[0][at] += b[runs]
        sums[1][at] += (not b[5]) if role == "batters" else b[counted]
    times = np.random.default_rng(3).multinomial(len(matches), [1 / len(matches)] * len(matches), redraws)
    made, faced = sums @ np.vstack([np.ones(len(matches)), times]).T
    rates = factor * made / faced
    better = rates[:, None] < rates[None] if role == "batters" else rates[:, None] > rates[None]
    return players, rates, 1 + better.sum(1)


def test_bounds_lie_between_neighbouring_quantiles_of_plain_redraws(spark, monkeypatch):
    monkeypatch.setattr(intervals, "SLICE", 10)  # careers are split
    balls = league(5, 60)
    found = {(r.list, r.player_id): r for r in intervals.ranking_intervals(spark.createDataFrame(balls, BALLS), 50).collect()}
    assert len(found) == 9
    for role in ("batters", "bowlers"):
        for player, rates, places in zip(*redrawn(balls, role, 20_000)):
            r = found[role, player]
            assert np.isclose(r.rate, rates[0]) and r.position == places[0]
            for values, low, high in ((rates, r.rate_low, r.rate_high), (places, r.position_low, r.position_high)):
                for level, bound in ((0.05, low), (0.95, high)):
                    least, most = np.quantile(values[1:], [level - 0.025, level + 0.025], method="inverted_cdf")
                    assert least - 1e-9 <= bound <= most + 1e-9


def test_same_bounds_however_the_rows_are_dealt_and_none_without_players(spark):
    d = spark.createDataFrame(league(6, 20), BALLS)
    once, again = (sorted(intervals.ranking_intervals(x, 50, 200).collect()) for x in (d.repartition(7), d.coalesce(1)))
    assert once == again and once
    assert intervals.ranking_intervals(d, 10_000, 200).collect() == []


def test_equal_players_share_a_place_and_have_no_range(spark):
    balls = [(str(m), p, "x", 1, 1, 0, 1) for m in range(5) for p in "ab" for _ in range(10)]
    rows = intervals.ranking_intervals(spark.createDataFrame(balls, BALLS), 10, 300).where("list = 'batters'").collect()
    assert {(r.rate, r.rate_low, r.rate_high, r.position) for r in rows} == {(100.0, 100.0, 100.0, 1)}
