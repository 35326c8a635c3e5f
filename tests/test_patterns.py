"""Patterns of balls and changes of pace against searches over everything."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import pytest

from crease.operators.patterns import delivery_patterns, find_pattern, innings_turning_points, pace_segments, parse_pattern

BALLS = "match_id string, innings int, over int, ball_in_over int, runs_batter int, runs_total int, is_legal int, is_wicket int"


@pytest.mark.parametrize("pattern", ["ddd+w", "[dr]+r[dw]+", "w", "d+d", "[dr]+d[rw]", "r[dr]+[dw]+d"])
def test_occurrences_are_the_first_and_longest(pattern):
    rng = random.Random(pattern)
    for _ in range(300):
        letters = "".join(rng.choices("ddrrw", k=rng.randint(0, 14)))
        expected, start = [], 0
        while start < len(letters):
            fits = [n for n in range(len(letters) - start, 0, -1) if re.fullmatch(pattern, letters[start : start + n])]
            expected += [(start, fits[0])] if fits else []
            start += fits[0] if fits else 1
        assert list(find_pattern(parse_pattern(pattern), letters)) == expected


@pytest.mark.parametrize("pattern", ["", "x", "d*", "[d", "+d", "[]"])
def test_other_texts_are_no_patterns(pattern):
    with pytest.raises(ValueError):
        parse_pattern(pattern)


def test_patterns_go_on_over_the_end_of_an_over(spark):
    # Over 0: an extra, then five dots; over 1: a dot, a wicket off a wide, two sixes and a four.
    balls = [(0, 1, 0, 1, 0, 0)] + [(0, b, 0, 0, 1, 0) for b in range(2, 7)]
    balls += [(1, 1, 0, 0, 1, 0), (1, 2, 0, 1, 0, 1), (1, 3, 6, 6, 1, 0), (1, 4, 6, 6, 1, 0), (1, 5, 4, 4, 1, 0)]
    d = spark.createDataFrame([("m", 1, *b) for b in reversed(balls)] + [("m", 2, 0, 1, 0, 0, 1, 0)], BALLS)
    assert {tuple(r) for r in delivery_patterns(d).collect()} == {
        ("ddd+w", "m", 1, 0, 2, 1, 2, 7, 1), ("bbb+", "m", 1, 1, 3, 1, 5, 3, 16),
    }
    assert delivery_patterns(d.limit(0)).collect() == []


@pytest.mark.parametrize("segments, min_overs", [(3, 3), (1, 3), (4, 2), (3, 1)])
def test_cuts_are_the_best_of_all(segments, min_overs):
    rng = random.Random(segments)
    for _ in range(60):
        runs = [rng.choice([0, 4, 4, 9]) for _ in range(rng.randint(1, 11))]
        count = max(min(segments, len(runs) // min_overs), 1)
        options = []
        for cuts in itertools.combinations(range(1, len(runs)), count - 1):
            parts = [runs[i:j] for i, j in zip((0, *cuts), (*cuts, len(runs)))]
            if count == 1 or min(map(len, parts)) >= min_overs:
                options.append((sum((r - Fraction(sum(p), len(p))) ** 2 for p in parts for r in p), cuts))
        cuts = min(options)[1]
        assert pace_segments(runs, segments, min_overs) == [1 + sum(c <= i for c in cuts) for i in range(len(runs))]


def test_segments_add_up_to_the_innings(spark):
    pace = [2, 2, 3, 9, 9, 9, 1, 1, 2]  # runs off one ball an over; the last over has only a wide
    balls = [("m", 1, over, 1, r, r, int(over < 8), int(over == 6)) for over, r in enumerate(pace)] + [("m", 2, 4, 1, 1, 1, 1, 0)]
    assert sorted(map(tuple, innings_turning_points(spark.createDataFrame(balls, BALLS)).collect())) == [
        ("m", 1, 1, 0, 2, 7, 3, 0, 14.0), ("m", 1, 2, 3, 5, 27, 3, 0, 54.0), ("m", 1, 3, 6, 8, 4, 2, 1, 12.0),
        ("m", 2, 1, 4, 4, 1, 1, 0, 6.0),
    ]
