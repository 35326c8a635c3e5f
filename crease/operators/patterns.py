"""Sequences inside an innings: patterns of balls, and where the scoring pace changes.

An innings is at most a few hundred balls, so each is gathered into one row and worked
on by a small function; the innings are spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratios import exact_ratio

#: Three or more dots and then a wicket; three or more boundaries in a row; three or more wickets in a row.
PATTERNS = ("ddd+w", "bbb+", "www+")
_ITEM = re.compile(r"([webdr]|\[[webdr]+\])(\+?)")


def ball_letter():
    """One letter for what happened on a ball: wicket, else extra, dot, boundary or runs."""
    return (
        F.when(F.col("is_wicket") == 1, "w")
        .when(F.col("is_legal") == 0, "e")
        .when(F.col("runs_total") == 0, "d")
        .when(F.col("runs_batter").isin(4, 6), "b")
        .otherwise("r")
    )


def parse_pattern(pattern: str) -> list[tuple[str, bool]]:
    """The items of a pattern: the letters that fit, and whether one or more balls may."""
    if not pattern or _ITEM.sub("", pattern):
        raise ValueError(f"not a pattern of balls: {pattern!r}")
    return [(letters, bool(more)) for letters, more in _ITEM.findall(pattern)]


def find_pattern(items: list[tuple[str, bool]], letters: str) -> Iterator[tuple[int, int]]:
    """Start and length of every occurrence: each as long as possible, and starting after the one before.

    A state is the number of items that the balls so far have filled; all states that
    fit are followed together.
    """
    start = 0
    while start < len(letters):
        states, length = {0}, 0
        for i in range(start, len(letters)):
            further = {s + 1 for s in states if s < len(items) and letters[i] in items[s][0]}
            states = further | {s for s in states if s and items[s - 1][1] and letters[i] in items[s - 1][0]}
            if not states:
                break
            if len(items) in states:
                length = i + 1 - start
        if length:
            yield start, length
        start += length or 1


def delivery_patterns(d: DataFrame, patterns: tuple[str, ...] = PATTERNS) -> DataFrame:
    """Every place where the balls of an innings follow a pattern.

    A pattern is a row of items: a letter of :func:`ball_letter` or several in brackets
    of which one fits, followed by ``+`` for one or more balls. Balls are read in order
    across overs. Occurrences of one pattern don't overlap.
    """
    parsed = {p: parse_pattern(p) for p in patterns}
    place = pa.struct([("pattern", pa.string()), ("start", pa.int32()), ("length", pa.int32())])

    @F.arrow_udf("array<struct<pattern: string, start: int, length: int>>")
    def places(innings: pa.Array) -> pa.Array:
        found = [
            [{"pattern": p, "start": s, "length": n} for p, items in parsed.items() for s, n in find_pattern(items, letters)]
            for letters in innings.to_pylist()
        ]
        return pa.array(found, pa.list_(place))

    ball = F.struct("over", "ball_in_over", ball_letter().alias("letter"), "runs_total")
    innings = d.groupBy("match_id", "innings").agg(F.sort_array(F.collect_list(ball)).alias("balls"))
    found = innings.withColumn("place", F.explode(places(F.array_join(F.transform("balls", lambda b: b["letter"]), ""))))
    inside = found.select("match_id", "innings", "place.*", F.slice("balls", F.col("place.start") + 1, F.col("place.length")).alias("balls"))
    first, last = F.get("balls", F.lit(0)), F.element_at("balls", -1)
    return inside.select(
        "pattern", "match_id", "innings",
        first["over"].alias("first_over"), first["ball_in_over"].alias("first_ball"),
        last["over"].alias("last_over"), last["ball_in_over"].alias("last_ball"),
        F.col("length").cast("long").alias("balls"),
        F.aggregate("balls", F.lit(0).cast("long"), lambda total, b: total + b["runs_total"]).alias("runs"),
    )


def pace_segments(runs: list[int], segments: int, min_overs: int) -> list[int]:
    """The segment, from 1, of every over, so that runs differ least from the mean of their segment.

    The squared differences are least where the sum of total²/overs over the segments is
    greatest. It is worked out exactly, from the last over back; of equal cuts the
    earliest wins.
    """
    n = len(runs)
    count = max(min(segments, n // min_overs), 1)
    totals = [0]
    for r in runs:
        totals.append(totals[-1] + r)

    def gain(i: int, j: int) -> Fraction:
        return Fraction((totals[j] - totals[i]) ** 2, j - i)

    best = {i: (gain(i, n), [n]) for i in range(n)}
    for left in range(2, count + 1):
        until = n - (left - 1) * min_overs
        best = {
            i: max(
                ((gain(i, j) + best[j][0], [j, *best[j][1]]) for j in range(i + min_overs, until + 1)),
                key=lambda option: (option[0], -option[1][0]),
            )
            for i in range(until - min_overs + 1)
        }
    ends = best[0][1] if n else []
    return [s for s, (i, j) in enumerate(zip([0, *ends], ends), 1) for _ in range(i, j)]


def innings_turning_points(d: DataFrame, segments: int = 3, min_overs: int = 3) -> DataFrame:
    """Every innings cut into stretches of overs with a pace of their own.

    There are ``segments`` of them with at least ``min_overs`` overs each, or as many as
    fit; a shorter innings stays whole.
    """
    if min(segments, min_overs) < 1:
        raise ValueError("segments and min_overs must be at least 1")

    @F.arrow_udf("array<int>")
    def numbers(innings: pa.Array) -> pa.Array:
        return pa.array([pace_segments(runs, segments, min_overs) for runs in innings.to_pylist()], pa.list_(pa.int32()))

    overs = d.groupBy("match_id", "innings", "over").agg(
        F.sum("runs_total").alias("runs"), F.sum("is_legal").alias("legal_balls"), F.sum("is_wicket").alias("wickets")
    )
    over = F.struct("over", "runs", "legal_balls", "wickets")
    innings = overs.groupBy("match_id", "innings").agg(F.sort_array(F.collect_list(over)).alias("overs"))
    numbered = innings.withColumn("segment", numbers(F.transform("overs", lambda o: o["runs"])))
    rows = numbered.select("match_id", "innings", F.inline(F.arrays_zip("overs", "segment"))).select("match_id", "innings", "segment", "overs.*")
    out = rows.groupBy("match_id", "innings", "segment").agg(
        F.min("over").alias("first_over"), F.max("over").alias("last_over"),
        *[F.sum(c).alias(c) for c in ("runs", "legal_balls", "wickets")],
    )
    return out.withColumn("run_rate", exact_ratio(F.col("runs") * 6, "legal_balls", 2))
