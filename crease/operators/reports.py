"""Parameterised reports over the marts: trends, leaderboards and searches.

Season bounds ``lo``/``hi`` are inclusive; ``None`` means open, which is the same
as the least and greatest loaded season. Leaderboards sort by their measure and
break ties by id and then name, so every run returns the same rows; only the
``k`` result rows leave the executors (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratios import exact_ratio
from .marts import PHASES


def _in_range(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    if lo is not None:
        df = df.where(F.col("season") >= lo)
    if hi is not None:
        df = df.where(F.col("season") <= hi)
    return df


def list_seasons(m: DataFrame) -> DataFrame:
    """Distinct seasons of the match table, ascending."""
    return m.select("season").where(F.col("season").isNotNull()).distinct().orderBy("season")


def phase_trend(phase_stats: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Phase run rates and totals for seasons in ``[lo, hi]``."""
    return _in_range(phase_stats, lo, hi).select(
        "season", "phase", "run_rate", "runs", "legal_balls", "wickets"
    )


def phase_run_rate_pivot(phase_stats: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """One row per season, one run-rate column per phase; a missing phase is NULL.

    The phase values are given explicitly so the pivot needs no extra pass to
    discover them.
    """
    rows = _in_range(phase_stats, lo, hi)
    return rows.groupBy("season").pivot("phase", list(PHASES)).agg(F.max("run_rate"))


def phase_by_innings(phase_innings_stats: DataFrame) -> DataFrame:
    """The phase-by-innings mart, ordered by innings and then phase name."""
    return phase_innings_stats.orderBy("innings", "phase")


def toss_trend(toss_impact: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Toss-winner win percentage per season in range, by season."""
    return _in_range(toss_impact, lo, hi).select("season", "toss_win_pct").orderBy("season")


def toss_by_decision(toss_stats: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Per toss decision (NULL is a group) over seasons in range: summed matches and
    wins, and the percentage [1] recomputed from the sums."""
    out = _in_range(toss_stats, lo, hi).groupBy("toss_decision").agg(
        F.sum("matches").cast("long").alias("matches"),
        F.sum("toss_winner_won").cast("long").alias("toss_winner_won"),
    )
    return out.withColumn("toss_win_pct", exact_ratio(F.col("toss_winner_won") * 100, "matches", 1))


def venue_report(venue_stats: DataFrame, chase_stats: DataFrame, min_matches: int = 10) -> DataFrame:
    """Venues in both marts with at least ``min_matches`` (as counted by
    ``venue_stats``), by first-innings average descending with NULLs first."""
    v = venue_stats.where(F.col("matches") >= min_matches)
    c = chase_stats.select("venue", "bat_first_win_pct", "chase_win_pct")
    j = v.join(c, "venue")
    return j.select(
        "venue", "matches", "avg_1st_inns", "avg_2nd_inns", "bat_first_win_pct", "chase_win_pct"
    ).orderBy(F.col("avg_1st_inns").desc_nulls_first(), "venue")


def top_run_scorers(
    batter_season: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    min_balls: int = 300,
    k: int = 25,
    by_id: bool = False,
) -> DataFrame:
    """Leading run scorers over seasons in range with at least ``min_balls`` faced.

    Grouped by id and name, so a player renamed between seasons appears once per
    name; ``by_id=True`` groups by id alone and shows the least name.
    """
    rows = _in_range(batter_season, lo, hi)
    keys = ["batter_id"] if by_id else ["batter_id", "batter"]
    aggs = [
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls_faced").cast("long").alias("balls"),
        F.sum("sixes").cast("long").alias("sixes"),
        F.sum("fours").cast("long").alias("fours"),
    ]
    if by_id:
        aggs.append(F.min("batter").alias("batter"))
    out = rows.groupBy(*keys).agg(*aggs).where(F.col("balls") >= min_balls)
    top = out.orderBy(F.col("runs").desc(), F.col("batter_id").asc_nulls_last(), "batter").limit(k)
    return top.select(
        "batter",
        "runs",
        "balls",
        exact_ratio(F.col("runs") * 100, "balls", 1).alias("strike_rate"),
        "sixes",
        "fours",
    )


def top_wicket_takers(
    bowler_season: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
    min_balls: int = 300,
    k: int = 25,
    by_id: bool = False,
) -> DataFrame:
    """Leading wicket takers over seasons in range with at least ``min_balls`` legal balls."""
    rows = _in_range(bowler_season, lo, hi)
    keys = ["bowler_id"] if by_id else ["bowler_id", "bowler"]
    aggs = [
        F.sum("wickets").cast("long").alias("wickets"),
        F.sum("legal_balls").cast("long").alias("balls"),
        F.sum("runs_conceded").cast("long").alias("runs_conceded"),
    ]
    if by_id:
        aggs.append(F.min("bowler").alias("bowler"))
    out = rows.groupBy(*keys).agg(*aggs).where(F.col("balls") >= min_balls)
    top = out.orderBy(F.col("wickets").desc(), F.col("bowler_id").asc_nulls_last(), "bowler").limit(k)
    return top.select(
        "bowler",
        "wickets",
        "balls",
        exact_ratio(F.col("runs_conceded") * 6, "balls", 2).alias("economy"),
    )


def top_runs_saved(bowler_vs_expected: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` bowlers who saved the most runs against league phase rates."""
    top = bowler_vs_expected.orderBy(F.col("runs_saved").desc_nulls_last(), "bowler_id").limit(k)
    return top.select(
        "bowler", "balls", "wickets", "expected_wickets", "wickets_above_expected", "economy", "runs_saved"
    )


def search_matchups(
    matchups_vs_baseline: DataFrame, min_balls: int = 20, name: str | None = None, k: int = 200
) -> DataFrame:
    """Matchups with at least ``min_balls`` balls, optionally only those whose batter
    or bowler contains a match of the regular expression ``name`` (case-insensitive,
    Unicode-aware); the filter applies before the cut to the ``k`` busiest."""
    rows = matchups_vs_baseline.where(F.col("balls") >= min_balls)
    if name:
        pattern = "(?iu)" + name
        rows = rows.where(F.col("batter").rlike(pattern) | F.col("bowler").rlike(pattern))
    return rows.orderBy(F.col("balls").desc(), "batter", "bowler").limit(k)
