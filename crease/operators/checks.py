"""Data-quality checks on the loaded tables.

Each check is one scalar. The checks on one table are fused into a single
aggregate, so the suite reads each table a bounded number of times instead of
once per check; the values are then unpivoted into (name, value, passed) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_where

EXEMPT_MATCHES = ("419155",)


class ChecksFailed(RuntimeError):
    """Raised by ``run_data_checks(..., raise_on_failure=True)`` after all checks ran."""


def _rows(values: DataFrame, minimums: dict[str, int] | None = None) -> DataFrame:
    """Unpivot a one-row frame of check values into (name, value, passed)."""
    minimums = minimums or {}
    long = values.unpivot([], [c for c in values.columns], "name", "value")
    passed = F.lit(False)
    for name, low in minimums.items():
        passed = F.when(F.col("name") == name, F.col("value") >= low).otherwise(passed)
    zero_rule = F.col("value") == 0
    rule = zero_rule
    if minimums:
        rule = F.when(F.col("name").isin(*minimums), passed).otherwise(zero_rule)
    return long.select("name", F.col("value").cast("long"), F.coalesce(rule, F.lit(False)).alias("passed"))


def match_checks(m: DataFrame, stale_text: str = "Old Quay", min_season_matches: int = 50) -> DataFrame:
    """The checks that read the match table alone, as one row of values."""
    per_season = m.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    small = per_season.agg(count_where(F.col("n") < min_season_matches).alias("small_seasons"))
    teams = (F.col("team1"), F.col("team2"))
    values = m.agg(
        (F.count(F.lit(1)) - F.count_distinct("match_id")).alias("duplicate_matches"),
        count_where(F.col("venue").isNull()).alias("null_venue"),
        count_where(F.col("venue").contains(stale_text)).alias("stale_alias"),
        count_where(~F.col("toss_winner").isin(*teams)).alias("toss_winner_not_team"),
        count_where(F.col("winner").isNotNull() & ~F.col("winner").isin(*teams)).alias("winner_not_team"),
        F.count(F.lit(1)).alias("total_matches"),
    )
    return values.crossJoin(small)


def delivery_checks(
    m: DataFrame, d: DataFrame, max_balls: int = 120, exempt: tuple[str, ...] = EXEMPT_MATCHES
) -> DataFrame:
    """The checks that read the delivery table, as one row of values."""
    innings = d.groupBy("match_id", "innings").agg(
        F.count(F.lit(1)).alias("balls"),
        count_where(F.col("batter_id").isNull() | F.col("bowler_id").isNull()).alias("nulls"),
        F.sum("is_legal").alias("legal"),
    )
    long_innings = F.col("innings").isin(1, 2) & ~F.col("match_id").isin(*exempt) & (F.col("legal") > max_balls)
    matches = innings.groupBy("match_id").agg(
        F.sum("balls").alias("balls"), F.sum("nulls").alias("nulls"), count_where(long_innings).alias("long")
    )
    listed = m.groupBy("match_id").agg(F.count(F.lit(1)).alias("listed"))
    both = matches.join(listed, "match_id", "full")
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("balls"))), F.lit(0)).alias("orphan_deliveries"),
        F.coalesce(F.sum(F.when(F.col("balls").isNull(), F.col("listed"))), F.lit(0)).alias("empty_matches"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_player_ids"),
        F.coalesce(F.sum("long"), F.lit(0)).alias("long_innings"),
    )


CHECK_ORDER = [
    "duplicate_matches",
    "null_venue",
    "stale_alias",
    "toss_winner_not_team",
    "winner_not_team",
    "orphan_deliveries",
    "empty_matches",
    "null_player_ids",
    "long_innings",
    "small_seasons",
    "total_matches",
]


def data_checks(
    m: DataFrame,
    d: DataFrame,
    stale_text: str = "Old Quay",
    max_balls: int = 120,
    exempt: tuple[str, ...] = EXEMPT_MATCHES,
    min_season_matches: int = 50,
    min_total_matches: int = 200,
) -> DataFrame:
    """The eleven checks as (name, value, passed) rows.

    ``passed`` is ``value == 0`` except for ``total_matches``, which passes at
    ``value >= min_total_matches``. Every check runs; none stops the others.
    """
    values = match_checks(m, stale_text, min_season_matches).crossJoin(
        delivery_checks(m, d, max_balls, exempt)
    )
    return _rows(values.select(*CHECK_ORDER), {"total_matches": min_total_matches})


def run_data_checks(m: DataFrame, d: DataFrame, raise_on_failure: bool = False, **options) -> DataFrame:
    """Run every check; with ``raise_on_failure`` fail after all of them ran.

    Only the eleven result rows reach the driver.
    """
    report = data_checks(m, d, **options)
    if raise_on_failure:
        rows = report.collect()
        failed = [r.name for r in rows if not r.passed]
        if failed:
            raise ChecksFailed("data checks failed: " + ", ".join(failed))
    return report


def check_keys(m: DataFrame, d: DataFrame) -> DataFrame:
    """Primary and foreign keys of the two tables as (name, value, passed) rows.

    The balls of an over are bits of one number (64 to a number), and the orphans are
    counted by match: what is shuffled is a row for an over or a match, not for a ball.
    """
    mk = m.agg(
        count_where(F.col("match_id").isNull()).alias("matches_null_key"),
        (F.count("match_id") - F.count_distinct("match_id")).alias("matches_repeated_key"),
    )
    key = ["match_id", "innings", "over", "ball_in_over"]
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    dn = d.agg(count_where(null_key).alias("deliveries_null_key"))
    ball = F.col("ball_in_over").cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), ball.bitwiseAND(63))
    repeats = (
        d.where(~null_key)
        .groupBy("match_id", "innings", "over", F.shiftright(ball, 6))
        .agg(F.count(F.lit(1)).alias("n"), F.bit_count(F.bit_or(bit)).alias("different"))
        .agg(F.coalesce(F.sum(F.col("n") - F.col("different")), F.lit(0)).alias("deliveries_repeated_key"))
    )
    mids = m.select("match_id").where(F.col("match_id").isNotNull()).distinct()
    per_match = d.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_match.join(mids, "match_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_deliveries")
    )
    values = mk.crossJoin(dn).crossJoin(repeats).crossJoin(orphans)
    return _rows(values)
