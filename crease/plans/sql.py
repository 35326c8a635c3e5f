"""Names for SQL: the two loaded tables and the twelve marts as views, and
parameterised statements over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import marts as M

MART_NAMES = (
    "raw_matches",
    "raw_deliveries",
    "batter_season",
    "bowler_season",
    "phase_stats",
    "phase_innings_stats",
    "toss_impact",
    "toss_stats",
    "venue_stats",
    "chase_stats",
    "matchups",
    "batter_overall",
    "matchups_vs_baseline",
    "bowler_vs_expected",
)


def mart_frames(m: DataFrame, d: DataFrame) -> dict[str, DataFrame]:
    """Every registered name with its (lazy) DataFrame."""
    return {
        "raw_matches": m,
        "raw_deliveries": d,
        "batter_season": M.batter_season(m, d),
        "bowler_season": M.bowler_season(m, d),
        "phase_stats": M.phase_stats(m, d),
        "phase_innings_stats": M.phase_innings_stats(d),
        "toss_impact": M.toss_impact(m),
        "toss_stats": M.toss_stats(m),
        "venue_stats": M.venue_stats(m, d),
        "chase_stats": M.chase_stats(m),
        "matchups": M.matchups(d),
        "batter_overall": M.batter_overall(d),
        "matchups_vs_baseline": M.matchups_vs_baseline(d),
        "bowler_vs_expected": M.bowler_vs_expected(d),
    }


def register_marts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Register the tables and marts as temporary views; return the names.

    Views are lazy, so a statement over a mart plans the whole chain from the
    stored tables and Catalyst prunes and pushes filters through it.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.createDataFrame([(n,) for n in MART_NAMES], "name string")


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as report consumers expect floats."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def run_sql_report(spark: SparkSession, statement: str, params: list | dict | None = None) -> DataFrame:
    """Run a SQL statement with bound parameters (``?`` markers for a list,
    ``:name`` for a dict) over the registered names; decimals come back as doubles."""
    df = spark.sql(statement, args=params) if params is not None else spark.sql(statement)
    return decimals_as_doubles(df)


#: How much boundaries bring: per season, the batters with enough balls, their runs
#: in fours and sixes, and the share of all their runs. Parameter: least balls faced in a season.
BOUNDARY_REPORT = """
WITH regulars AS (
  SELECT season, runs, 4 * fours + 6 * sixes AS boundary_runs
  FROM batter_season
  WHERE balls_faced >= ?
)
SELECT season, count(*) AS batters, sum(boundary_runs) AS boundary_runs,
       cast(sum(boundary_runs) AS decimal(20, 4)) / nullif(sum(runs), 0) AS boundary_share
FROM regulars GROUP BY season ORDER BY season
"""
