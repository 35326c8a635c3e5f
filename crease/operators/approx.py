"""Sketch-based summaries and sampling of the delivery table.

The approximate aggregates are mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles): each task builds a partial
sketch of its rows and only the sketches are shuffled, so the cost of a group
does not depend on how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .marts import innings_runs

# Relative standard deviation of the distinct-count sketch: 1%, so an estimate
# stays well inside 5% of the true count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: a rank error of at most 1/10000 of n.
QUANTILE_ACCURACY = 10000


def approx_distinct_batters_by_season(m: DataFrame, d: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct batters and bowlers per season (deliveries joined to matches)."""
    j = d.select("match_id", "batter_id", "bowler_id").join(m.select("match_id", "season"), "match_id")
    out = j.groupBy("season").agg(
        F.approx_count_distinct("batter_id", rsd).alias("batters"),
        F.approx_count_distinct("bowler_id", rsd).alias("bowlers"),
    )
    return out.select("season", F.col("batters").cast("long"), F.col("bowlers").cast("long"))


def approx_innings_score_quantiles(
    m: DataFrame, d: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per venue (NULL is a group): the number of first-innings totals and their
    approximate quartiles."""
    firsts = innings_runs(d.where(F.col("innings") == 1)).join(m.select("match_id", "venue"), "match_id")
    out = firsts.groupBy("venue").agg(
        F.count(F.lit(1)).cast("long").alias("innings"),
        F.percentile_approx(F.col("runs").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select(
        "venue",
        "innings",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def top_matchups(d: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` batter-bowler pairs that faced the most balls (wides excluded).

    Pair counts are aggregated exactly - partial counts per task, one shuffle of
    pair partials - and only the top ``k`` rows are kept, so the counts are exact
    (a stronger guarantee than a bounded count error). Ties at the cut are
    broken by the ids.
    """
    pairs = d.where(F.col("is_wide") == 0).groupBy("batter_id", "bowler_id").agg(
        F.count(F.lit(1)).cast("long").alias("balls")
    )
    return pairs.orderBy(F.col("balls").desc(), "batter_id", "bowler_id").limit(k)


def sample_deliveries_by_season(m: DataFrame, d: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible sample with the same expected fraction from every season.

    Each delivery is kept when a 53-bit hash of its key and the seed falls below
    ``fraction``: an independent draw per row, the same whatever the partitioning
    or the order of the input, so equal seeds give equal samples.
    """
    j = d.join(m.select("match_id", "season"), "match_id")
    h = F.xxhash64("match_id", "innings", "over", "ball_in_over", F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return j.where(u < F.lit(fraction)).select(
        "match_id",
        "innings",
        "over",
        "ball_in_over",
        "season",
        "batter_id",
        "bowler_id",
        "runs_batter",
        "runs_total",
        "is_legal",
        "is_wicket",
    )
