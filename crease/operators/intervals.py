"""How far chance alone could move players' rates and ranks.

A bootstrap over matches: every redraw counts each match some number of times, and
gives all players a new rate and position. How often a match counts is drawn from the
Poisson law with mean 1, seeded by the match itself. That needs no list of all matches
in one place, and lost work comes out the same when it is done again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where

#: Redraws; with 2,000 the level of a 5% quantile is off by half a point at one standard deviation.
REDRAWS = 2000
#: Matches of a player that one group of rows holds, on average; longer careers are split.
SLICE = 1000

PLAYER = ["list", "player_id"]


def match_figures(d: DataFrame) -> DataFrame:
    """Balls and runs of every batter (wides are no balls faced) and bowler (legal balls, all runs) in every match."""
    batters = d.groupBy("match_id", F.col("batter_id").alias("player_id")).agg(
        F.lit("batters").alias("list"), count_where(F.col("is_wide") == 0).alias("balls"), F.sum("runs_batter").cast("long").alias("runs")
    )
    bowlers = d.groupBy("match_id", F.col("bowler_id").alias("player_id")).agg(
        F.lit("bowlers").alias("list"), F.sum("is_legal").cast("long").alias("balls"), F.sum("runs_total").cast("long").alias("runs")
    )
    return batters.unionByName(bowlers)


def redraw(figures: DataFrame, redraws: int = REDRAWS, seed: int = 0) -> DataFrame:
    """Balls and runs of every player in every redraw.

    ``figures`` has ``list``, ``player_id``, ``match_id``, ``balls``, ``runs`` and
    ``slice``; each slice of a player is summed up row by row in constant memory.
    """
    schema = pa.schema(
        [("list", pa.string()), ("player_id", pa.string()), ("balls", pa.list_(pa.int64())), ("runs", pa.list_(pa.int64()))]
    )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, np.zeros((2, redraws), np.int64)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*now[:2], *sums)))], schema=schema)

        for batch in batches:
            for *key, match, balls, runs in zip(*(c.to_pylist() for c in batch.columns)):
                if key != now:
                    if now:
                        yield row()
                    now, sums = key, np.zeros((2, redraws), np.int64)
                times = np.random.Generator(np.random.PCG64([seed, match % 2**64])).poisson(1.0, redraws)
                sums += np.outer((balls, runs), times)
        if now:
            yield row()

    keys = [*PLAYER, "slice"]
    placed = figures.select(*keys, F.xxhash64("match_id").alias("match"), "balls", "runs")
    # Few bytes make much work here, so the number of tasks is fixed rather than fitted to the bytes.
    tasks = int(figures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(tasks, *keys).sortWithinPartitions(*keys)
    drawn = placed.mapInArrow(summed, "list string, player_id string, balls array<long>, runs array<long>")
    each = drawn.select(*PLAYER, F.posexplode(F.arrays_zip("balls", "runs")).alias("redraw", "drawn"))
    return each.groupBy(*PLAYER, "redraw").agg(F.sum("drawn.balls").alias("balls"), F.sum("drawn.runs").alias("runs"))


def _rate():
    """Runs per 100 balls for batters and per six for bowlers; NULL without balls."""
    runs = F.when(F.col("list") == "batters", 100).otherwise(6) * F.col("runs")
    return F.try_divide(runs.cast("double"), F.col("balls").cast("double"))


def _position(*within: str):
    """Place by rate, best first: batters by the greatest, bowlers by the least, those without a rate last."""
    better = F.when(F.col("list") == "batters", -F.col("rate")).otherwise(F.col("rate"))
    return F.rank().over(Window.partitionBy("list", *within).orderBy(better.asc_nulls_last()))


def ranking_intervals(d: DataFrame, min_balls: int = 300, redraws: int = REDRAWS, seed: int = 0) -> DataFrame:
    """Strike rates and economies with their place in the ranking, and 90% intervals of both.

    Listed are players with at least ``min_balls`` balls. The bounds are the 5% and 95%
    quantiles over all redraws of matches; a redraw without a ball of a player puts them
    last and has no rate. Without listed players the result is empty.
    """
    figures = match_figures(d).where(F.col("player_id").isNotNull())
    listed = figures.groupBy(*PLAYER).agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs"), F.count("*").alias("matches")
    ).where(F.col("balls") >= max(min_balls, 1))
    slices = listed.select(*PLAYER, F.ceil(F.col("matches") / SLICE).alias("slices"))
    wanted = figures.join(slices, PLAYER).withColumn("slice", F.pmod(F.xxhash64("match_id"), F.col("slices")))
    drawn = redraw(wanted, redraws, seed).withColumn("rate", _rate()).withColumn("position", _position("redraw"))

    def quantile(of: str, level: float):
        return F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY {of})")

    bounds = drawn.groupBy(*PLAYER).agg(
        *[quantile(of, level).alias(f"{of}_{end}") for of in ("rate", "position") for end, level in (("low", 0.05), ("high", 0.95))]
    )
    ranked = listed.withColumn("rate", _rate()).withColumn("position", _position())
    return ranked.join(bounds, PLAYER).select(
        *PLAYER, "balls", "rate", "rate_low", "rate_high", "position",
        F.col("position_low").cast("int").alias("position_low"), F.col("position_high").cast("int").alias("position_high"),
    )
