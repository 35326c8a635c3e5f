"""Batters and bowlers rated together, each against the strength of those they met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

ROLES = {"batter": "bowler", "bowler": "batter"}


def _stored(df: DataFrame) -> DataFrame:
    """Write a small table of players or pairs and read it back, which ends its lineage."""
    path = new_run_dir(df.sparkSession, "strengths")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _met(pairs: DataFrame, players: DataFrame, value: str) -> DataFrame:
    """For every player the ``value`` of each opponent, times the balls between them, summed."""
    sides = []
    for role, other in ROLES.items():
        met = players.where(F.col("role") == other).select(F.col("player_id").alias(f"{other}_id"), value)
        total = pairs.join(met, f"{other}_id").groupBy(F.col(f"{role}_id").alias("player_id")).agg(F.sum(F.col("balls") * F.col(value)).alias("met"))
        sides.append(total.select(F.lit(role).alias("role"), "player_id", "met"))
    return sides[0].unionByName(sides[1])


def matchup_strengths(d: DataFrame, shrink: float = 200.0, tolerance: float = 1e-12, most_steps: int = 1000) -> DataFrame:
    """Runs per 100 balls of every batter and bowler against average opponents.

    The runs of a ball are the league's mean plus an effect of the batter and one of
    the bowler. The effects are those with the least squared error, plus ``shrink``
    times their own squares, so a player with few balls stays near the mean.

    Balls are first added up per pair of players. The least squares are then solved by
    conjugate gradients: a step joins the pairs with the players once for each side, and
    only two sums reach the driver. An error is raised if ``most_steps`` don't suffice.
    """
    faced = d.where(F.col("is_wide") == 0)
    pairs = _stored(
        faced.groupBy("batter_id", "bowler_id").agg(
            F.count("*").alias("balls"), F.sum("runs_batter").alias("runs"), F.min("batter").alias("batter"), F.min("bowler").alias("bowler")
        )
    )
    balls, runs = pairs.agg(F.sum("balls"), F.sum("runs")).first()
    mean = runs / balls if balls else 0.0
    sides = [
        pairs.where(F.col(f"{role}_id").isNotNull()).groupBy(F.lit(role).alias("role"), F.col(f"{role}_id").alias("player_id")).agg(
            F.min(role).alias("player"), F.sum("balls").alias("balls"), F.sum("runs").alias("runs")
        )
        for role in ROLES
    ]
    own = F.col("balls") + F.lit(float(shrink))
    error = F.col("runs") - F.lit(mean) * F.col("balls")
    players = _stored(sides[0].unionByName(sides[1]))
    state = players.select("role", "player_id", own.alias("own"), F.lit(0.0).alias("effect"), error.alias("error"), (error / own).alias("step"))

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(x / F.col("own")), F.lit(0.0))

    first = left = state.agg(total(F.col("error") ** 2)).first()[0]
    for _ in range(most_steps):
        if left <= first * tolerance**2:
            break
        moved = F.col("own") * F.col("step") + F.coalesce("met", F.lit(0.0))
        state = _stored(state.join(_met(pairs, state, "step"), ["role", "player_id"], "left").withColumn("moved", moved).drop("met"))
        length = left / state.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        rest = F.col("error") - F.lit(length) * F.col("moved")
        before, left = left, state.agg(total(rest**2)).first()[0]
        state = state.select(
            "role", "player_id", "own", (F.col("effect") + F.lit(length) * F.col("step")).alias("effect"), rest.alias("error"),
            (rest / F.col("own") + F.lit(left / before) * F.col("step")).alias("step"),
        )
    else:
        raise RuntimeError(f"the effects have not settled after {most_steps} steps")
    return players.join(state.select("role", "player_id", "effect"), ["role", "player_id"]).select(
        "role", "player_id", "player", "balls",
        (F.lit(100.0) * F.col("runs") / F.col("balls")).alias("raw_rate"),
        (F.lit(100.0) * (F.lit(mean) + F.col("effect"))).alias("strength"),
    )
