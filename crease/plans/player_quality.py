"""Expected runs that also know how good the batter and the bowler have been.

A player's quality at a ball is their mean over all legal balls of earlier days, so no
ball ever sees its own match or another of the same day. Balls are first added up per
player and day; the running totals are taken over those days, and a prolific player
has no more of them than the calendar.

The boosted trees see each rate as one of ``GROUPS`` groups with about equally many
training balls. All features then have few values, and the fit runs on a table of
feature cells that stops growing with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .model import FEATURES, KEY, BoostingParams, fit_expected_runs, predict

GROUPS = 8
RATES = {"batter_rate": ("batter_id", "runs_batter"), "bowler_rate": ("bowler_id", "runs_total")}


def earlier_rates(state: DataFrame, m: DataFrame) -> DataFrame:
    """Add ``batter_rate`` and ``bowler_rate``, the players' means over earlier days; NULL if they have none."""
    rows = state.join(m.select("match_id", "date"), "match_id")
    for rate, (player, runs) in RATES.items():
        days = rows.groupBy(player, "date").agg(F.sum(runs).alias("runs"), F.count("*").alias("balls"))
        earlier = Window.partitionBy(player).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
        before = days.select(player, "date", F.try_divide(F.sum("runs").over(earlier), F.sum("balls").over(earlier)).alias(rate))
        rows = rows.join(before, [player, "date"], "left")
    return rows.drop("date")


def _group(rate: str, bounds: list[float]) -> Column:
    """The number of a rate's group: 0 without a rate, else 1 and one more for each bound it reaches."""
    reached = [(F.col(rate) >= b).cast("int") for b in sorted(set(bounds))]
    return F.coalesce(sum(reached, F.lit(1) + 0 * F.col(rate).cast("int")), F.lit(0))


def player_quality_runs_model(
    state: DataFrame, m: DataFrame, train_to: int = 2025, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Predict the runs of every legal ball of ``state`` with trees fitted on seasons up to ``train_to``.

    Predictions stay between the least and greatest runs of a training ball; without
    one they are NULL.
    """
    rows = earlier_rates(state, m)
    train = rows.where(F.col("season") <= train_to)
    shares = [i / GROUPS for i in range(1, GROUPS)]
    seen = train.agg(
        *[F.percentile_approx(r, shares).alias(r) for r in RATES], F.min("runs_total").alias("least"), F.max("runs_total").alias("most")
    ).first()
    columns = [*KEY, "season", "runs_total", *RATES]
    if seen.least is None:
        return rows.select(*columns, F.lit(None).cast("double").alias("prediction"))
    groups = {f"{r}_group": _group(r, seen[r] or []) for r in RATES}
    features = (*FEATURES, *groups)
    fitted = fit_expected_runs(train.withColumns(groups), "runs_total", params, features)
    bounded = F.greatest(F.least("prediction", F.lit(float(seen.most))), F.lit(float(seen.least)))
    return predict(fitted, rows.withColumns(groups), features=features).select(*columns, bounded.alias("prediction"))
