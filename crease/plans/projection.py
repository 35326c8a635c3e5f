"""What the side batting first will reach, ball by ball, with a likely range.

The runs still to come are regressed on the balls left, the wickets down and the rate
so far. What chance adds grows with the square root of the balls left, so the errors
are brought to one scale by it, and their quantiles give the range. All training balls
are first counted in cells of equal state and total, so the fit costs the same however
many seasons there are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .chase import BALLS

STATE = ("runs_before", "balls_before", "wickets_down")
QUANTILES = {"low": 0.1, "projected": 0.5, "high": 0.9}
#: Balls at an average rate that are added to the balls so far, so that the first few don't set the rate.
STEADY = 30
#: Scaled errors are told apart in steps of this size.
STEP = 0.01


def first_innings(m: DataFrame, d: DataFrame) -> DataFrame:
    """Every legal ball of the first innings, with the state before it and the ``total`` of the innings.

    Illegal balls count for the runs and wickets of all that went before.
    """
    innings = Window.partitionBy("match_id")
    earlier = innings.orderBy("over", "ball_in_over").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0)).cast("int")

    balls = d.where(F.col("innings") == 1).select(
        "match_id", "over", "ball_in_over", "is_legal",
        before("runs_total").alias("runs_before"), before("is_legal").alias("balls_before"),
        before("is_wicket").alias("wickets_down"), F.sum("runs_total").over(innings).cast("int").alias("total"),
    )
    return balls.where(F.col("is_legal") == 1).join(m.select("match_id", "season"), "match_id").select(
        "match_id", "over", "ball_in_over", "season", *STATE, "total"
    )


def _left() -> Column:
    return F.greatest(F.lit(BALLS) - F.col("balls_before"), F.lit(1)).cast("double")


def _terms() -> list[Column]:
    down = F.col("wickets_down").cast("double")
    rate = F.col("runs_before") / (F.col("balls_before") + F.lit(STEADY))
    return [_left(), _left() * down, _left() * down * down, _left() * rate, _left() * _left(), down]


def project_totals(state: DataFrame, train_to: int = 2025) -> DataFrame:
    """Add ``low``, ``projected`` and ``high`` to every ball of :func:`first_innings`.

    They are the 0.1-, 0.5- and 0.9-quantiles of the total as fitted on seasons up to
    ``train_to``, and never below the runs already made. Balls of equal state get equal
    values. Without a training ball they are NULL.
    """
    cells = state.where(F.col("season") <= train_to).groupBy(*STATE, "total").agg(F.count("*").cast("double").alias("weight"))
    names = [f"x{i}" for i in range(len(_terms()))]
    rows = cells.select(
        *[t.alias(n) for t, n in zip(_terms(), names)], _left().alias("left"),
        (F.col("total") - F.col("runs_before")).cast("double").alias("label"), "weight",
    )
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "left", "label", "weight")
    rows = rows.cache()
    try:
        if rows.isEmpty():
            return state.select("*", *[F.lit(None).cast("double").alias(name) for name in QUANTILES])
        fitted = LinearRegression(weightCol="weight", regParam=1e-6, solver="normal").fit(rows)
        error = F.round((F.col("label") - F.col("prediction")) / F.sqrt("left") / STEP).cast("long")
        errors = fitted.transform(rows).groupBy(error.alias("error")).agg(F.sum("weight").cast("long").alias("balls"))
        found = errors.agg(F.percentile("error", list(QUANTILES.values()), F.col("balls"))).first()[0]
    finally:
        rows.unpersist()
    expected = F.col("runs_before") + F.lit(float(fitted.intercept))
    for weight, term in zip(fitted.coefficients.toArray().tolist(), _terms()):
        expected = expected + F.lit(weight) * term
    ranges = [
        F.greatest(expected + F.lit(shift * STEP) * F.sqrt(_left()), F.col("runs_before").cast("double")).alias(name)
        for name, shift in zip(QUANTILES, found)
    ]
    return state.select("*", *ranges)
