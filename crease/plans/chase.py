"""How likely the side batting second is to win, ball by ball.

The runs still to come are taken for a random walk: their expected number grows with
the balls left and their spread with the square root of it, and both shrink with each
wicket. A logistic regression on the terms of that walk gives the probability. Its
terms are whole numbers at heart, so all training balls are first counted in cells of
equal terms, and the fit costs the same however many seasons there are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Legal balls of an innings.
BALLS = 120
STATE = ("needed", "balls_before", "wickets_down")


def chase_state(m: DataFrame, d: DataFrame) -> DataFrame:
    """Every legal ball of the second innings of matches with a winner, with the state of the chase before it.

    ``needed`` is what the side batting second still has to score to pass the first
    innings; illegal balls count for all that went before.
    """
    target = d.where(F.col("innings") == 1).groupBy("match_id").agg(F.sum("runs_total").alias("target"))
    decided = m.where(F.col("winner").isNotNull()).select("match_id", "season", "winner").join(target, "match_id")
    earlier = Window.partitionBy("match_id").orderBy("over", "ball_in_over").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    balls = d.where(F.col("innings") == 2).select(
        "match_id", "over", "ball_in_over", "batting_team", "is_legal",
        before("runs_total").alias("scored"), before("is_legal").cast("int").alias("balls_before"),
        before("is_wicket").cast("int").alias("wickets_down"),
    )
    return balls.where(F.col("is_legal") == 1).join(decided, "match_id").select(
        "match_id", "over", "ball_in_over", "season", (1 + F.col("target") - F.col("scored")).cast("int").alias("needed"),
        "balls_before", "wickets_down", F.coalesce(F.col("batting_team") == F.col("winner"), F.lit(False)).alias("won"),
    )


def _terms() -> list[Column]:
    """The mean of the random walk over its spread, term by term."""
    left = F.sqrt(F.greatest(F.lit(BALLS) - F.col("balls_before"), F.lit(1)).cast("double"))
    needed, down = F.col("needed").cast("double"), F.col("wickets_down").cast("double")
    return [left, left * down, left * down * down, needed / left, needed * down / left, down, 1 / left]


def win_probability(state: DataFrame, train_to: int = 2025) -> DataFrame:
    """Add ``win_probability`` to every ball of :func:`chase_state`, fitted on seasons up to ``train_to``.

    Balls of equal state get equal probabilities. Without a training ball they are NULL.
    """
    cells = state.where(F.col("season") <= train_to).groupBy(*STATE, "won").agg(F.count("*").cast("double").alias("weight"))
    names = [f"x{i}" for i in range(len(_terms()))]
    rows = cells.select(*[t.alias(n) for t, n in zip(_terms(), names)], F.col("won").cast("double").alias("label"), "weight")
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label", "weight").cache()
    try:
        shares = rows.agg(F.avg("label")).first()[0]
        if shares is None:
            return state.withColumn("win_probability", F.lit(None).cast("double"))
        if shares in (0.0, 1.0):
            return state.withColumn("win_probability", F.lit(shares))
        fitted = LogisticRegression(weightCol="weight", regParam=1e-6, maxIter=200).fit(rows)
    finally:
        rows.unpersist()
    score = F.lit(float(fitted.intercept))
    for weight, term in zip(fitted.coefficients.toArray().tolist(), _terms()):
        score = score + F.lit(weight) * term
    return state.withColumn("win_probability", 1 / (1 + F.exp(-score)))
