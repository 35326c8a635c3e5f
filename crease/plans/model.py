"""Expected runs per legal ball, and players ranked against that expectation.

Match state before a ball (innings, over, wickets down, legal balls bowled) is a
window over each innings; the model is MLlib gradient-boosted regression trees.

Scale: the four features are small integers, so the training rows collapse into
a few thousand *cells* (one per distinct feature vector) carrying the mean label
and the row count as an instance weight. For squared loss a tree fitted to the
weighted cells makes the same splits as one fitted to the rows, so the fit costs
the same for a season or for a century of data; predictions are made per cell too
and looked up by the rows. The cell table is sorted into one partition, which makes the fit
independent of shuffle order and therefore repeatable.

MLlib fits its later trees to the gradient of squared error, ``2 * residual``;
a step size of half the learning rate gives the usual ``lr * residual`` update.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions.ratios import round_half_even

FEATURES = ("innings", "ov", "wickets_down", "balls_before")
KEY = ("match_id", "innings", "ov", "ball_in_over")


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings: depth 3, learning rate 0.05, 200 rounds, seed 0,
    at least 20 rows per leaf, 255 bins."""

    max_depth: int = 3
    learning_rate: float = 0.05
    max_iter: int = 200
    seed: int = 0
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    # Rounds between checkpoints of the boosting state: bounds the lineage a lost
    # executor would replay without writing the state every few rounds.
    checkpoint_interval: int = 50

    def tag(self) -> str:
        return (
            f"d{self.max_depth}-lr{self.learning_rate}-n{self.max_iter}-s{self.seed}"
            f"-l{self.min_rows_per_leaf}"
        )


# --- state and split ------------------------------------------------------------------


def pre_ball_state(m: DataFrame, d: DataFrame) -> DataFrame:
    """Every legal ball with the innings state before it.

    ``wickets_down`` and ``balls_before`` sum ``is_wicket`` and ``is_legal`` over the
    strictly earlier deliveries of the innings in (over, ball_in_over) order, so
    illegal balls count in the history; only then are illegal balls dropped.
    Deliveries are dealt out by match, which serves both the window and the join.
    """
    w = (
        Window.partitionBy("match_id", "innings")
        .orderBy("over", "ball_in_over")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = d.repartition("match_id").select(
        "*",
        F.coalesce(F.sum("is_wicket").over(w), F.lit(0)).cast("int").alias("wickets_down"),
        F.coalesce(F.sum("is_legal").over(w), F.lit(0)).cast("int").alias("balls_before"),
    ).where(F.col("is_legal") == 1)
    return state.join(m.select("match_id", "season"), "match_id").select(
        "match_id",
        F.col("innings").cast("smallint"),
        F.col("over").cast("smallint").alias("ov"),
        F.col("ball_in_over").cast("smallint"),
        "season",
        "batter_id",
        "batter",
        "bowler_id",
        "bowler",
        F.col("runs_total").cast("smallint"),
        F.col("runs_batter").cast("smallint"),
        "wickets_down",
        "balls_before",
    )


def season_split(state: DataFrame, train_to: int = 2025, test: int = 2026) -> tuple[DataFrame, DataFrame]:
    """Train on seasons up to ``train_to``, test on season ``test``; later seasons in neither."""
    return state.where(F.col("season") <= train_to), state.where(F.col("season") == test)


def _keyed(test: DataFrame, label: str = "runs_total") -> DataFrame:
    return test.select(*KEY, label)


# --- baselines ----------------------------------------------------------------------


def constant_baseline(train: DataFrame, test: DataFrame, label: str = "runs_total") -> DataFrame:
    """Predict every test ball by the training mean (NULL when there is no training row)."""
    mean = train.agg(F.avg(label).alias("prediction"))
    return _keyed(test, label).crossJoin(F.broadcast(mean))


def over_mean_baseline(train: DataFrame, test: DataFrame, label: str = "runs_total") -> DataFrame:
    """Predict each test ball by the training mean of its (innings, over), falling
    back to the overall training mean for cells training never saw."""
    by_over = train.groupBy("innings", "ov").agg(F.avg(label).alias("_cell"))
    mean = train.agg(F.avg(label).alias("_all"))
    j = _keyed(test, label).join(by_over, ["innings", "ov"], "left").crossJoin(F.broadcast(mean))
    return j.select(*KEY, label, F.coalesce("_cell", "_all").alias("prediction"))


# --- boosted trees ------------------------------------------------------------------


def feature_cells(rows: DataFrame, label: str, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Distinct feature vectors with the mean label and row count, in one sorted partition."""
    cells = rows.groupBy(*features).agg(
        F.avg(F.col(label).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        cells.select(*[F.col(c).cast("double") for c in features], "label", "weight")
    )
    return assembled.repartition(1).sortWithinPartitions(*features)


def fit_expected_runs(
    rows: DataFrame,
    label: str = "runs_total",
    params: BoostingParams = BoostingParams(),
    features: tuple[str, ...] = FEATURES,
) -> GBTRegressionModel:
    """Fit ``max_iter`` boosted regression trees of ``label`` on the ``features`` of every row.

    These are whole numbers with few values. MLlib gives its first tree full weight; only
    the later ones follow the learning rate. It takes a leaf's least share of the rows below a half, so with fewer than
    about twice ``min_rows_per_leaf`` rows a leaf may be smaller.
    """
    cells = feature_cells(rows, label, features).cache()
    try:
        total = cells.agg(F.sum("weight")).first()[0] or 0.0
        frac = min(params.min_rows_per_leaf / total, 0.499) if total else 0.0
        gbt = GBTRegressor(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            lossType="squared",
            maxDepth=params.max_depth,
            stepSize=params.learning_rate / 2.0,
            maxIter=params.max_iter,
            maxBins=params.max_bins,
            minWeightFractionPerNode=frac,
            subsamplingRate=1.0,
            featureSubsetStrategy="all",
            seed=params.seed,
            checkpointInterval=params.checkpoint_interval,
        )
        return gbt.fit(cells)
    finally:
        cells.unpersist()


def predict(
    model: GBTRegressionModel, rows: DataFrame, out: str = "prediction", features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Add the model's prediction as ``out``; a narrow map over the rows."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    scorer = model.copy().setFeaturesCol("_features").setPredictionCol(out)
    return scorer.transform(assembler.transform(rows)).drop("_features")


def predict_cells(
    models: dict[str, GBTRegressionModel], rows: DataFrame, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Add the prediction of each model under its name, the same as :func:`predict` gives.

    Every distinct feature vector is scored once, and the rows look it up: a ball costs
    one lookup instead of a walk through all trees. ``rows`` are read twice.
    """
    cells = rows.select(*features).distinct()
    for out, model in models.items():
        cells = predict(model, cells, out, features)
    cells = cells.withColumnsRenamed({f: f"_cell_{f}" for f in features})
    same = reduce(and_, [F.col(f).eqNullSafe(F.col(f"_cell_{f}")) for f in features])
    return rows.join(F.broadcast(cells), same, "left").drop(*[f"_cell_{f}" for f in features])


def cached_model(
    spark: SparkSession, rows: DataFrame, label: str, params: BoostingParams, store: str | None
) -> GBTRegressionModel:
    """Fit, or load the model an earlier run saved under ``store``."""
    if store is None:
        return fit_expected_runs(rows, label, params)
    path = f"{store.rstrip('/')}/{label}-{params.tag()}"
    if session.path_exists(spark, f"{path}/metadata"):
        return GBTRegressionModel.load(path)
    model = fit_expected_runs(rows, label, params)
    try:
        model.save(path)
    except Exception:
        # Another run saved the same model first; both fits are identical.
        return GBTRegressionModel.load(path)
    return model


def expected_runs_model(
    train: DataFrame,
    test: DataFrame,
    label: str = "runs_total",
    params: BoostingParams = BoostingParams(),
    model: GBTRegressionModel | None = None,
) -> DataFrame:
    """Fit on ``train`` (unless a fitted ``model`` is given) and predict ``test``."""
    model = model or fit_expected_runs(train, label, params)
    return predict_cells({"prediction": model}, test).select(*KEY, label, "prediction")


# --- evaluation -----------------------------------------------------------------------


def evaluate_models(train: DataFrame, model_prediction: DataFrame, label: str = "runs_total") -> DataFrame:
    """Test RMSE of the constant, over-mean and boosted-tree predictions, and R²
    (against the test mean) for the last two; both to 4 places, with the split sizes.

    ``model_prediction`` has the test rows with their ``innings``, ``ov``, label
    and prediction. The training rows are read once, for their sums by over; the
    sums of the test rows hold all that the three errors need.
    """
    by_over = train.groupBy("innings", "ov").agg(
        F.sum(label).cast("double").alias("runs"), F.count(F.lit(1)).alias("balls")
    )
    overall = by_over.agg(
        (F.sum("runs") / F.sum("balls")).alias("constant"), F.coalesce(F.sum("balls"), F.lit(0)).alias("train_rows")
    )
    means = by_over.select("innings", "ov", (F.col("runs") / F.col("balls")).alias("over_mean"))
    rows = model_prediction.join(means, ["innings", "ov"], "left").crossJoin(F.broadcast(overall))
    y = F.col(label).cast("double")
    guesses = {"constant": F.col("constant"), "over_mean": F.coalesce("over_mean", "constant"), "model": F.col("prediction")}
    sums = rows.groupBy().agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.var_pop(y).alias("variance"),
        *[F.avg((y - guess) * (y - guess)).alias(f"mse_{name}") for name, guess in guesses.items()],
    )
    r2 = {name: F.lit(1.0) - F.col(f"mse_{name}") / F.col("variance") for name in guesses}
    r2["constant"] = F.lit(None).cast("double")
    scores = [
        F.struct(
            F.lit(name).alias("model"),
            F.round(F.sqrt(f"mse_{name}"), 4).alias("rmse"),
            F.round(F.when(F.col("variance") != 0, r2[name]), 4).alias("r2"),
        )
        for name in guesses
    ]
    sizes = overall.select("train_rows")
    return sums.crossJoin(F.broadcast(sizes)).select(F.inline(F.array(*scores)), "train_rows", "test_rows").select(
        "model", "rmse", "r2", F.col("train_rows").cast("long"), F.col("test_rows").cast("long")
    )


# --- in-sample scoring and rankings ---------------------------------------------------


def fit_pair(first, second):
    """Run two independent fits at once.

    A fit on the cell table runs one small task per step, so two fits submitted
    from two driver threads share the cluster instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        a, b = pool.submit(first), pool.submit(second)
        return a.result(), b.result()


def score_expected_runs(
    state: DataFrame,
    params: BoostingParams = BoostingParams(),
    total_model: GBTRegressionModel | None = None,
    bat_model: GBTRegressionModel | None = None,
) -> DataFrame:
    """Attach in-sample expectations to every legal ball: ``exp_total`` from a model
    of runs_total and ``exp_bat`` from a model of runs_batter, both fitted on all
    seasons (descriptive, not predictive)."""
    if total_model is None or bat_model is None:
        total_model, bat_model = fit_pair(
            lambda: total_model or fit_expected_runs(state, "runs_total", params),
            lambda: bat_model or fit_expected_runs(state, "runs_batter", params),
        )
    scored = predict_cells({"exp_total": total_model, "exp_bat": bat_model}, state)
    return scored.select(
        *KEY, "batter_id", "bowler_id", "runs_total", "runs_batter", "exp_total", "exp_bat"
    )


def _names(state: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The least name of every id.

    Spark sorts its input for the least text, so the balls are first merged by name. Their
    number has to be used, or else the optimizer takes that step out again.
    """
    spellings = state.groupBy(id_col, name_col).agg(F.count(F.lit(1)).alias("_balls"))
    return spellings.groupBy(id_col).agg(F.min(F.when(F.col("_balls") > 0, F.col(name_col))).alias(name_col))


def batter_runs_above_expected(scored: DataFrame, state: DataFrame, min_balls: int = 200) -> DataFrame:
    """Batters by runs above the model's expectation per 100 legal balls faced.

    Differences are rounded half to even to 1 place, and the rate uses the rounded
    difference. Legal balls only, so runs off no-balls are not in ``runs``.
    """
    per = scored.groupBy("batter_id").agg(
        F.count(F.lit(1)).cast("long").alias("balls"),
        F.sum("runs_batter").cast("long").alias("runs"),
        F.sum("exp_bat").alias("expected"),
    ).where(F.col("balls") >= min_balls)
    per = per.join(_names(state, "batter_id", "batter"), "batter_id", "left")
    diff = round_half_even(F.col("runs") - F.col("expected"), 1)
    out = per.select("batter_id", "batter", "balls", "runs", "expected", diff.alias("runs_above_exp"))
    out = out.withColumn("per_100_balls", round_half_even(F.col("runs_above_exp") * 100 / F.col("balls"), 1))
    return out.orderBy(F.col("per_100_balls").desc(), "batter_id")


def bowler_runs_saved(scored: DataFrame, state: DataFrame, min_balls: int = 200) -> DataFrame:
    """Bowlers by runs saved against the model's expected total runs per 100 legal
    balls (runs off wides and no-balls are not charged here)."""
    per = scored.groupBy("bowler_id").agg(
        F.count(F.lit(1)).cast("long").alias("balls"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.sum("exp_total").alias("expected"),
    ).where(F.col("balls") >= min_balls)
    per = per.join(_names(state, "bowler_id", "bowler"), "bowler_id", "left")
    diff = round_half_even(F.col("expected") - F.col("runs"), 1)
    out = per.select("bowler_id", "bowler", "balls", "runs", "expected", diff.alias("runs_saved"))
    out = out.withColumn("per_100_balls", round_half_even(F.col("runs_saved") * 100 / F.col("balls"), 1))
    return out.orderBy(F.col("per_100_balls").desc(), "bowler_id")


def top_vs_expected(batters: DataFrame, bowlers: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` of each ranking with their 1-based position."""

    def head(ranking: DataFrame, name: str, diff: str, id_col: str, label: str) -> DataFrame:
        top = ranking.orderBy(F.col("per_100_balls").desc(), id_col).limit(k)
        # ``top`` has at most k rows, so this unpartitioned window is bounded.
        w = Window.orderBy(F.col("per_100_balls").desc(), id_col)
        return top.select(
            F.lit(label).alias("list"),
            F.row_number().over(w).cast("int").alias("position"),
            F.col(name).alias("name"),
            "balls",
            F.col(diff).alias("difference"),
            "per_100_balls",
        )

    return head(batters, "batter", "runs_above_exp", "batter_id", "batters").unionByName(
        head(bowlers, "bowler", "runs_saved", "bowler_id", "bowlers")
    )


def export_rankings(spark: SparkSession, batters: DataFrame, bowlers: DataFrame, folder: str) -> DataFrame:
    """Write both full rankings as CSV (header, id column first, ranking order) under
    ``folder`` and report the data lines written per file."""
    out = []
    for name, ranking, key in (
        ("batter_runs_above_expected.csv", batters, "batter_id"),
        ("bowler_runs_saved.csv", bowlers, "bowler_id"),
    ):
        path = f"{folder.rstrip('/')}/{name}"
        cols = [key] + [c for c in ranking.columns if c != key]
        ranking.select(*cols).orderBy(F.col("per_100_balls").desc(), key).write.csv(path, header=True)
        written = spark.read.option("header", True).csv(path).count()
        out.append((name, written))
    return spark.createDataFrame(out, "file string, rows bigint")
