"""Document quality by a sparse ensemble of rules.

Shallow trees over text statistics are cut into their paths; each path is a
rule, a conjunction of thresholds. A logistic model with an L1 penalty keeps the
few rules that matter, and these become one column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import materialize
from .text_stats import text_counts

#: Most labelled rows that a fit reads; more are sampled down by a hash of their id.
SAMPLE_ROWS = 20_000
#: Documents with at least this score count as good.
THRESHOLD = 0.3


def _per(count: str, base: str) -> Column:
    return F.col(count) / F.greatest(F.col(base), F.lit(1))


#: Statistics of a text that do not depend on its language or length.
STATISTICS = {
    "word_length": lambda: _per("word_chars", "n_words"),
    "symbols": lambda: _per("n_symbols", "n_words"),
    "capitals": lambda: _per("n_upper", "n_words"),
    "marks": lambda: _per("n_marks", "n_words"),
    "repeated": lambda: _per("n_repeat_words", "n_words"),
    "repeated_lines": lambda: _per("n_dup_lines", "n_lines"),
    "distinct": lambda: _per("n_distinct_words", "n_words"),
}

#: A threshold of a path: statistic, whether values above it pass, threshold.
Condition = tuple[str, bool, float]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``STATISTICS`` of every whole text."""
    return text_counts(docs, "text", keep).select(*keep, *[make().alias(name) for name, make in STATISTICS.items()])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over ``STATISTICS``; a text's score is the logistic of their sum."""

    rules: list[frozenset[Condition]]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability from 0 to 1 that a document is good, from its statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset[Condition]) -> Column:
    """Whether a row's statistics meet every condition of a rule."""
    passed = F.lit(True)
    for name, above, threshold in sorted(rule):
        passed = passed & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
    return passed


def tree_rules(tree, names: list[str]) -> set[frozenset[Condition]]:
    """The paths from the root of a fitted tree to each of its other nodes."""
    found: set[frozenset[Condition]] = set()

    def walk(node, path: dict[tuple[str, bool], float]) -> None:
        if path:
            found.add(frozenset((name, above, at) for (name, above), at in path.items()))
        if node.getClass().getSimpleName() != "InternalNode":
            return
        name, at = names[node.split().featureIndex()], node.split().threshold()
        lower, upper = path.get((name, False), at), path.get((name, True), at)
        walk(node.leftChild(), path | {(name, False): min(lower, at)})
        walk(node.rightChild(), path | {(name, True): max(upper, at)})

    walk(tree._call_java("rootNode"), {})
    return found


def fit_rules(labelled: DataFrame, trees: int = 30, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit an ensemble to rows of ``STATISTICS`` and ``label`` (1: good, 0: bad).

    With labels of one kind only, or none, the ensemble has no rules and gives
    every text their mean, or 0.5.
    """
    names = list(STATISTICS)
    n, good = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < n:
        return RuleEnsemble([], [], 0.0 if not n else (10.0 if good else -10.0))
    rows = labelled.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, subsamplingRate=0.7, featureSubsetStrategy="3", seed=7
    ).fit(rows)
    rules = sorted(set().union(*[tree_rules(t, names) for t in forest.trees]), key=sorted)
    marks = F.array(*[holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(labelled.select("label", array_to_vector(marks).alias("features")))
    kept = [(r, float(w)) for r, w in zip(rules, model.coefficients) if w]
    return RuleEnsemble([r for r, _ in kept], [w for _, w in kept], float(model.intercept))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all ids that no fit sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit an ensemble to the labelled documents that are not held out.

    Reads at most ``sample_rows`` labels, in the order of a hash of their id, so
    the fit costs the same for any number of documents. Rows without an id or a
    quality are left out.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rules(materialize(with_statistics(texts, ["label"]), "labelled"))


def score_documents(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Score every whole text; null and empty texts are scored as texts without words.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``THRESHOLD`` on) of every row, repeated ids included.
    """
    scored = with_statistics(docs, ["doc_id"]).withColumn("score", ensemble.score())
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """The documents that score ``THRESHOLD`` or more, their columns unchanged."""
    rows = docs.select(F.struct("*").alias("__row"), "text")
    scored = with_statistics(rows, ["__row"]).withColumn("__score", ensemble.score())
    # A filter would be pushed below the statistics, which every rule then computes anew.
    return scored.select(F.inline(F.when(F.col("__score") >= THRESHOLD, F.array("__row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table by an ensemble fitted to its ``labels``."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs, fit_documents(docs, labels))
