"""Quality rules: fixed limits on a text, then robust outliers among its peers.

Documents of one language and source are peers. Of every group the centre and
covariance of the statistics are estimated from the three quarters of its rows
that lie closest together (minimum covariance determinant), so junk does not
widen the estimate that has to expose it. The fewer rows a group has, the more its
estimate leans on that of its language, and this in turn on that of all documents.
Everything is DataFrame work: sums, quantiles and a Cholesky factor written as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SMALL_ROWS, broadcast_if_small, join_facts, materialize
from .text_stats import text_counts

#: Texts with fewer words fail.
LEAST_WORDS = 50
#: Texts of which more than this percentage of words are in repeated windows fail.
MOST_REPEATED = 50
#: Rows that the estimate of the language counts for beside those of a group.
LEANING = 100
#: Share of a group's rows from which it is estimated.
CORE = 0.75
#: The core is chosen anew until no group's log determinant changes by more than this, or for so many steps.
SETTLED = 0.01
STEPS = 20
#: Where a group's search for its core starts: at its own medians, and at those of its language.
STARTS = ("own", "language")
#: Farthest scaled distance from the centre, squared, of a document that stays: one in a
#: million of five independent normal statistics lies farther.
LIMIT = 35.9
#: Quantile CORE of a squared distance over five independent normal statistics.
CORE_DISTANCE = 6.63
#: Standard deviation that every statistic has at least, as texts vary that much by chance.
FLOOR = 0.04
#: The same for repeated words. Most texts have none and one passage makes many at once, so the
#: core doesn't show their spread; this is that of values spread evenly up to the fixed limit.
REPEATS_FLOOR = (MOST_REPEATED / 100 / 12) ** 0.5

#: Transformed so that usual texts spread evenly; shares by their square root.
VECTOR = {
    "x0": lambda: F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
    "x1": lambda: F.sqrt(F.col("n_symbols") / F.greatest(F.col("n_words"), F.lit(1))),
    "x2": lambda: F.sqrt(F.col("n_upper") / F.greatest(F.col("n_words"), F.lit(1))),
    "x3": lambda: F.sqrt(F.col("n_marks") / F.greatest(F.col("n_words"), F.lit(1))),
    "x4": lambda: F.sqrt(F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1))),
}
SIZE = len(VECTOR)
FLOORS = [REPEATS_FLOOR if x == "x4" else FLOOR for x in VECTOR]


def base_failed() -> Column:
    """Whether a text has too few words or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


KEY = ["start", "peers"]
MEANS = [f"m{j}" for j in range(SIZE)]
SPREADS = {(j, k): f"c{j}{k}" for j in range(SIZE) for k in range(j + 1)}


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int | None) -> DataFrame:
    """Join ``rows`` with the written table ``groups``, which has a row for each value of ``keys``.

    ``total`` is None if there are few groups, which are then broadcast. Otherwise it is the
    number of rows; groups that hold many of them are broadcast, and the rest is shuffled.
    """
    facts = groups.drop("language")
    if total is None:
        return rows.join(F.broadcast(facts), keys)
    key = F.to_json(F.struct(*keys)).alias("__key")
    keyed = facts.select(key, *[c for c in facts.columns if c not in keys])
    return join_facts(rows.select("*", key), keyed, "__key", "rows", total).drop("__key")


def _lean(groups: DataFrame, own: Column | float = 1.0) -> DataFrame:
    """Let every group's values lean on those of its language, and the language's on those of all groups.

    ``own`` scales what a group itself counts for. Spreads are those within groups, so
    sources that differ don't widen each other's. ``groups`` are read three times: pass a
    written table, as the driver plans all that lies before them as often.
    """
    values = [*MEANS, *SPREADS.values(), "edge"]

    def mean(table: DataFrame, *keys: str) -> DataFrame:
        weighted = [(F.sum(F.col("rows") * F.col(v)) / F.sum("rows")).alias(f"{v}_up") for v in values]
        return table.groupBy(*keys).agg(F.sum("rows").alias("rows_up"), *weighted)

    def towards(table: DataFrame, wider: DataFrame, keys: list[str], own: Column | float) -> DataFrame:
        share = own * F.col("rows") / (F.col("rows") + LEANING)
        leant = [(share * F.col(v) + (1 - share) * F.col(f"{v}_up")).alias(v) for v in values]
        return table.join(wider, keys).select(*[c for c in table.columns if c not in values], *leant)

    languages = mean(groups, "start", "language").withColumnsRenamed({f"{v}_up": v for v in [*values, "rows"]})
    languages = towards(languages, mean(languages, "start"), ["start"], 1.0).drop("rows")
    return towards(groups, languages.withColumnsRenamed({v: f"{v}_up" for v in values}), ["start", "language"], own)


def _factored(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l`` of every group's spreads, and the log of their determinant.

    Each column is made from those before it in the same select, which is planned once.
    """
    factor = []
    for (j, k), c in SPREADS.items():
        rest = F.col(c)
        for i in range(k):
            rest = rest - F.col(f"l{j}{i}") * F.col(f"l{k}{i}")
        made = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[j] ** 2) if j == k else rest / F.col(f"l{k}{k}")
        factor.append(made.alias(f"l{j}{k}"))
    logs = [2 * F.log(f"l{j}{j}") for j in range(SIZE)]
    rest = [c for c in groups.columns if c not in SPREADS.values()]
    return groups.select(*rest, *factor, sum(logs[1:], logs[0]).alias("size"))


def _distances(rows: DataFrame, groups: DataFrame, total: int | None) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre, and the group's ``edge``."""
    joined = _join_groups(rows, groups, [k for k in KEY if k in rows.columns], total)
    scaled = []
    for j, x in enumerate(VECTOR):
        rest = F.col(x) - F.col(f"m{j}")
        for k in range(j):
            rest = rest - F.col(f"l{j}{k}") * F.col(f"z{k}")
        scaled.append((rest / F.col(f"l{j}{j}")).alias(f"z{j}"))
    squares = [F.col(f"z{j}") * F.col(f"z{j}") for j in range(SIZE)]
    found = joined.select(*rows.columns, "edge", *scaled, sum(squares[1:], squares[0]).alias("distance"))
    return found.select(*rows.columns, "edge", "distance")


def _with_edges(rows: DataFrame, groups: DataFrame, total: int | None) -> DataFrame:
    """``groups`` with the distance within which the core of each now lies."""
    edges = _distances(rows, groups, total).groupBy(*KEY).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
    return materialize(groups.drop("edge").join(edges, KEY), "edges")


def estimate_groups(rows: DataFrame) -> DataFrame:
    """The centre, the factored covariance and the edge of the core of every group of ``rows``.

    ``rows`` is a written table with ``VECTOR``, ``language`` and ``peers``. Each search
    starts from medians and interquartile ranges, which outliers hardly move, and in
    turn measures all rows and estimates the group from the nearest. Of the searches
    of a group, the one with the smallest determinant counts.
    """
    starts = rows.select("*", F.explode(F.array(*map(F.lit, STARTS))).alias("start"))
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(x) for x in VECTOR]
    medians = [F.col(x)[1].alias(m) for x, m in zip(VECTOR, MEANS)]
    x = list(VECTOR)
    ranges = [
        (F.pow((F.col(x[j])[2] - F.col(x[j])[0]) / 1.349, F.lit(2.0)) if j == k else F.lit(0.0)).alias(c) for (j, k), c in SPREADS.items()
    ]
    found = starts.groupBy(*KEY, "language").agg(F.count("*").alias("rows"), *quartiles)
    found = materialize(found.select(*KEY, "language", "rows", *medians, *ranges, F.lit(0.0).alias("edge")), "medians")
    groups = materialize(_factored(_lean(found, (F.col("start") == "own").cast("double"))), "estimate")
    total = None if groups.count() <= SMALL_ROWS else starts.count()
    for _ in range(STEPS):
        groups = _with_edges(starts, groups, total)
        core = _distances(starts, groups, total).where(F.col("distance") <= F.col("edge"))
        means = [F.avg(x).alias(m) for x, m in zip(VECTOR, MEANS)]
        products = [F.avg(F.col(x[j]) * F.col(x[k])).alias(c) for (j, k), c in SPREADS.items()]
        spreads = [(F.col(c) - F.col(MEANS[j]) * F.col(MEANS[k])).alias(c) for (j, k), c in SPREADS.items()]
        made = core.groupBy(*KEY).agg(*means, *products).select(*KEY, *MEANS, *spreads)
        known = groups.select(*KEY, "language", "rows", "edge", F.col("size").alias("before"))
        groups = materialize(_factored(_lean(materialize(known.join(made, KEY), "core"))), "estimate")
        if (groups.agg(F.max(F.abs(F.col("size") - F.col("before")))).first()[0] or 0.0) <= SETTLED:
            break
    best = groups.groupBy("peers").agg(F.min_by(F.struct(*groups.columns), F.struct("size", "start")).alias("best"))
    return materialize(best.select("best.*").drop("start", "before", "size"), "estimate")


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` to rows with ``VECTOR``, ``language`` and ``peers``, scaled by their core.

    The core's farthest row is as far as that of independent normal statistics,
    so one limit suits all groups. ``rows`` must be a materialised table.
    """
    groups = estimate_groups(rows)
    found = _distances(rows, groups, None if groups.count() <= SMALL_ROWS else rows.count())
    scale = F.greatest(F.col("edge") / CORE_DISTANCE, F.lit(1.0))
    return found.select(*rows.columns, (F.col("distance") / scale).alias("distance"))


def _chance() -> Column:
    """How much more a text's statistics vary by chance than ``FLOOR`` allows, squared; 1 for long texts.

    The square root of a share of n words has a variance of about 1 / 4n.
    """
    return F.greatest(1 / (4 * FLOOR**2 * F.greatest(F.col("n_words"), F.lit(1))), F.lit(1.0))


def judge_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Judge every whole text by the fixed limits and among its peers.

    Returns the columns ``keep``, the counts, ``base_failed``, ``distance``
    (null where the limits already fail a text) and ``kept``. Null texts count
    as empty and fail; null languages and sources are groups of their own. Equal
    rows are judged alike.
    """
    counts = text_counts(docs, "text", [*keep, *[c for c in ("lang", "source") if c not in keep]])
    table = counts.withColumn("base_failed", base_failed()).select("*", *[v().alias(x) for x, v in VECTOR.items()])
    groups = [F.to_json(F.struct("lang")).alias("language"), F.to_json(F.struct("lang", "source")).alias("peers")]
    written = materialize(table.select("*", *groups), "statistics")
    rows = written.drop("language", "peers")
    found = outlier_distances(written.where(~F.col("base_failed"))).drop("language", "peers")
    found = found.withColumn("distance", F.col("distance") / _chance())
    failed = rows.where(F.col("base_failed")).withColumn("distance", F.lit(None).cast("double"))
    return failed.unionByName(found).withColumn("kept", F.coalesce(F.col("distance") <= LIMIT, F.lit(False))).drop(*VECTOR)


def drop_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass the limits and are like their peers, columns unchanged.

    ``docs`` are read twice: pass a stored table.
    """
    rows = docs.withColumn("__from", F.xxhash64("text", F.to_json(F.struct("lang", "source"))))
    bad = judge_documents(rows, ["__from"]).where(~F.col("kept")).select("__from").distinct()
    return rows.join(broadcast_if_small(materialize(bad, "outliers")), "__from", "left_anti").drop("__from")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of the ``documents`` table, with its counts."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judged.select("doc_id", *columns)
