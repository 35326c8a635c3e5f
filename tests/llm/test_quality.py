from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crease.llm import quality_rules
from crease.llm.quality_classifier import RuleEnsemble, fit_documents, held_out, keep_good, score_documents
from crease.llm.quality_rules import CORE, CORE_DISTANCE, FLOORS, drop_outliers, judge_documents, outlier_distances
from crease.llm.tables import materialize
from crease.llm.text_stats import text_counts

from .rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int = 120) -> str:
    """Sentences of made-up words."""
    text = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if i % 12 == 11 else w for i, w in enumerate(text))


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "l #1\nl #1\n\n \nl #1 ", " a\x85b\x0bc"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(60)]
    docs = documents(spark, list(enumerate(texts))).withColumn("n_words", F.lit("mine"))
    for r in text_counts(docs, "text", ["doc_id"]).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text


def test_classifier_tells_junk_it_has_not_seen(spark):
    rng = random.Random(5)
    texts = [(i, prose(rng) if i % 3 else " ".join(w + "###" for w in prose(rng).split())) for i in range(400)]
    docs = documents(spark, [*texts, (400, None), (401, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    ensemble = fit_documents(docs, labels)
    assert 0 < len(ensemble.rules) < 60
    rows = score_documents(docs, ensemble).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(unseen) > 50 and all(r.predicted == int(r.doc_id % 3 > 0) for r in unseen)
    clashing = docs.withColumn("symbols", F.lit("mine"))
    kept = keep_good(clashing.where("doc_id < 400"), ensemble)
    assert kept.columns == clashing.columns
    assert kept.where("symbols = 'mine'").count() == sum(r.predicted for r in rows if r.doc_id < 400)


def test_labels_of_one_kind_or_none_give_a_constant(spark):
    docs = documents(spark, [(i, "t") for i in range(9)])
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert fit_documents(docs, labels) == RuleEnsemble([], [], 10.0)
    assert fit_documents(docs, labels.limit(0)) == RuleEnsemble([], [], 0.0)
    assert docs.where(held_out()).count() < 9


def test_distances_expose_outliers_that_hide_each_other(spark):
    rng = np.random.default_rng(1)
    inner = rng.normal(size=(1500, 5)) @ np.diag([1, 0.5, 2, 1, 1]) + 3
    outer = rng.normal(size=(300, 5)) * 0.2 + np.array([3, 12, 3, 3, 3])
    rows = [(i, "l", "g", *map(float, x)) for i, x in enumerate(np.concatenate([inner, outer]))]
    table = materialize(spark.createDataFrame(rows, "id long, language string, peers string, x0 double, x1 double, x2 double, x3 double, x4 double"), "test")
    found = {r.id: r.distance for r in outlier_distances(table).collect()}
    far, near = min(found[i] for i in range(1500, 1800)), np.quantile([found[i] for i in range(1500)], 0.99)
    assert far > 5 * near
    exact = ((inner - inner.mean(0)) @ np.linalg.inv(np.cov(inner.T)) * (inner - inner.mean(0))).sum(1)
    assert np.corrcoef(exact, [found[i] for i in range(1500)])[0, 1] > 0.98
    plain = plain_distances(np.concatenate([inner, outer]))
    assert np.allclose([found[i] for i in range(1800)], plain, rtol=0.05)


def test_no_step_of_the_search_plans_the_rows_twice(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(f"l{i % 2}", f"g{i % 6}", *map(float, x)) for i, x in enumerate(rng.normal(size=(120, 5)))]
    table = materialize(spark.createDataFrame(rows, "language string, peers string, x0 double, x1 double, x2 double, x3 double, x4 double"), "test")
    scans = []

    def counted(df, kind):
        plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        scans.append(sum("Relation" in line and "x0#" in line for line in plan))
        return materialize(df, kind)

    monkeypatch.setattr(quality_rules, "materialize", counted)
    assert outlier_distances(table).count() == 120
    assert max(scans) == 1


def plain_distances(x: np.ndarray) -> np.ndarray:
    """Minimum covariance determinant of one group, from its medians until its core stays the same."""
    low, centre, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    spread, core = np.diag(((high - low) / 1.349) ** 2), None
    while True:
        away = x - centre
        distance = (away @ np.linalg.inv(spread + np.diag(np.square(FLOORS))) * away).sum(1)
        edge = np.sort(distance)[int(len(x) * CORE) - 1]
        if core is not None and (core == (distance <= edge)).all():
            return distance / max(edge / CORE_DISTANCE, 1)
        core = distance <= edge
        centre, spread = x[core].mean(0), np.cov(x[core].T, bias=True)


def test_verdicts_do_not_turn_with_the_size_of_a_source(spark):
    rng = random.Random(13)
    texts = [(i, prose(rng, 60)) for i in range(600)]
    marked = [(1000 + i, " ".join(w + "#" * (k % 4 == 0) for k, w in enumerate(prose(rng, 60).split()))) for i in range(210)]
    usual = documents(spark, texts).withColumn("source", (F.col("doc_id") % 4).cast("string"))
    kept = {}
    for n in (5, 150, 210):
        rows = judge_documents(usual.unionByName(documents(spark, marked[:n])), ["doc_id"]).collect()
        assert all(r.kept for r in rows if r.doc_id < 1000)
        kept[n] = {r.kept for r in rows if r.doc_id >= 1000}
    assert kept[5] == {False} and kept[150] == kept[210] and len(kept[150]) == 1


def test_usual_documents_stay_and_junk_goes(spark):
    rng = random.Random(7)
    texts = [(i, prose(rng)) for i in range(300)] + [(i, " ".join(w + "$$$" for w in prose(rng).split())) for i in range(300, 330)]
    texts += [(330, None), (331, "too short"), (332, "again and again " * 40), (5, texts[5][1]), (None, prose(rng))]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.col("source"))).withColumn("kept", F.lit("mine"))
    rows = judge_documents(docs, ["doc_id"]).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id for r in rows if not r.kept} == set(range(300, 333))
    assert {r.doc_id for r in rows if r.base_failed} == {330, 331, 332}
    left = drop_outliers(docs)
    assert left.columns == docs.columns and left.where("kept = 'mine'").count() == 302
    assert judge_documents(docs.limit(0), ["doc_id"]).count() == 0


def test_short_texts_with_a_repeated_passage_stay(spark):
    rng = random.Random(11)
    texts = [(i, prose(rng, rng.randint(60, 400))) for i in range(300)]
    for i in range(300, 320):
        passage = prose(rng, 13)
        texts.append((i, f"{passage} {prose(rng, 30 + i % 5)} {passage}"))
    texts += [(i, " ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(prose(rng, 55).split()))) for i in range(320, 330)]
    rows = judge_documents(documents(spark, texts), ["doc_id"]).collect()
    assert all(r.n_repeat_words >= 26 and not r.base_failed for r in rows if 300 <= r.doc_id < 320)
    assert {r.doc_id for r in rows if not r.kept} == set(range(320, 330))
