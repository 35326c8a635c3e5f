from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from crease.llm.exact_dedup import DigestIndex, drop_exact_copies
from crease.session import new_run_dir

from .rows import documents


def test_largest_id_of_equal_texts_stays(spark):
    texts = [(1, "a"), (7, "a"), (3, "a"), (4, "A"), (5, None), (6, ""), (8, "a "), (9, "z" * 200_000)]
    rows = DigestIndex(spark, new_run_dir(spark, "test")).add(documents(spark, texts), "one").collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert found == {
        1: (7, 3, False), 3: (7, 3, False), 7: (7, 3, True), 4: (4, 1, True),
        5: (6, 2, False), 6: (6, 2, True), 8: (8, 1, True), 9: (9, 1, True),
    }
    assert {r.text_sha256 for r in rows if r.doc_id == 5} == {hashlib.sha256(b"").hexdigest()}


def test_later_batches_are_held_against_the_index(spark):
    path = new_run_dir(spark, "test")
    DigestIndex(spark, path, buckets=4).add(documents(spark, [(1, "a"), (2, "b")]), "first")
    second = documents(spark, [(3, "a"), (4, "c")])
    for _ in range(2):  # a batch that is added again gives the same answer
        rows = DigestIndex(spark, path, buckets=4).add(second, "second").collect()
        assert {r.doc_id: (r.keep_id, r.kept) for r in rows} == {3: (1, False), 4: (4, True)}
    assert spark.table(DigestIndex(spark, path, buckets=4).table).count() == 3


def test_a_load_can_be_added_again_after_a_failure(spark):
    docs = documents(spark, [(i % 900, f"text {i % 500}") for i in range(1000)])
    path = new_run_dir(spark, "test")
    DigestIndex(spark, path, buckets=4).add(docs, "load")  # the answer is lost
    again = DigestIndex(spark, path, buckets=4).add(docs.repartition(7, F.rand(1)), "load").collect()
    new = DigestIndex(spark, new_run_dir(spark, "test"), buckets=4).add(docs, "load").collect()
    assert sum(r.kept for r in again) == 500
    assert sorted((r.doc_id, r.text_sha256, r.keep_id, r.kept) for r in again) == sorted((r.doc_id, r.text_sha256, r.keep_id, r.kept) for r in new)


def test_repeated_rows_and_hot_texts_keep_one_row(spark):
    texts = [(5, "same")] * 3 + [(None, "same")] * 2 + [(i, "hot") for i in range(10, 2000)]
    docs = documents(spark, texts).withColumn("kept", F.lit("mine"))
    rows = DigestIndex(spark, new_run_dir(spark, "test")).add(docs.drop("kept"), "one").collect()
    assert len(rows) == len(texts)
    assert sorted((r.doc_id, r.group_size) for r in rows if r.kept) == [(5, 5), (1999, 1990)]
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.kept) for r in left.collect()) == [(5, "same", "mine"), (1999, "hot", "mine")]


def test_no_documents_give_no_rows(spark):
    assert DigestIndex(spark, new_run_dir(spark, "test")).add(documents(spark, []), "one").count() == 0
