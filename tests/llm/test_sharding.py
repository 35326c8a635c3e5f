from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crease.llm.sharding import rendezvous_shard, shard_documents

from .rows import documents


def test_one_more_shard_only_takes_rows_into_itself(spark):
    keys = spark.range(20_000)
    rows = keys.select(
        rendezvous_shard(F.col("id"), [1.0] * 10).alias("old"), rendezvous_shard(F.col("id"), [1.0] * 11).alias("new")
    ).collect()
    moved = [r for r in rows if r.old != r.new]
    assert {r.new for r in moved} == {10}
    assert abs(len(moved) - 20_000 / 11) < 250


def test_shards_fill_by_weight(spark):
    rows = spark.range(40_000).select(rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("shard")).collect()
    assert abs(Counter(r.shard for r in rows)[1] / 40_000 - 0.75) < 0.01


def test_odd_rows_get_a_size_a_digest_and_a_slot(spark):
    texts = [(1, "é"), (1, "é"), (2, None), (None, ""), (None, None), (3, "x" * 100_000)] + [(i, "t") for i in range(9, 99)]
    docs = documents(spark, texts).withColumn("shard", F.lit("clash")).repartition(5)
    rows = shard_documents(docs, [1.0] * 4).collect()
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[1].size, by_id[1].text_crc32) == (18, zlib.crc32("é".encode()))
    assert (by_id[2].size, by_id[2].text_crc32) == (16, 0)
    assert len({r.shard for r in rows if r.doc_id is None}) == 1


def test_no_documents_give_no_rows(spark):
    assert shard_documents(documents(spark, []), [1.0]).count() == 0
