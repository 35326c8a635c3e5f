"""Shards of stable keys by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import materialize, number_rows

#: Bytes that a stored record takes besides its text.
RECORD_BYTES = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, at which the record ``key`` stays.

    Every shard draws a number for every key; the shard with the best draw,
    scaled by its weight, keeps the record. A shard gets records in proportion
    to its weight. A shard appended to ``weights`` takes its records from all
    others and nothing else moves; a shard removed from the end gives its
    records to all others. Equal keys, null included, share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        draw = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(-shard).alias("shard")))
    return (-F.greatest(*draws)["shard"] if len(draws) > 1 else F.lit(0)).cast("int")


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Place every document in a shard by its ``doc_id`` and number it there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus
    ``RECORD_BYTES``), ``text_crc32``, ``law`` (``key``: the id and the shards
    alone decide), ``shard``, ``slot`` (its place in the shard, gapless from 0)
    and ``grown_shard`` (its shard once one more of mean weight is added).
    Rows with one id, null included, share a shard and keep a slot each. An
    empty table gives an empty result; other columns are not read.
    """
    grown = [*weights, sum(weights) / len(weights)]
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(data) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    numbered = number_rows(materialize(placed, "shards", "__row"), ["shard"], "__row", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table over 40 shards of equal weight."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), [1.0] * 40)
