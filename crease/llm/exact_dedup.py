"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tables import drop_rows, join_facts, materialize


class DigestIndex:
    """Digests of every text kept so far, bucketed and sorted by digest.

    The index is a folder of Parquet files with one row per distinct text:
    ``digest``, ``keep_id`` (the document that stays) and ``batch`` (the load that
    brought it). Because it is stored in buckets, only the new
    batch is shuffled when both are merged. ``buckets`` is fixed when the folder
    is first used; about 100 MB of digests in a bucket is a good size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.table = "digests_" + hashlib.sha1(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table}"
            " (digest BINARY, keep_id BIGINT, batch STRING) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add the documents of a load named ``batch`` and say which of them stay.

        A load that failed at any point can be added again under its name, in any
        partitions: what it brought the first time still counts as its own.

        Of equal texts in the batch, the row with the largest ``doc_id`` stays
        (one of them if rows repeat it; a null id comes last), unless an earlier
        batch has the text: then none does. A null text counts as empty. Returns
        a row per document: ``doc_id``, ``keep_id``, ``group_size`` (its copies
        in this batch), ``kept`` and ``text_sha256``, besides the columns of
        ``docs`` other than ``text`` and these.
        """
        made = {"keep_id", "group_size", "kept", "text_sha256", "text", "digest", "last_row", "batch", "__row"}
        rest = [c for c in docs.columns if c.lower() not in made]
        digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
        rows = materialize(docs.select(*rest, digest.alias("digest")), "digests", "__row")
        groups = rows.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "__row")).alias("last")
        )
        known = self.spark.table(self.table)
        fresh = groups.hint("merge").join(known, "digest", "left_anti")
        fresh.select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(batch)).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        known = self.spark.table(self.table)
        last = groups.select("digest", "group_size", F.col("last.__row").alias("last_row"))
        facts = materialize(last.hint("merge").join(known, "digest"), "digest-groups")
        own = (F.col("batch") == batch) & (F.col("__row") == F.col("last_row"))
        return join_facts(rows, facts, "digest", "group_size", rows.count()).select(
            *rest, "keep_id", "group_size", own.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
        )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the one row of each text that the index keeps, its columns unchanged.

    ``docs`` are read several times: pass a stored table.
    """
    rows = docs.withColumn("__from", F.xxhash64("doc_id", "text"))
    index = DigestIndex(docs.sparkSession, new_run_dir(docs.sparkSession, "llm/digest-index"))
    found = index.add(rows.select("doc_id", "text", "__from"), "documents")
    copied = found.where("group_size > 1").groupBy("__from").agg(F.bool_or("kept").alias("stays"), F.count("*").alias("n"))
    copied = materialize(copied.where("not stays or n > 1"), "copies")
    return drop_rows(rows, copied.where("not stays").select("__from"), copied.where("stays").select("__from"), "__from")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts in the ``documents`` table, through a new index."""
    index = DigestIndex(spark, new_run_dir(spark, "llm/digest-index"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return index.add(docs, "documents")
