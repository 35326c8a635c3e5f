"""Incremental ingest of match documents as files arrive.

Each micro-batch of newly listed files is classified; files that cannot be
loaded go to a quarantine table. Of the loadable ones, each match id keeps its
latest published version - greatest ``modified_at``, then greatest path - and
that version's match row and deliveries are written under the batch's id.

Which version wins does not depend on the order batches arrive in, so the
tables are merged on read: per match id, the winning version over all batches
(the earliest batch holding it, if a file was listed twice). A batch replayed
after a restart rewrites its own folders, and the checkpoint records which files
were taken, so nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import classify_documents, extract_matches, flatten_deliveries
from ..schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from ..sources.files import json_files

BATCH = "batch_id"
VERSION = ("modified_at", "path")


def _latest_per_match(valid: DataFrame) -> DataFrame:
    best = valid.groupBy("match_id").agg(F.max(F.struct(*VERSION)).alias("_v"))
    keys = best.select("match_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION])
    return valid.join(keys, ["match_id", *VERSION])


def classify_batch(batch: DataFrame, folder: str = "league_json") -> DataFrame:
    """Decode one batch of listed files, each once however often it is listed."""
    files = json_files(batch, folder).select("path", "modified_at", "body").dropDuplicates(["path", "modified_at"])
    return classify_documents(files)


def split_batch(classified: DataFrame, venue_aliases: DataFrame | None):
    """Split decoded files into (quarantine, matches, deliveries). They are read for each, so persist them."""
    quarantine = classified.where(F.col("reason").isNotNull()).select("path", "match_id", "reason", "modified_at")
    valid = classified.where(F.col("reason").isNull())
    winners = _latest_per_match(valid).dropDuplicates(["match_id"])
    tagged = winners.select("match_id", "doc", *VERSION)
    m = extract_matches(tagged.select("match_id", "doc"), venue_aliases).join(
        tagged.select("match_id", *VERSION), "match_id"
    )
    d = flatten_deliveries(tagged.select("match_id", "doc")).join(tagged.select("match_id", *VERSION), "match_id")
    return quarantine, m, d


def run_match_ingest(
    stream: DataFrame,
    venue_aliases: DataFrame | None,
    root: str,
    checkpoint: str,
    folder: str = "league_json",
    available_now: bool = True,
    timeout_seconds: float | None = None,
):
    """Keep ``<root>/matches``, ``<root>/deliveries`` and ``<root>/quarantine`` up to
    date from a stream of listed files (path, modified_at, size_bytes, body)."""
    root = root.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(batch, folder).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine, m, d = split_batch(classified, venue_aliases)
            for name, df in (("quarantine", quarantine), ("matches", m), ("deliveries", d)):
                df.write.mode("overwrite").parquet(f"{root}/{name}/{BATCH}={batch_id}")
        finally:
            classified.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query


def _winners(matches: DataFrame) -> DataFrame:
    # Greatest modified_at, then greatest path, then the earliest batch holding it.
    best = matches.groupBy("match_id").agg(
        F.max(F.struct("modified_at", "path", (-F.col(BATCH)).alias("_nb"))).alias("_v")
    )
    return best.select("match_id", (-F.col("_v._nb")).alias(BATCH))


def current_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per match id: the match row of its winning version."""
    matches = spark.read.parquet(f"{root.rstrip('/')}/matches")
    return matches.join(_winners(matches), ["match_id", BATCH]).select(*MATCH_COLUMNS)


def current_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries of every match's winning version."""
    matches = spark.read.parquet(f"{root.rstrip('/')}/matches")
    deliveries = spark.read.parquet(f"{root.rstrip('/')}/deliveries")
    return deliveries.join(_winners(matches), ["match_id", BATCH]).select(*DELIVERY_COLUMNS)


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    q = spark.read.parquet(f"{root.rstrip('/')}/quarantine")
    return q.drop(BATCH).dropDuplicates(["path", "modified_at"])
