"""Small tables that the tests of the training-data operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], **more: str) -> DataFrame:
    """A documents table of (doc_id, text) rows, all of one language and source."""
    lang, source = more.get("lang", "en"), more.get("source", "src0")
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in texts], DOCUMENT)
