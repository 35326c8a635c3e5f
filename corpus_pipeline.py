"""The training corpus: documents that are good, usual, distinct and packed into sequences.

``run(spark, folder)`` applies the ``STAGES`` to the ``documents`` table of a
folder. Each stage takes the rows that the one before it kept, and writes its own
as Parquet in the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm.byte_bpe import vocabulary_path
from crease.llm.exact_dedup import drop_exact_copies
from crease.llm.jaccard_join import drop_near_duplicates
from crease.llm.packing import pack_documents
from crease.llm.quality_classifier import fit_documents, keep_good
from crease.llm.quality_rules import drop_outliers
from crease.llm.tables import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the classifier, fitted to the ``labels`` table, scores as bad."""
    return keep_good(docs, fit_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def usual_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the limits or are outliers of their language and source."""
    return drop_outliers(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def distinct_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality_classifier", good_documents),
    ("quality_rules", usual_documents),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_groups),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus/{name}")
    return docs
