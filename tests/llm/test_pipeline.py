from __future__ import annotations

import os
import random
import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

from .rows import documents
from .test_quality import prose


def test_only_good_distinct_documents_are_packed(spark, tmp_path):
    rng = random.Random(11)
    texts = [(i, prose(rng)) for i in range(260)]
    junk = [(i, " ".join(w + "###" for w in prose(rng).split())) for i in range(300, 360)]
    near = [(400, texts[0][1] + " end"), (401, texts[1][1]), (402, None), (None, None)]
    documents(spark, texts + junk + near).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(360).select(F.col("id").alias("doc_id"), (F.col("id") < 300).cast("int").alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert kept <= set(range(260)) | {400, 401}
    assert len(kept) == 260 and len(kept & {0, 400}) == 1 and len(kept & {1, 401}) == 1


def test_stages_over_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, os.fspath(tmp_path)).count() == 0
