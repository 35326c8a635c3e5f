from __future__ import annotations

import random
from pathlib import Path

import pytest

from crease.llm.exact_dedup import drop_exact_copies
from crease.llm.jaccard_join import drop_near_duplicates
from crease.llm.quality_rules import drop_outliers
from crease.session import work_root

from .rows import documents
from .test_quality import prose


def written(spark) -> int:
    return sum(p.stat().st_size for p in Path(work_root(spark)).rglob("*") if p.is_file())


@pytest.mark.parametrize("stage", [drop_outliers, drop_exact_copies, drop_near_duplicates])
def test_stages_write_no_copy_of_the_texts(spark, tmp_path, stage):
    rng = random.Random(3)
    documents(spark, [(i, prose(rng, 5000)) for i in range(200)]).write.parquet(f"{tmp_path}/documents")
    size = sum(p.stat().st_size for p in (tmp_path / "documents").iterdir())
    before = written(spark)
    assert stage(spark.read.parquet(f"{tmp_path}/documents")).count() == 200
    assert written(spark) - before < size / 4
