from __future__ import annotations

from pyspark.sql import functions as F

from crease.schemas import FEED
from crease.streaming.feed import best_per_delivery


def test_messages_of_an_innings_stay_together(spark):
    keys = {"match_id": F.expr("string(id % 5)"), "innings": F.expr("id div 5 % 2"), "over": F.expr("id div 10 % 20"), "ball": F.expr("id div 200")}
    feed = spark.range(1200).select(*[keys.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = best_per_delivery(feed).select("match_id", "innings", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 1200 and len(set(rows)) == 10
