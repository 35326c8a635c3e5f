"""Table helpers shared by the training-data operators.

Operators that need their input twice write the compact columns they work on to
the session's shared work folder and read them back. Such a table survives lost
executors, cuts the lineage and is read in the same partitions every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

#: Keys that may be broadcast as hot ones: each holds over 1/HOT_KEYS of all rows, so there are fewer than this.
HOT_KEYS = 1000


#: Most rows of a table of ids that is broadcast, some tens of megabytes.
SMALL_ROWS = 1_000_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Mark a materialised table of few, narrow columns for a broadcast if it has at most ``SMALL_ROWS`` rows.

    A longer one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids


def materialize(df: DataFrame, kind: str, row_id: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back.

    ``row_id`` names an extra column with a unique number for every row, whose
    high bits are the number of the partition that wrote it.
    """
    if row_id:
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    path = new_run_dir(df.sparkSession, f"llm/{kind}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_rows(rows: DataFrame, gone: DataFrame, repeated: DataFrame, row_id: str) -> DataFrame:
    """``rows`` without those whose ``row_id`` is in ``gone``, and with one row for each in ``repeated``.

    Both are materialised tables of different ids. ``row_id`` is made from a row's own values, so
    ``rows`` needs no numbered copy, and is left out of the result.
    """
    left = rows.join(broadcast_if_small(gone), row_id, "left_anti")
    if repeated.isEmpty():
        return left.drop(row_id)
    repeated = broadcast_if_small(repeated)
    single = left.join(repeated, row_id, "left_semi").dropDuplicates([row_id])
    return left.join(repeated, row_id, "left_anti").unionByName(single).drop(row_id)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver has collected their last references, which with a
    large heap can take half an hour; long jobs call this after steps that shuffle
    about as much as their input, so that the disks need to hold one such step.
    """
    spark.sparkContext._jvm.System.gc()


def number_rows(table: DataFrame, keys: list[str], row_id: str, name: str) -> DataFrame:
    """Number the rows of each key without gaps from 0, in the order of ``row_id``.

    ``table`` and its ``row_id`` come from :func:`materialize`. Every written
    partition numbers its own rows of a key and starts where the partitions
    before it end, so a key that holds most rows is still numbered by many tasks.
    """
    table = table.withColumn("__part", F.shiftrightunsigned(row_id, 33))
    within = Window.partitionBy(*keys, "__part")
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        table.groupBy(*keys, "__part")
        .agg(F.count("*").alias("__rows"))
        .select(*keys, "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    return (
        table.withColumn("__nth", F.row_number().over(within.orderBy(row_id)))
        .join(starts, [*keys, "__part"])
        .withColumn(name, F.col("__start") + F.col("__nth") - 1)
        .drop("__part", "__nth", "__start")
    )


def join_facts(rows: DataFrame, facts: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row that ``facts`` has for each key.

    ``copies`` is the column of ``facts`` that counts the rows of its key and
    ``total`` the number of all rows. Keys with over ``1/HOT_KEYS`` of the rows
    (fewer than ``HOT_KEYS`` of them) are broadcast, so they are joined where
    their rows lie; all others go through a shuffle in groups of bounded size.
    Both inputs are read twice: pass materialised tables.
    """
    hot = facts.where(F.col(copies) * HOT_KEYS > F.lit(total))
    marks = F.broadcast(hot.select(key, F.lit(True).alias("__hot")))
    marked = rows.join(marks, key, "left")
    near = marked.where(F.col("__hot")).drop("__hot").join(F.broadcast(hot), key)
    far = marked.where(F.col("__hot").isNull()).drop("__hot").join(facts, key)
    return near.unionByName(far)
