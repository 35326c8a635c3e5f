"""The scheduled refresh: tables, marts and checks in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import ChecksFailed, run_data_checks
from .load import load_tables, named_tables


def refresh(
    spark: SparkSession,
    listing: DataFrame,
    venue_aliases: DataFrame | None,
    target: str,
    folder: str | None = "league_json",
    on_bad: str = "fail",
    fail_on_check: bool = False,
    source: str = "",
) -> DataFrame:
    """Load all documents, store the marts over them and publish everything together.

    If a document can't be loaded or the load doesn't reconcile, an error is raised and
    every table and mart keeps its earlier rows. The checks run on what was published;
    their report is written to ``checks`` beside the tables of that version. A failed
    check doesn't undo the refresh, but with ``fail_on_check`` the run ends in an error.

    Returns one row per table and mart: ``name``, ``rows`` and ``checks_passed``, which
    tells whether all checks passed.
    """
    tables = load_tables(spark, listing, venue_aliases, target, folder, None, on_bad, with_marts=True, source=source)
    report = f"{tables.version}/checks"
    run_data_checks(tables.matches, tables.deliveries).write.parquet(report)
    failed = [r.name for r in spark.read.parquet(report).where(~F.col("passed")).collect()]
    if failed and fail_on_check:
        raise ChecksFailed("data checks failed: " + ", ".join(failed))
    counts = [df.agg(F.lit(name).alias("name"), F.count("*").alias("rows")) for name, df in named_tables(tables).items()]
    return reduce(DataFrame.unionByName, counts).withColumn("checks_passed", F.lit(not failed))
