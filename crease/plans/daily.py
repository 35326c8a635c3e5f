"""The daily refresh: matches that only the live feed has join the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators.ingest import SEASON, normalize_venue
from ..schemas import DELIVERY_COLUMNS, MATCHES
from ..streaming.feed import feed_deliveries
from .load import LoadedTables, current_tables, publish

REPORT = ("match_id", "source", "season", "date", "venue", "team1", "team2", "winner")


def live_matches(current: DataFrame, m: DataFrame, venue_aliases: DataFrame | None) -> DataFrame:
    """The matches of the current feed that ``m`` lacks, shaped like the match table.

    Super overs don't count. The date is that of the first ball in UTC and the season
    its year; the sides are those that bat first and second. What only a document
    tells, such as the toss and the winner, is NULL.
    """
    balls = current.where(~F.coalesce("super_over", F.lit(False))).join(m.select("match_id"), "match_id", "left_anti")

    def side(innings: int):
        return F.min(F.when(F.col("innings") == innings, F.col("batting_team")))

    found = balls.groupBy("match_id").agg(
        F.to_date(F.to_utc_timestamp(F.min("event_time"), F.current_timezone())).alias("date"),
        F.min("venue").alias("venue"), side(1).alias("team1"), side(2).alias("team2"),
    )
    found = normalize_venue(found.withColumn("season", F.year("date")), venue_aliases)
    known = set(found.columns)
    return found.select(
        *[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in MATCHES]
    )


def add_live_matches(
    spark: SparkSession, base: LoadedTables, current: DataFrame, venue_aliases: DataFrame | None, target: str
) -> DataFrame:
    """Publish the tables of ``base`` and the live matches that they lack under ``target``, with all marts.

    Everything is built anew from ``base``, so a match leaves the feed's rows behind as
    soon as its document is loaded. If the run fails, readers of ``target`` keep the
    tables and marts of the last one.

    Returns a row for every match: ``source`` is "document" or "feed", and
    ``deliveries`` and ``runs`` are counted in the published delivery table.
    """
    version = session.new_run_dir(spark, "load").rsplit("/", 1)[-1]
    staged = f"{target.rstrip('/')}/versions/{version}/live_matches"
    live_matches(current, base.matches, venue_aliases).write.parquet(staged)
    added = spark.read.parquet(staged)

    m = base.matches.withColumn("source", F.lit("document")).unionByName(added.withColumn("source", F.lit("feed")))
    stored = spark.read.parquet(f"{base.version}/deliveries").select(*DELIVERY_COLUMNS, SEASON)
    new = feed_deliveries(current).join(added.select("match_id", F.col("season").alias(SEASON)), "match_id")
    publish(spark, m, stored.unionByName(new.select(*DELIVERY_COLUMNS, SEASON)), target, version, with_marts=True)

    tables = current_tables(spark, target)
    totals = tables.deliveries.groupBy("match_id").agg(F.count("*").alias("deliveries"), F.sum("runs_total").alias("runs"))
    rows = spark.read.parquet(f"{tables.version}/matches").join(totals, "match_id", "left")
    return rows.select(*REPORT, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("deliveries", "runs")])
