"""Ready-to-run live-feed jobs over a folder holding ``ball_feed.parquet``.

The streaming jobs run with an ``availableNow`` trigger: they process every feed
file present, then stop. Their tables and checkpoints live under the session's
shared work folder, keyed by the path of the feed, so running a job again resumes from
its checkpoint and finds nothing new - the restart path is the normal path. A feed
whose files were replaced is read anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..streaming import feed as FD
from .daily import add_live_matches
from .jobs import loaded, materialized, source, tables


def _feed_root(spark: SparkSession, folder: str) -> str:
    path = f"{folder.rstrip('/')}/ball_feed.parquet"
    return session.stream_root(spark, f"{session.work_root(spark)}/crease/feed/{session.path_key(path)}", path)


def current_paths(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Take what is new in the feed into the current deliveries; return the paths
    of their table, its quarantine and the compacted snapshot."""
    root = f"{_feed_root(spark, folder)}/current"
    table, quarantine = f"{root}/table", f"{root}/quarantine"
    FD.maintain_current_deliveries(
        spark, FD.read_feed_stream(spark, folder), table, quarantine, f"{root}/_checkpoint"
    )
    return table, quarantine, FD.compact_current(spark, table, f"{root}/snapshots")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(current_paths(spark, folder)[2])


def feed_current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery table maintained from the live feed."""
    return FD.feed_deliveries(_current(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages set aside by validation, with the first failed rule."""
    return FD.read_quarantine(spark, current_paths(spark, folder)[1])


def live_innings_score(spark: SparkSession, folder: str) -> DataFrame:
    return FD.live_innings_score(_current(spark, folder))


def live_over_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FD.live_over_summary(_current(spark, folder))


def live_batter_scores(spark: SparkSession, folder: str) -> DataFrame:
    return FD.live_batter_scores(_current(spark, folder))


def live_bowler_figures(spark: SparkSession, folder: str) -> DataFrame:
    return FD.live_bowler_figures(_current(spark, folder))


def live_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Batting partnerships per match innings from the live feed."""
    return FD.live_partnerships(_current(spark, folder))


def live_phase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return FD.live_phase_stats(_current(spark, folder))


def daily_target(spark: SparkSession, folder: str) -> str:
    """Where :func:`daily_refresh` publishes; ``load.current_tables`` and ``load.named_tables`` read it."""
    return f"{session.work_root(spark)}/crease/daily/{session.path_key(folder)}"


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded tables and the matches that only the live feed has, published together with all marts.

    Returns one row per match with where it comes from, its deliveries and its runs.
    """
    base, aliases = loaded(spark, folder), source(spark, folder, "venue_aliases")
    return add_live_matches(spark, base, _current(spark, folder), aliases, daily_target(spark, folder))


def feed_file_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Innings of the live feed against the innings of the loaded match documents."""
    return FD.feed_file_reconcile(_current(spark, folder), tables(spark, folder)[1])


def windowed_run_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and run rate per match in five-minute event-time windows."""
    root = _feed_root(spark, folder)
    table = f"{root}/windows/table"
    FD.maintain_windowed_run_rate(FD.read_feed_stream(spark, folder), table, f"{root}/windows/_checkpoint")
    return FD.window_totals(spark.read.parquet(table))


def feed_distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message id: its first receipt and how many copies arrived."""
    root = _feed_root(spark, folder)
    table = f"{root}/distinct/table"
    FD.run_batches(
        FD.read_feed_stream(spark, folder), f"{root}/distinct/_checkpoint", {table: FD.first_receipts}
    )
    return FD.feed_distinct_messages(spark.read.parquet(table).drop(FD.BATCH))


def late_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages that arrived behind the ten-minute event-time watermark,
    written to a side table beside the feed's other outputs and read from there."""
    feed = source(spark, folder, "ball_feed")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    state = session.fingerprint(spark, f"{folder.rstrip('/')}/ball_feed.parquet")
    side = f"{_feed_root(spark, folder)}/late/{state}"
    return materialized(spark, side, lambda: FD.late_feed_events(feed, buckets=n))


def feed_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_latency_quantiles(source(spark, folder, "ball_feed"))
