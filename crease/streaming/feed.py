"""The live per-delivery feed: validation, current deliveries, scorecards and windows.

Feed messages are redelivered, corrected by later revisions and arrive out of
event-time order. The *current feed* is, per delivery (match_id, innings, over,
ball), the valid message with the greatest revision, then the latest
``received_at``, then the greatest ``event_id``.

That choice does not depend on arrival order, so the streaming jobs keep no
unbounded streaming state: each micro-batch writes its own best message per
delivery to a folder named by the batch id, and readers take the best across
batches. A batch replayed after a restart rewrites the same folder, so nothing is
lost or counted twice, and the checkpoint records which input files are done.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import bowler_credited, count_where, flag, has_wicket, phase_of
from ..functions.ratios import exact_ratio
from ..schemas import DELIVERY_COLUMNS, FEED
from ..session import glob_paths, path_exists, read_table_stream

DELIVERY_KEY = ("match_id", "innings", "over", "ball")
BATCH = "batch_id"


# --- validation -------------------------------------------------------------------------


def _runs_add_up() -> Column:
    return F.coalesce(
        F.col("runs_total") == F.col("runs_batter") + F.col("runs_extras"), F.lit(False)
    )


def _position_ok() -> Column:
    return F.coalesce(
        (F.col("innings") >= 1) & (F.col("over") >= 0) & (F.col("ball") >= 1), F.lit(False)
    )


def is_valid() -> Column:
    """Batter and bowler present, a real position, and runs that add up."""
    return (
        F.col("batter").isNotNull() & F.col("bowler").isNotNull() & _position_ok() & _runs_add_up()
    )


def quarantine_reason() -> Column:
    """The first failed rule of a message, NULL for a valid one."""
    return (
        F.when(F.col("batter").isNull(), F.lit("missing_batter"))
        .when(F.col("bowler").isNull(), F.lit("missing_bowler"))
        .when(~_position_ok(), F.lit("bad_position"))
        .when(~_runs_add_up(), F.lit("runs_mismatch"))
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """One row per distinct (event_id, received_at) that fails validation, with the reason."""
    bad = feed.select("event_id", "received_at", "match_id", quarantine_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return bad.dropDuplicates(["event_id", "received_at"])


# --- the current feed -------------------------------------------------------------------

_PAYLOAD = (
    "venue",
    "super_over",
    "batting_team",
    "batter",
    "batter_id",
    "bowler",
    "bowler_id",
    "non_striker",
    "runs_batter",
    "runs_extras",
    "runs_total",
    "extras",
    "wickets",
    "event_time",
)


def best_per_delivery(messages: DataFrame) -> DataFrame:
    """Per delivery key, the message of greatest (revision, received_at, event_id).

    A struct ``max`` orders by its fields left to right; exact repeats tie on all of
    them and are the same row. Spark sorts messages by key for it. They are dealt out by
    key first, so that they are sorted once, in partitions that fit in memory: few
    messages are repeats, and merging them before the shuffle would sort all of them
    twice. An innings stays together: its messages repeat venue, teams and names, so they
    take less room side by side.
    """
    ranked = F.struct("revision", "received_at", "event_id", *_PAYLOAD)
    dealt = messages.repartition("match_id", "innings")
    best = dealt.groupBy(*DELIVERY_KEY).agg(F.max(ranked).alias("_b"))
    return best.select(*DELIVERY_KEY, "_b.*")


def current_feed(feed: DataFrame) -> DataFrame:
    """The current feed of a batch of messages: valid messages, best per delivery."""
    return best_per_delivery(feed.where(is_valid()))


def with_flags(current: DataFrame) -> DataFrame:
    """Add wide, no-ball, legal, wicket and bowler-wicket flags (0/1 smallint)."""
    wide = F.col("extras.wides").isNotNull()
    noball = F.col("extras.noballs").isNotNull()
    return current.select(
        "*",
        flag(wide).alias("is_wide"),
        flag(noball).alias("is_noball"),
        flag(~(wide | noball)).alias("is_legal"),
        flag(has_wicket(F.col("wickets"))).alias("is_wicket"),
        flag(bowler_credited(F.col("wickets"))).alias("is_bowler_wicket"),
    )


def feed_deliveries(current: DataFrame) -> DataFrame:
    """Current feed deliveries outside super overs, shaped like the delivery table."""
    rows = with_flags(current.where(~F.coalesce(F.col("super_over"), F.lit(False))))
    return rows.select(
        "match_id",
        F.col("innings").cast("smallint"),
        "batting_team",
        F.col("over").cast("smallint"),
        F.col("ball").cast("smallint").alias("ball_in_over"),
        phase_of("over").alias("phase"),
        F.coalesce("batter_id", "batter").alias("batter_id"),
        "batter",
        F.coalesce("bowler_id", "bowler").alias("bowler_id"),
        "bowler",
        F.col("runs_batter").cast("smallint"),
        F.col("runs_total").cast("smallint"),
        "is_wide",
        "is_noball",
        "is_legal",
        "is_wicket",
        "is_bowler_wicket",
    ).select(*DELIVERY_COLUMNS)


# --- streaming runner -------------------------------------------------------------------


def read_feed_stream(spark: SparkSession, folder: str, name: str = "ball_feed.parquet") -> DataFrame:
    """Stream the feed table ``name`` in ``folder``, a file or a folder of part files."""
    return read_table_stream(spark, f"{folder.rstrip('/')}/{name}", FEED)


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    available_now: bool = True,
    timeout_seconds: float | None = None,
):
    """Run ``stream`` micro-batch by micro-batch; for every batch write each
    ``outputs[path](batch)`` to ``<path>/batch_id=<id>``.

    Rewriting a batch's folder on replay makes every output exactly-once. Each output
    reads the batch from its files again, since a copy of a large one would only move
    to disk. With ``available_now`` the query processes what is there and stops.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        for path, build in outputs.items():
            build(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query


def maintain_current_deliveries(
    spark: SparkSession, stream: DataFrame, table: str, quarantine: str, checkpoint: str, **run
):
    """Keep the current feed (``table``) and the quarantined messages (``quarantine``)
    up to date from a stream of feed messages."""
    return run_batches(
        stream,
        checkpoint,
        {table: current_feed, quarantine: feed_quarantine},
        **run,
    )


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current feed: the best message per delivery over every batch written."""
    return best_per_delivery(spark.read.parquet(table).drop(BATCH))


def written_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of every micro-batch written to ``table``, by its number."""
    found = glob_paths(spark, f"{table.rstrip('/')}/{BATCH}=*")
    return {int(path.rpartition("=")[2]): path for path in found}


def compact_current(spark: SparkSession, table: str, snapshots: str) -> str:
    """Write the merged current feed to a snapshot of its own and return its path.

    A single micro-batch has one row per delivery already and is its own snapshot.

    Views that read the current feed several times (a batting card reads it for
    the card, the dismissals and the names) then scan a plain table instead of
    merging every micro-batch output each time. There is one snapshot for each
    state of the table, so readers of an earlier one are not disturbed.
    """
    batches = written_batches(spark, table)
    if len(batches) == 1:
        return next(iter(batches.values()))
    path = f"{snapshots.rstrip('/')}/{max(batches, default=-1)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        read_current(spark, table).write.mode("overwrite").parquet(path)
    return path


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop(BATCH).dropDuplicates(["event_id", "received_at"])


# --- live views over the current feed ---------------------------------------------------


def live_innings_score(current: DataFrame) -> DataFrame:
    """Scoreboard per match innings (super overs included): runs, wickets, legal
    balls, overs as ``overs.balls`` and the time of the latest ball."""
    rows = with_flags(current)
    out = rows.groupBy("match_id", "innings").agg(
        F.min("batting_team").alias("batting_team"),
        F.bool_or(F.coalesce("super_over", F.lit(False))).alias("super_over"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.sum("is_legal").cast("long").alias("legal_balls"),
        F.max("event_time").alias("last_event_time"),
    )
    overs = F.concat(
        F.floor(F.col("legal_balls") / 6).cast("long").cast("string"),
        F.lit("."),
        (F.col("legal_balls") % 6).cast("string"),
    )
    return out.select(
        "match_id",
        F.col("innings").cast("smallint"),
        "batting_team",
        "super_over",
        "runs",
        "wickets",
        "legal_balls",
        overs.alias("overs"),
        "last_event_time",
    )


def live_over_summary(current: DataFrame) -> DataFrame:
    """Per over of every match innings: bowler, deliveries, legal balls, runs,
    wickets, and whether it was a maiden (six or more legal balls, no run)."""
    rows = with_flags(current)
    out = rows.groupBy("match_id", "innings", "over").agg(
        F.min("bowler").alias("bowler"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.sum("is_legal").cast("long").alias("legal_balls"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
    )
    return out.select(
        "match_id",
        F.col("innings").cast("smallint"),
        F.col("over").cast("smallint"),
        "bowler",
        "deliveries",
        "legal_balls",
        "runs",
        "wickets",
        ((F.col("legal_balls") >= 6) & (F.col("runs") == 0)).alias("maiden"),
    )


def live_batter_scores(current: DataFrame) -> DataFrame:
    """Batting card per match innings: each batter's runs, balls (wides excluded),
    fours, sixes, and whether a wicket of that innings names one of the batter's
    names as the player out."""
    rows = with_flags(current).withColumn("player", F.coalesce("batter_id", "batter"))
    card = rows.groupBy("match_id", "innings", "player").agg(
        F.min("batter").alias("batter"),
        F.sum("runs_batter").cast("long").alias("runs"),
        count_where(F.col("is_wide") == 0).cast("long").alias("balls"),
        count_where(F.col("runs_batter") == 4).cast("long").alias("fours"),
        count_where(F.col("runs_batter") == 6).cast("long").alias("sixes"),
    )
    outs = (
        current.select("match_id", "innings", F.explode("wickets").alias("w"))
        .select("match_id", "innings", F.col("w.player_out").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    names = rows.select("match_id", "innings", "player", F.col("batter").alias("name")).distinct()
    dismissed = (
        names.join(outs, ["match_id", "innings", "name"], "left_semi")
        .select("match_id", "innings", "player")
        .distinct()
        .withColumn("dismissed", F.lit(True))
    )
    j = card.join(dismissed, ["match_id", "innings", "player"], "left")
    return j.select(
        "match_id",
        F.col("innings").cast("smallint"),
        "player",
        "batter",
        "runs",
        "balls",
        "fours",
        "sixes",
        F.coalesce("dismissed", F.lit(False)).alias("dismissed"),
    )


def live_bowler_figures(current: DataFrame) -> DataFrame:
    """Bowling figures per match innings: legal balls, runs conceded, wickets
    credited to the bowler, wides and no-balls."""
    rows = with_flags(current).withColumn("player", F.coalesce("bowler_id", "bowler"))
    out = rows.groupBy("match_id", "innings", "player").agg(
        F.min("bowler").alias("bowler"),
        F.sum("is_legal").cast("long").alias("legal_balls"),
        F.sum("runs_total").cast("long").alias("runs_conceded"),
        F.sum("is_bowler_wicket").cast("long").alias("wickets"),
        F.sum("is_wide").cast("long").alias("wides"),
        F.sum("is_noball").cast("long").alias("noballs"),
    )
    return out.select(
        "match_id",
        F.col("innings").cast("smallint"),
        "player",
        "bowler",
        "legal_balls",
        "runs_conceded",
        "wickets",
        "wides",
        "noballs",
    )


def live_partnerships(current: DataFrame) -> DataFrame:
    """Batting partnerships per match innings from the current feed.

    Consecutive deliveries (in over, ball order) with the same two batters at the
    crease - striker and non-striker, in either order - form one partnership.
    Per partnership: its number in the innings, the two names in code-point order,
    runs (all runs while together), runs off the bat, legal balls, the first and
    last (over, ball), and whether its last delivery took a wicket. The window is
    per innings, so its size is bounded by the length of an innings.
    """
    rows = with_flags(current).select(
        "*",
        F.least("batter", "non_striker").alias("batter_a"),
        F.greatest("batter", "non_striker").alias("batter_b"),
    )
    inn = Window.partitionBy("match_id", "innings").orderBy("over", "ball")
    prev_a = F.lag("batter_a").over(inn)
    prev_b = F.lag("batter_b").over(inn)
    starts = F.when(
        prev_a.isNull() & prev_b.isNull() | ~prev_a.eqNullSafe(F.col("batter_a")) | ~prev_b.eqNullSafe(F.col("batter_b")),
        1,
    ).otherwise(0)
    marked = rows.withColumn("_start", starts)
    numbered = marked.withColumn(
        "partnership", F.sum("_start").over(inn.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    out = numbered.groupBy("match_id", "innings", "partnership").agg(
        F.min("batter_a").alias("batter_a"),
        F.min("batter_b").alias("batter_b"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.sum("runs_batter").cast("long").alias("bat_runs"),
        F.sum("is_legal").cast("long").alias("legal_balls"),
        F.min(F.struct("over", "ball")).alias("_first"),
        F.max(F.struct("over", "ball", "is_wicket")).alias("_last"),
    )
    return out.select(
        "match_id",
        F.col("innings").cast("smallint"),
        "partnership",
        "batter_a",
        "batter_b",
        "runs",
        "bat_runs",
        "legal_balls",
        F.col("_first.over").cast("smallint").alias("first_over"),
        F.col("_first.ball").cast("smallint").alias("first_ball"),
        F.col("_last.over").cast("smallint").alias("last_over"),
        F.col("_last.ball").cast("smallint").alias("last_ball"),
        (F.col("_last.is_wicket") == 1).alias("ended_by_wicket"),
    )


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")))


def live_phase_stats(current: DataFrame) -> DataFrame:
    """Per season (UTC year of a match's earliest current ball) and phase: runs,
    legal balls, wickets and run rate [2], outside super overs."""
    rows = with_flags(current.where(~F.coalesce(F.col("super_over"), F.lit(False))))
    rows = rows.withColumn("phase", phase_of("over"))
    per = rows.groupBy("match_id", "phase").agg(
        F.sum("runs_total").alias("runs"),
        F.sum("is_legal").alias("legal_balls"),
        F.sum("is_wicket").alias("wickets"),
        F.min("event_time").alias("first"),
    )
    starts = per.groupBy("match_id").agg(utc_year(F.min("first")).alias("season"))
    j = per.join(starts, "match_id")
    out = j.groupBy("season", "phase").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("wickets").cast("long").alias("wickets"),
    )
    return out.withColumn("run_rate", exact_ratio(F.col("runs") * 6, "legal_balls", 2))


def feed_file_reconcile(current: DataFrame, d: DataFrame) -> DataFrame:
    """Each innings as the feed reports it against the loaded delivery table.

    Super-over innings are left out on both sides; status is ``feed_only``,
    ``file_only``, ``match`` (equal counts and runs) or ``mismatch``.
    """
    feed = (
        current.where(~F.coalesce(F.col("super_over"), F.lit(False)))
        .groupBy("match_id", "innings")
        .agg(F.count(F.lit(1)).alias("feed_deliveries"), F.sum("runs_total").alias("feed_runs"))
    )
    files = d.groupBy("match_id", "innings").agg(
        F.count(F.lit(1)).alias("file_deliveries"), F.sum("runs_total").alias("file_runs")
    )
    j = feed.join(files, ["match_id", "innings"], "full")
    status = (
        F.when(F.col("file_deliveries").isNull(), F.lit("feed_only"))
        .when(F.col("feed_deliveries").isNull(), F.lit("file_only"))
        .when(
            (F.col("feed_deliveries") == F.col("file_deliveries")) & F.col("feed_runs").eqNullSafe(F.col("file_runs")),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "match_id",
        F.col("innings").cast("smallint"),
        F.col("feed_deliveries").cast("long"),
        F.col("feed_runs").cast("long"),
        F.col("file_deliveries").cast("long"),
        F.col("file_runs").cast("long"),
        status.alias("status"),
    )


# --- message-level views -------------------------------------------------------------------


def first_receipts(feed: DataFrame) -> DataFrame:
    """Per event_id, its first receipt (least received_at) and its number of copies."""
    first = F.struct("received_at", "match_id", "innings", "over", "ball", "revision", "event_time")
    return feed.groupBy("event_id").agg(F.min(first).alias("_f"), F.count(F.lit(1)).alias("copies"))


def feed_distinct_messages(partials: DataFrame) -> DataFrame:
    """Merge per-batch first receipts into one row per event_id."""
    merged = partials.groupBy("event_id").agg(F.min("_f").alias("_f"), F.sum("copies").alias("copies"))
    return merged.select(
        "event_id",
        "_f.match_id",
        F.col("_f.innings").cast("smallint").alias("innings"),
        F.col("_f.over").cast("smallint").alias("over"),
        F.col("_f.ball").cast("smallint").alias("ball"),
        F.col("_f.revision").cast("smallint").alias("revision"),
        "_f.event_time",
        "_f.received_at",
        F.col("copies").cast("long"),
    )


def feed_latency_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC year of event_time: exact message count and approximate 50th, 95th
    and 99th percentiles of the delivery-to-arrival delay in seconds, each message
    counted once at its first receipt. ``accuracy`` bounds the rank error at
    ``1/accuracy``."""
    first = feed.groupBy("event_id").agg(
        F.min("received_at").alias("received_at"), F.min_by("event_time", "received_at").alias("event_time")
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6)
    rows = first.select(utc_year("event_time").alias("season"), delay.alias("delay"))
    out = rows.groupBy("season").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return out.select(
        F.col("season").cast("int"),
        "messages",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def late_feed_events(feed: DataFrame, delay: timedelta = timedelta(minutes=10), buckets: int = 64) -> DataFrame:
    """Messages that arrived behind the event-time watermark, with how far behind.

    Messages are taken in (received_at, event_id) order, repeats of an id ignored;
    the watermark at a message is the greatest event_time taken before it minus
    ``delay``. The running maximum is a distributed prefix scan: messages fall into
    ``buckets`` arrival-time ranges (bounds from approximate quantiles, so the
    buckets are balanced whatever the arrival pattern), each bucket's maximum is
    carried forward over the earlier buckets (one small row per bucket, broadcast),
    and a running maximum inside each bucket finishes the scan.
    """
    facts = F.struct("event_id", "match_id", "innings", "over", "ball", "event_time", "received_at", is_valid().alias("_valid"))
    narrow = feed.select("event_id", "received_at", facts.alias("_m")).repartition("event_id")
    msgs = narrow.groupBy("event_id").agg(F.min_by("_m", "received_at").alias("_m")).select("_m.*")
    msgs = msgs.withColumn("_t", F.unix_micros("received_at"))
    times = feed.select(F.unix_micros("received_at").alias("_t"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(int(b) for b in times.approxQuantile("_t", probs, 0.001))) if buckets > 1 else []
    edges = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    ordered = msgs.withColumn("_part", F.size(F.filter(edges, lambda b: b <= F.col("_t"))))
    part_max = ordered.groupBy("_part").agg(F.max("event_time").alias("_pmax"))
    carried = part_max.select(
        "_part",
        F.max("_pmax")
        .over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    within = Window.partitionBy("_part").orderBy("received_at", "event_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = ordered.join(F.broadcast(carried), "_part").withColumn(
        "_seen", F.greatest(F.max("event_time").over(within), F.col("_before"))
    )
    micros = int(delay.total_seconds() * 1_000_000)
    watermark_us = F.unix_micros("_seen") - F.lit(micros)
    late = scanned.where(F.col("_valid") & F.col("_seen").isNotNull() & (F.unix_micros("event_time") < watermark_us))
    return late.select(
        "event_id",
        "match_id",
        F.col("innings").cast("smallint"),
        F.col("over").cast("smallint"),
        F.col("ball").cast("smallint"),
        "event_time",
        "received_at",
        ((watermark_us - F.unix_micros("event_time")) / F.lit(1e6)).alias("behind_seconds"),
    )


# --- event-time windows ---------------------------------------------------------------------


def windowed_partials(stream: DataFrame, width: str = "5 minutes", lateness: str = "10 minutes") -> DataFrame:
    """Per match and event-time window: the distinct valid messages seen so far.

    A stateful streaming aggregation with a watermark; messages behind the
    watermark are dropped and a window's state is released once the watermark
    passes its end. A window of one match holds a handful of balls, so the
    per-group list is small.
    """
    valid = stream.where(is_valid()).withWatermark("event_time", lateness)
    wide = F.col("extras.wides").isNotNull()
    noball = F.col("extras.noballs").isNotNull()
    item = F.struct(
        "innings",
        "over",
        "ball",
        "revision",
        F.unix_micros("received_at").alias("received"),
        "event_id",
        F.col("runs_total").cast("long").alias("runs_total"),
        flag(~(wide | noball)).cast("long").alias("legal"),
        flag(has_wicket(F.col("wickets"))).cast("long").alias("wicket"),
    )
    return valid.groupBy("match_id", F.window("event_time", width)).agg(F.collect_set(item).alias("items"))


def window_totals(partials: DataFrame) -> DataFrame:
    """Totals of the latest emission of every (match, window): per delivery the
    message of greatest revision (then latest receipt, then greatest id) counts once."""
    latest = partials.groupBy("match_id", F.col("window.start").alias("window_start")).agg(
        F.max_by(F.struct("window", "items"), BATCH).alias("_w")
    )

    def counted(x: Column) -> Column:
        return ~F.exists(
            F.col("_w.items"),
            lambda y: (y["innings"] == x["innings"])
            & (y["over"] == x["over"])
            & (y["ball"] == x["ball"])
            & (
                (y["revision"] > x["revision"])
                | (
                    (y["revision"] == x["revision"])
                    & (
                        (y["received"] > x["received"])
                        | ((y["received"] == x["received"]) & (y["event_id"] > x["event_id"]))
                    )
                )
            ),
        )

    best = F.filter(F.col("_w.items"), counted)

    def total(field: str) -> Column:
        return F.aggregate(best, F.lit(0).cast("long"), lambda acc, x: acc + x[field])

    rows = latest.select(
        "match_id",
        "window_start",
        F.col("_w.window.end").alias("window_end"),
        total("runs_total").alias("runs"),
        total("legal").alias("legal_balls"),
        total("wicket").alias("wickets"),
    )
    return rows.withColumn("run_rate", exact_ratio(F.col("runs") * 6, "legal_balls", 2))


def maintain_windowed_run_rate(
    stream: DataFrame, table: str, checkpoint: str, width: str = "5 minutes", lateness: str = "10 minutes", **run
):
    """Keep per-window partials up to date; ``window_totals`` reads them."""
    partials = windowed_partials(stream, width, lateness)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")

    writer = (
        partials.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    available_now = run.get("available_now", True)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(run.get("timeout_seconds"))
    return query
