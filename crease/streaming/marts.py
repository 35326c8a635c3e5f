"""The twelve marts, kept current as match documents arrive or are revised.

Every mart is made of sums over matches. Those sums are stored, and a micro-batch only
changes them by signed amounts: a new match adds its own, and a revised one also takes
away what its earlier version had added. Names are part of the keys of the sums, so a
name that no ball has any more drops out like any other group.

A batch writes a version folder of its own and then one pointer to it, named by the
batch. Readers follow the newest pointer. A batch that is run again after a restart
finds its pointer and does nothing, or finds none and starts from the batch before.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.columns import count_where
from ..operators import marts as M
from .ingest import VERSION, classify_batch, split_batch

BALL_SUMS = ("balls", "faced", "batter_runs", "sixes", "fours", "legal_balls", "runs", "wickets", "bowler_wickets")
#: Keys and sums of every stored table; a group whose first sum is 0 is gone.
SUMS = {
    "balls": (("season", "innings", "phase", "batter_id", "batter", "bowler_id", "bowler"), BALL_SUMS),
    "phases": (("innings", "phase"), ("matches",)),
    "venues": (("venue",), ("matches", "r1", "n1", "r2", "n2")),
    "results": (
        ("season", "venue", "toss_decision"),
        ("matches", "toss_known", "toss_winner_won", "sides_known", "bf"),
    ),
}


def match_sums(m: DataFrame, d: DataFrame) -> DataFrame:
    """The ball sums of every match on its own, with its season and venue."""
    keys = [k for k in SUMS["balls"][0] if k != "season"]
    sums = d.groupBy("match_id", *keys).agg(
        F.count("*").alias("balls"),
        count_where(F.col("is_wide") == 0).alias("faced"),
        F.sum("runs_batter").alias("batter_runs"),
        count_where(F.col("runs_batter") == 6).alias("sixes"),
        count_where(F.col("runs_batter") == 4).alias("fours"),
        F.sum("is_legal").alias("legal_balls"),
        F.sum("runs_total").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        F.sum("is_bowler_wicket").alias("bowler_wickets"),
    )
    return sums.join(m.select("match_id", "season", "venue"), "match_id")


def changes(m: DataFrame, balls: DataFrame) -> dict[str, DataFrame]:
    """What matches and their ball sums add to each stored table; ``sign`` is -1 for what they take away."""
    innings = balls.groupBy("sign", "match_id", "venue", "innings").agg(F.sum("runs").alias("runs"))
    first, second = F.col("innings") == 1, F.col("innings") == 2
    matches = innings.groupBy("sign", "match_id", "venue").agg(
        F.lit(1).alias("matches"),
        *[F.sum(F.when(i, F.col("runs")).otherwise(0)).alias(f"r{n}") for n, i in ((1, first), (2, second))],
        *[count_where(i).alias(f"n{n}") for n, i in ((1, first), (2, second))],
    )
    won_toss, won_first = F.col("toss_winner") == F.col("winner"), M.batting_first_side() == F.col("winner")
    decided = m.where(F.col("winner").isNotNull()).select(
        "sign", *SUMS["results"][0], F.lit(1).alias("matches"),
        won_toss.isNotNull().cast("int").alias("toss_known"), F.coalesce(won_toss, F.lit(False)).cast("int").alias("toss_winner_won"),
        won_first.isNotNull().cast("int").alias("sides_known"), F.coalesce(won_first, F.lit(False)).cast("int").alias("bf"),
    )
    parts = {
        "balls": balls,
        "phases": balls.select("sign", "match_id", "innings", "phase").distinct().withColumn("matches", F.lit(1)),
        "venues": matches,
        "results": decided,
    }
    return {
        name: parts[name].select(*keys, *[(F.col("sign") * F.col(s)).cast("long").alias(s) for s in sums])
        for name, (keys, sums) in SUMS.items()
    }


def marts_of(sums: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every mart from the stored sums, as the functions of the full refresh define it."""
    balls, results = sums["balls"], sums["results"]

    def named(keys: list[str], **columns: str) -> DataFrame:
        return balls.select(*keys, *[F.col(c).alias(n) for n, c in columns.items()])

    by_innings = balls.groupBy("innings", "phase").agg(*[F.sum(c).alias(c) for c in ("runs", "legal_balls", "wickets")])
    same = F.col("i").eqNullSafe(F.col("innings")) & F.col("p").eqNullSafe(F.col("phase"))
    counted = sums["phases"].select(F.col("innings").alias("i"), F.col("phase").alias("p"), "matches")
    tosses = {keys: results.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS["results"][1]]) for keys in (("season",), ("season", "toss_decision"), ("venue",))}
    known = F.when(F.col("toss_known") > 0, F.col("toss_winner_won"))
    sides = F.col("sides_known") > 0
    chases = tosses["venue",].select(
        "venue", "matches", F.when(sides, F.col("bf")).alias("bf"), F.when(sides, F.col("sides_known") - F.col("bf")).alias("ch")
    )
    pairs = M.matchup_totals(
        named(["batter_id", "batter", "bowler_id", "bowler"], balls="faced", runs="batter_runs", dismissals="bowler_wickets")
    )
    batters = named(["batter_id"], runs="batter_runs", faced="faced", dis="bowler_wickets").groupBy("batter_id")
    bowlers = named(["bowler_id", "bowler", "phase"], balls="legal_balls", wkts="bowler_wickets", runs="runs")
    return {
        "batter_season": M.batter_season_totals(
            named(["season", "batter_id", "batter", "sixes", "fours"], runs="batter_runs", balls_faced="faced")
        ),
        "bowler_season": M.bowler_season_totals(
            named(["season", "bowler_id", "bowler", "legal_balls"], wickets="bowler_wickets", runs_conceded="runs")
        ),
        "phase_stats": M.phase_totals(balls),
        "phase_innings_stats": M.phase_innings_rates(by_innings.join(counted, same)),
        "toss_impact": M.toss_rates(tosses["season",], "season"),
        "toss_stats": M.toss_rates(tosses["season", "toss_decision"].withColumn("toss_winner_won", known), "season", "toss_decision"),
        "venue_stats": M.venue_rates(sums["venues"]),
        "chase_stats": M.chase_rates(chases),
        "matchups": pairs,
        "batter_overall": M.batter_rates(batters.agg(*[F.sum(c).alias(c) for c in ("runs", "faced", "dis")])),
        "matchups_vs_baseline": M.against_baseline(pairs),
        "bowler_vs_expected": M.against_league(M.bowler_phase_totals(bowlers)),
    }


def _write(frames: dict[str, DataFrame], path: str) -> None:
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(df.write.parquet, f"{path}/{name}") for name, df in frames.items()]:
            done.result()


def _published(spark: SparkSession, root: str) -> dict[int, str]:
    """Version folders by batch."""
    names = [p.rsplit("/", 1)[-1].split("_") for p in session.glob_paths(spark, f"{root}/published/*")]
    return {int(batch): f"{root}/versions/{version}" for batch, version in names}


def apply_batch(batch: DataFrame, batch_id: int, venue_aliases: DataFrame | None, root: str, folder: str = "league_json") -> None:
    """Bring the sums and marts under ``root`` up to date with one batch of listed files."""
    spark = batch.sparkSession
    done = _published(spark, root)
    if batch_id in done:
        return
    before = done.get(max(done, default=-1))
    version = uuid.uuid4().hex
    path = f"{root}/versions/{version}"

    classified = classify_batch(batch, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad, m, d = split_batch(classified, venue_aliases)
        _write({"quarantine": bad, "read": m.withColumn("version", F.lit(version))}, path)
        new = spark.read.parquet(f"{path}/read")
        old = None
        if before:
            # Of two versions of a match the later one counts, whichever came first.
            kept = spark.read.parquet(f"{before}/matches")
            held = kept.select("match_id", F.struct(*VERSION).alias("held"))
            newer = F.col("held").isNull() | (F.struct(*VERSION) > F.col("held"))
            new = new.join(held, "match_id", "left").where(newer).drop("held")
            old = kept.join(new.select("match_id"), "match_id", "left_semi")
        # The sums of a match lie in the folder of the batch that brought it.
        match_sums(new, d).write.parquet(f"{root}/match_sums/version={version}")
    finally:
        classified.unpersist()

    m = new.withColumn("sign", F.lit(1))
    balls = spark.read.parquet(f"{root}/match_sums/version={version}").withColumn("sign", F.lit(1))
    if before:
        stored = spark.read.option("basePath", f"{root}/match_sums").parquet(f"{root}/match_sums")
        gone = stored.join(old.select("match_id", "version"), ["match_id", "version"], "left_semi").drop("version")
        m = m.unionByName(old.withColumn("sign", F.lit(-1)))
        balls = balls.unionByName(gone.withColumn("sign", F.lit(-1)))
        new = kept.join(new.select("match_id"), "match_id", "left_anti").unionByName(new)
    sums = changes(m, balls)
    for name, (keys, measures) in SUMS.items():
        if before:
            sums[name] = sums[name].unionByName(spark.read.parquet(f"{before}/sums/{name}"))
        sums[name] = sums[name].groupBy(*keys).agg(*[F.sum(s).alias(s) for s in measures]).where(F.col(measures[0]) != 0)
    _write({"matches": new, **{f"sums/{name}": df for name, df in sums.items()}}, path)
    _write(marts_of({name: spark.read.parquet(f"{path}/sums/{name}") for name in SUMS}), f"{path}/marts")
    session.write_marker(spark, f"{root}/published/{batch_id:020d}_{version}")


def run_incremental_marts(
    stream: DataFrame, venue_aliases: DataFrame | None, root: str, checkpoint: str, folder: str = "league_json"
) -> None:
    """Take all files that have been listed since the last run and bring the marts under ``root`` up to date.

    ``stream`` has ``path``, ``modified_at``, ``size_bytes`` and ``body``. Files that
    can't be loaded are set aside in ``quarantine``, in the version folder of their batch.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, venue_aliases, root.rstrip("/"), folder)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def current_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts after the newest batch, by name; none before the first."""
    done = _published(spark, root.rstrip("/"))
    if not done:
        return {}
    return {p.rsplit("/", 1)[-1]: spark.read.parquet(p) for p in session.glob_paths(spark, f"{done[max(done)]}/marts/*")}


def player_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Runs, balls and wickets of the marts by batter, bowler, phase and pair in one table."""

    def rows(mart: str, subject: str, name: str | None, runs: str, balls: str, wickets: str | None, season="season", opponent=None):
        def given(column: str | None, kind: str):
            return F.col(column) if column else F.lit(None).cast(kind)

        return marts[mart].select(
            F.lit(mart).alias("mart"), given(season, "int").alias("season"), F.col(subject).alias("subject"),
            given(opponent, "string").alias("opponent"), given(name, "string").alias("name"), F.col(runs).alias("runs"),
            F.col(balls).alias("balls"), given(wickets, "long").alias("wickets"),
        )

    return (
        rows("batter_season", "batter_id", "batter", "runs", "balls_faced", None)
        .unionByName(rows("bowler_season", "bowler_id", "bowler", "runs_conceded", "legal_balls", "wickets"))
        .unionByName(rows("phase_stats", "phase", None, "runs", "legal_balls", "wickets"))
        .unionByName(rows("matchups", "batter_id", "batter", "runs", "balls", "dismissals", None, "bowler_id"))
    )
