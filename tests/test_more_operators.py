"""PageRank, sketches, sampling, SQL registration, archives and incremental ingest."""

from __future__ import annotations

import json
import math
import os
import zipfile
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease import session
from crease.operators import approx, graph, marts, reports
from crease.plans import load
from crease.plans import sql as SQ
from crease.sources.files import read_match_zip
from crease.streaming import ingest as IN
from tests import fixture as fx

DELIVERY_DDL = (
    "match_id string, innings smallint, over smallint, ball_in_over smallint, batter_id string, "
    "bowler_id string, is_wide smallint, is_bowler_wicket smallint, is_legal smallint, "
    "is_wicket smallint, runs_batter smallint, runs_total smallint"
)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_DDL)


def brute_pagerank(nodes, edges, damping=0.85, rounds=2000):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = {}
    for (u, v), w in edges.items():
        out[u] = out.get(u, 0.0) + w
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nxt = np.full(n, (1 - damping) / n)
        dangling = sum(r[idx[u]] for u in idx if u not in out)
        nxt += damping * dangling / n
        for (u, v), w in edges.items():
            nxt[idx[v]] += damping * r[idx[u]] * w / out[u]
        r = nxt
    return {u: r[i] for u, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    rows = []
    k = 0

    def ball(bat, bowl, wk):
        nonlocal k
        k += 1
        return ("m1", 1, k // 6, k % 6 + 1, bat, bowl, 0, wk, 1, wk, 0, 0)

    # a->x twice, a->y once, b->x once, c bowls without being dismissed (dangling),
    # and a ball with a NULL bowler id (an odd row that adds no node).
    rows += [ball("a", "x", 1), ball("a", "x", 1), ball("a", "y", 1), ball("b", "x", 1)]
    rows += [ball("c", "a", 0), ball("x", "c", 0), ball("y", None, 1)]
    ranks = {r.player_id: r.rank for r in graph.dismissal_graph_rank(deliveries(spark, rows)).collect()}
    expect = brute_pagerank({"a", "b", "c", "x", "y"}, {("a", "x"): 2.0, ("a", "y"): 1.0, ("b", "x"): 1.0})
    assert set(ranks) == set(expect)
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    for p, v in expect.items():
        assert math.isclose(ranks[p], v, rel_tol=1e-6), (p, ranks[p], v)


def test_top_matchups_are_exact(spark):
    rows = [("m", 1, i // 6, i % 6 + 1, f"b{i % 3}", f"w{i % 2}", int(i % 7 == 0), 0, 1, 0, 1, 1) for i in range(60)]
    d = deliveries(spark, rows)
    top = [(r.batter_id, r.bowler_id, r.balls) for r in approx.top_matchups(d, k=3).collect()]
    counts = {}
    for r in rows:
        if r[6] == 0:
            counts[(r[4], r[5])] = counts.get((r[4], r[5]), 0) + 1
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert top == [(a, b, c) for (a, b), c in exp]


def test_sample_is_reproducible_and_stratified(spark):
    rows = [(f"m{i % 40}", 1 + i % 2, (i // 2) % 20, i % 6 + 1, "b", "w", 0, 0, 1, 0, 1, 1) for i in range(20000)]
    d = deliveries(spark, rows).dropDuplicates(["match_id", "innings", "over", "ball_in_over"])
    m = spark.createDataFrame([(f"m{j}", 2000 + j % 4) for j in range(40)], "match_id string, season int")
    a = approx.sample_deliveries_by_season(m, d, 0.1, seed=7)
    b = approx.sample_deliveries_by_season(m, d.repartition(7), 0.1, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {r.season: r.n for r in a.groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.season: r.n for r in d.join(m, "match_id").groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
    for s, n in totals.items():
        assert abs(per.get(s, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    other = approx.sample_deliveries_by_season(m, d, 0.1, seed=8).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, a.collect()))


def test_sketches_stay_within_bounds(spark):
    rows = [(f"m{i % 50}", 1, i % 20, i % 6 + 1, f"b{i % 700}", f"w{i % 90}", 0, 0, 1, 0, i % 7, i % 9) for i in range(30000)]
    d = deliveries(spark, rows).dropDuplicates(["match_id", "innings", "over", "ball_in_over", "batter_id"])
    m = spark.createDataFrame([(f"m{j}", 2010 + j % 2, f"V{j % 3}") for j in range(50)], "match_id string, season int, venue string")
    est = {r.season: (r.batters, r.bowlers) for r in approx.approx_distinct_batters_by_season(m, d).collect()}
    j = d.join(m, "match_id")
    exact = {
        r.season: (r.b, r.w)
        for r in j.groupBy("season").agg(F.count_distinct("batter_id").alias("b"), F.count_distinct("bowler_id").alias("w")).collect()
    }
    for s, (b, w) in exact.items():
        assert abs(est[s][0] - b) <= 0.05 * b and abs(est[s][1] - w) <= 0.05 * w
    q = {r.venue: r for r in approx.approx_innings_score_quantiles(m, d).collect()}
    totals = marts.innings_runs(d.where(F.col("innings") == 1)).join(m, "match_id").collect()
    for venue, row in q.items():
        vals = sorted(t.runs for t in totals if t.venue == venue)
        n = len(vals)
        assert row.innings == n

        def exact_q(p):
            return vals[max(math.ceil(p * n) - 1, 0)]

        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert exact_q(max(p - 0.01, 0)) <= got <= exact_q(min(p + 0.01, 1))


@pytest.fixture(scope="module")
def league(spark):
    t = load.load_tables(spark, fx.listing(spark), fx.aliases(spark), session.new_run_dir(spark, "test-load"))
    return t.matches, t.deliveries


def test_registered_marts_answer_sql(spark, league):
    m, d = league
    names = [r.name for r in SQ.register_marts(spark, SQ.mart_frames(m, d)).collect()]
    assert len(names) == 14 and "bowler_vs_expected" in names
    got = {r.season: r for r in SQ.run_sql_report(spark, SQ.BOUNDARY_REPORT, [1]).collect()}
    for season in (2025, 2026):
        rows = [r for r in marts.batter_season(m, d).collect() if r.season == season and r.balls_faced]
        boundaries = sum(4 * r.fours + 6 * r.sixes for r in rows)
        assert (got[season].batters, got[season].boundary_runs) == (len(rows), boundaries)
        assert isinstance(got[season].boundary_share, float)
        assert abs(got[season].boundary_share - boundaries / sum(r.runs for r in rows)) < 1e-9
    assert spark.table("matchups").count() == marts.matchups(d).count()


def test_zip_archive_loads_like_the_folder(spark, league, tmp_path):
    archive = tmp_path / "league.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for path, _, _, body in fx.listing_rows():
            z.writestr(f"nested/{path}", body)
        z.writestr("league_json/README.txt", "not a document")  # made up for the test
    listing = read_match_zip(spark, str(archive))
    t = load.load_tables(spark, listing, fx.aliases(spark), session.new_run_dir(spark, "test-zip"), folder=None)
    m, d = league
    assert sorted(map(tuple, t.matches.collect())) == sorted(map(tuple, m.collect()))
    assert sorted(map(tuple, t.deliveries.collect())) == sorted(map(tuple, d.collect()))


def test_incremental_ingest_keeps_latest_version_and_survives_restart(spark, tmp_path):
    rows = fx.listing_rows()
    revised = dict(fx.DOCUMENTS["1003"])
    revised = {**revised, "info": {**revised["info"], "venue": "Lake Oval, Old Town"}}
    later = fx.STAMP + timedelta(days=30)
    body = json.dumps(revised)
    rows.append(("league_json/revised/1003.json", later, len(body), body))
    rows.append(rows[0])  # the same file listed twice
    rows.append(("league_json/9999.json", fx.STAMP, 3, '{"i'))  # a truncated document, made up for the test
    src = tmp_path / "listing"
    os.makedirs(src)
    spark.createDataFrame(rows, fx.LISTING).coalesce(1).write.parquet(str(src / "match_files.parquet"))
    root = session.new_run_dir(spark, "test-ingest")
    stream = spark.readStream.schema(fx.LISTING).parquet(str(src / "match_files.parquet"))
    IN.run_match_ingest(stream, fx.aliases(spark), root, f"{root}/_checkpoint")
    first = sorted(map(tuple, IN.current_matches(spark, root).collect()))
    by_id = {r[0]: r for r in first}
    assert len(first) == 4 and by_id["1003"][3] == "Lake Oval"
    assert [r.path for r in IN.quarantined_files(spark, root).collect()] == ["league_json/9999.json"]
    stream = spark.readStream.schema(fx.LISTING).parquet(str(src / "match_files.parquet"))
    IN.run_match_ingest(stream, fx.aliases(spark), root, f"{root}/_checkpoint")
    assert sorted(map(tuple, IN.current_matches(spark, root).collect())) == first
    assert IN.current_deliveries(spark, root).count() == 14
    assert datetime(2026, 1, 1) < later


def test_latency_quantiles_within_rank_bounds(spark, data_dir):
    from crease.streaming.feed import feed_latency_quantiles

    path = data_dir / "sf0.01" / "ball_feed.parquet"
    if not path.exists():
        pytest.skip("sf0.01 feed is missing")
    feed = spark.read.parquet(str(path))
    got = {r.season: r for r in feed_latency_quantiles(feed).collect()}
    pdf = feed.select("event_id", "event_time", "received_at").toPandas()
    first = pdf.sort_values("received_at").drop_duplicates("event_id")
    first["delay"] = (first["received_at"] - first["event_time"]).dt.total_seconds()
    first["season"] = first["event_time"].dt.year
    for season, grp in first.groupby("season"):
        vals = sorted(grp["delay"])
        n = len(vals)
        row = got[season]
        assert row.messages == n

        def exact_q(p):
            return vals[max(math.ceil(p * n) - 1, 0)]

        for p, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert exact_q(max(p - 0.01, 0)) - 1e-6 <= value <= exact_q(min(p + 0.01, 1)) + 1e-6


def test_rolling_form_with_one_hot_batter(spark):
    from datetime import date

    # One made-up batter "hot" bats in 300 matches; "cold" bats in every tenth one.
    rows, matches = [], []
    for i in range(300):
        mid = f"r{i:03d}"
        matches.append((mid, 2000 + i // 100, date(2000 + i // 100, 1 + (i % 100) // 9, 1 + i % 9)))
        rows.append((mid, 1, 0, 1, "hot", "w", 0, 0, 1, 0, i % 7, i % 7))
        rows.append((mid, 1, 0, 2, "hot", "w", 1, 0, 0, 0, 0, 1))
        if i % 10 == 0:
            rows.append((mid, 2, 0, 1, "cold", "w", 0, 0, 1, 0, 4, 4))
    d = deliveries(spark, rows).withColumn("batter", F.col("batter_id"))
    m = spark.createDataFrame(matches, "match_id string, season int, date date")
    got = {
        (r.batter_id, r.match_id): (r.form_runs, r.form_balls, r.innings_in_form)
        for r in marts.rolling_batter_form(m, d, partitions=6).collect()
    }
    by_batter: dict = {}
    for mid, season, day in sorted(matches, key=lambda t: (t[2], t[0])):
        for r in rows:
            if r[0] == mid and r[3] == 1:
                by_batter.setdefault(r[4], []).append((mid, r[10], 1))
    for batter, seq in by_batter.items():
        for i, (mid, _, _) in enumerate(seq):
            tail = seq[max(0, i - 9) : i + 1]
            assert got[(batter, mid)] == (sum(t[1] for t in tail), sum(t[2] for t in tail), len(tail))


def test_export_rankings_writes_ordered_csv_with_ids_first(spark, tmp_path):
    from crease.plans import model as ER

    # Made-up rankings; the export sorts by the rate and puts the id column first.
    bat = spark.createDataFrame(
        [("Ann", "p2", 250, 60, 50.5, 9.5, 3.8), ("Bea", "p1", 300, 90, 70.0, 20.0, 6.7), ("Cy", "p3", 210, 40, 45.0, -5.0, -2.4)],
        "batter string, batter_id string, balls bigint, runs bigint, expected double, runs_above_exp double, per_100_balls double",
    )
    bowl = spark.createDataFrame(
        [("q1", "Dee", 220, 250, 260.0, 10.0, 4.5)],
        "bowler_id string, bowler string, balls bigint, runs bigint, expected double, runs_saved double, per_100_balls double",
    )
    out = {r.file: r.rows for r in ER.export_rankings(spark, bat, bowl, str(tmp_path)).collect()}
    assert out == {"batter_runs_above_expected.csv": 3, "bowler_runs_saved.csv": 1}
    lines = []
    for part in sorted((tmp_path / "batter_runs_above_expected.csv").glob("part-*.csv")):
        text = part.read_text().splitlines()
        lines += text[1:] if lines else text
    assert lines[0].split(",")[0] == "batter_id"
    assert [line.split(",")[0] for line in lines[1:]] == ["p1", "p2", "p3"]
