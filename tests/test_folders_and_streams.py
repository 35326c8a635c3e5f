"""Tables stored as part files, streams that resume, and real folders of documents."""

from __future__ import annotations

import shutil
import time

import pytest
from pyspark.sql import functions as F

from crease import session
from crease.operators import checks, marts
from crease.operators.ingest import classify_documents
from crease.operators.ratings import team_elo_ratings_by_season
from crease.plans import jobs, live, load, model
from crease.plans.sql import mart_frames
from crease.schemas import FEED
from crease.sources.files import read_match_folder

from . import fixture as fx
from .test_feed_stream import message


def _rows(df):
    return sorted(map(str, df.collect()))


def test_feed_of_part_files_is_read_and_resumed(spark, tmp_path, monkeypatch):
    work = tmp_path / "work"
    monkeypatch.setattr(session, "work_root", lambda _: str(work))
    first = [message(i, i // 6, i % 6 + 1, i, i) for i in range(1, 13)]
    more = [message(20, 2, 3, 20, 21), message(21, 0, 2, 1, 22, runs=4, revision=2)]
    table = f"{tmp_path}/ball_feed.parquet"
    spark.createDataFrame(first, FEED).repartition(3).write.parquet(table)
    assert live.feed_current_deliveries(spark, str(tmp_path)).count() == 12
    assert live.live_innings_score(spark, str(tmp_path)).first().runs == 12
    spark.createDataFrame(more, FEED).coalesce(1).write.mode("append").parquet(table)
    score = live.live_innings_score(spark, str(tmp_path)).first()
    assert (score.runs, score.legal_balls) == (16, 13)
    batches = spark.read.parquet(f"{live._feed_root(spark, str(tmp_path))}/current/table")
    assert [r["count"] for r in batches.groupBy("batch_id").count().orderBy("batch_id").collect()] == [12, 2]
    one = tmp_path / "one"
    one.mkdir()
    spark.createDataFrame(first + more, FEED).coalesce(1).write.parquet(f"{one}/parts")
    shutil.copy(next((one / "parts").glob("part-*.parquet")), one / "ball_feed.parquet")
    for job in (live.feed_current_deliveries, live.feed_distinct_messages, live.live_over_summary, live.live_partnerships):
        assert _rows(job(spark, str(tmp_path))) == _rows(job(spark, str(one)))


NAMES = ("_5.json", "._6.json", "a%20b.json", "100%.json", "a b+c.json", "7.json")


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folder_files_load_under_their_names(spark, tmp_path, scheme):
    body = next(b for p, _, _, b in fx.listing_rows() if p.endswith(".json") and b.startswith("{"))
    folder = tmp_path / "league_json"
    (folder / "revised").mkdir(parents=True)
    for name in (*NAMES, "revised/8.json", "README.txt"):
        (folder / name).write_text(body, encoding="utf-8")
    root, target = f"{scheme}{folder}", f"{tmp_path}/tables"
    tables = load.load_match_folder(spark, root, fx.aliases(spark), target)
    assert {r.match_id for r in tables.matches.collect()} == {n[:-5] for n in NAMES}
    assert {r.match_id for r in tables.deliveries.collect()} == {n[:-5] for n in NAMES}
    assert {r.path for r in read_match_folder(spark, root).collect()} == {f"league_json/{n}" for n in (*NAMES, "revised/8.json", "README.txt")}
    (folder / "9.json").write_bytes(body.encode() + b"\xff")  # deliberately broken
    with pytest.raises(load.LoadError, match="9.json"):
        load.load_match_folder(spark, root, fx.aliases(spark), target)
    assert load.current_tables(spark, target).version == tables.version


def test_refresh_changes_all_names_together_or_none(spark, tmp_path):
    def league(body=F.col("body")):
        fx.listing(spark).withColumn("body", body).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/match_files.parquet")

    fx.aliases(spark).write.parquet(f"{tmp_path}/venue_aliases.parquet")
    league()
    folder = str(tmp_path)
    found = {r.name: r.rows for r in jobs.weekly_refresh(spark, folder, on_bad="fail").collect()}
    assert {r.name for r in jobs.register_marts(spark, folder).collect()} == found.keys() and len(found) == 14
    assert (found["raw_matches"], found["raw_deliveries"], found["batter_season"]) == (4, 14, jobs.batter_season(spark, folder).count())
    before = {n: _rows(df) for n, df in load.named_tables(jobs.stored_tables(spark, folder)).items()}
    assert before == {n: _rows(df) for n, df in mart_frames(*jobs.tables(spark, folder)).items()}
    league(F.when(F.col("path").endswith("1004.json"), F.lit("{")).otherwise(F.col("body")))
    for job in (jobs.weekly_refresh, jobs.load_matches, jobs.load_deliveries):
        with pytest.raises(load.LoadError, match="1004.json"):
            job(spark, folder, on_bad="fail").collect()
    assert {n: _rows(df) for n, df in load.named_tables(jobs.stored_tables(spark, folder)).items()} == before
    with pytest.raises(checks.ChecksFailed):
        jobs.weekly_refresh(spark, folder, fail_on_check=True)
    after = load.named_tables(jobs.stored_tables(spark, folder))
    assert after["raw_matches"].count() == 3 and _rows(after["toss_impact"]) != before["toss_impact"]


def test_the_last_of_two_quick_loads_is_read(spark, monkeypatch):
    target = session.new_run_dir(spark, "test-quick")
    stamps = iter(["20260101T000000-zz", "20260101T000000-aa"])
    monkeypatch.setattr(session, "new_run_dir", lambda *_: next(stamps))
    load.load_tables(spark, fx.listing(spark), fx.aliases(spark), target)
    load.load_tables(spark, fx.listing(spark), fx.aliases(spark), target, last_seasons=1)
    assert load.current_tables(spark, target).version.endswith("-aa")


def test_replaced_files_are_read_anew(spark, tmp_path):
    def replace(name, df):
        parts = tmp_path / f"parts-{name}-{time.time_ns()}"
        df.coalesce(1).write.parquet(str(parts))
        shutil.copy(next(parts.glob("part-*.parquet")), tmp_path / f"{name}.parquet")

    replace("venue_aliases", fx.aliases(spark))
    replace("match_files", fx.listing(spark))
    replace("ball_feed", spark.createDataFrame([message(i, 0, i, i, i) for i in range(1, 5)], FEED))
    scores = (live.feed_current_deliveries, live.feed_distinct_messages, live.windowed_run_rate, live.live_over_summary)
    old = [_rows(job(spark, str(tmp_path))) for job in (*scores, jobs.incremental_match_ingest)]
    replace("match_files", fx.listing(spark).where(~F.col("path").endswith("1004.json")))
    replace("ball_feed", spark.createDataFrame([message(i, 7, i, i, i) for i in range(1, 4)], FEED))
    assert jobs.incremental_match_ingest(spark, str(tmp_path)).count() == 3
    new = [job(spark, str(tmp_path)) for job in scores]
    assert new[0].count() == new[1].count() == 3
    assert all(_rows(n) != o for n, o in zip(new, old))


def test_only_one_json_object_is_a_document(spark):
    body = next(b for p, _, _, b in fx.listing_rows() if p.endswith(".json") and b.startswith("{"))
    # Deliberately broken copies of a document.
    bodies = {
        "good": body, "spaces": f" \n{body}\n", "trailing": body + " trailing", "two": body + body, "comma": f"{body},{body}",
        "array": f"[{body}]", "empty": "", "number": "5", "cut": body[:-5], "null": None,
        "toss": body.replace('"info": {', '"info": {"toss": "text", ', 1).replace('"info":{', '"info":{"toss":"text",', 1),
    }
    files = spark.createDataFrame([(f"{k}.json", v) for k, v in bodies.items()], "path string, body string")
    good = {r.match_id for r in classify_documents(files).where("reason is null").collect()}
    assert good == {"good", "spaces", "toss"}


def test_strict_load_keeps_the_old_tables(spark):
    target = session.new_run_dir(spark, "test-strict")
    before = load.load_tables(spark, fx.listing(spark), fx.aliases(spark), target)
    bad = fx.listing(spark).withColumn("body", F.concat("body", F.lit("x")))
    with pytest.raises(load.LoadError):
        load.load_tables(spark, bad, fx.aliases(spark), target)
    assert load.current_tables(spark, target).version == before.version


SPELLS = "match_id string, innings int, over int, bowler_id string, bowler string, is_legal int, runs_total int, is_bowler_wicket int"


def test_spells_end_after_two_overs_without_the_bowler(spark):
    overs = [(0, "a"), (1, "b"), (2, "a"), (3, "b"), (4, "a"), (4, "b"), (7, "a"), (12, "a")]
    balls = [("m", 1, over, who, who.upper(), 1, 2, int(k == 0 and over == 2)) for over, who in overs for k in range(6)]
    found = marts.bowler_spells(spark.createDataFrame(balls, SPELLS)).orderBy("bowler_id", "spell").collect()
    assert [(r.bowler_id, r.spell, r.first_over, r.last_over, r.overs, r.runs, r.wickets) for r in found] == [
        ("a", 1, 0, 4, 3, 36, 1), ("a", 2, 7, 7, 1, 12, 0), ("a", 3, 12, 12, 1, 12, 0), ("b", 1, 1, 4, 3, 36, 0),
    ]


def test_ratings_start_anew_each_season(spark):
    rows = [("2", 2020, "2020-01-02", "A", "B", "B"), ("1", 2020, "2020-01-01", "A", "B", "A"), ("3", 2021, "2021-01-01", "A", "B", "A")]
    rows += [("4", 2021, "2021-01-02", "A", "B", None), ("5", 2021, "2021-01-03", "A", "A", "A"), ("6", 2021, "2021-01-04", None, "B", "B")]
    m = spark.createDataFrame(rows, "match_id string, season int, date string, team1 string, team2 string, winner string")
    found = {(r.season, r.team): (r.matches, r.wins, round(r.rating, 4), round(r.peak_rating, 4)) for r in team_elo_ratings_by_season(m).collect()}
    second = 20 * (1 - 1 / (1 + 10 ** (20 / 400)))
    assert found == {
        (2020, "A"): (2, 1, round(1510 - second, 4), 1510.0), (2020, "B"): (2, 1, round(1490 + second, 4), round(1490 + second, 4)),
        (2021, "A"): (1, 1, 1510.0, 1510.0), (2021, "B"): (1, 0, 1490.0, 1490.0),
    }


def test_every_delivery_check_can_fail(spark):
    m = spark.createDataFrame([("a",), ("empty",)], "match_id string")
    columns = "match_id string, innings int, batter_id string, bowler_id string, is_legal int"
    balls = [("a", 1, "x", "y", 1)] * 4 + [("a", 3, "x", "y", 1)] * 9 + [("a", 2, None, "y", 1), ("lost", 1, "x", None, 0)]
    row = checks.delivery_checks(m, spark.createDataFrame(balls, columns), max_balls=3).first()
    assert row.asDict() == {"orphan_deliveries": 1, "empty_matches": 1, "null_player_ids": 2, "long_innings": 1}


def test_model_learns_a_planted_signal_from_all_rows(spark):
    rows = spark.range(6000).select(
        (F.col("id") % 2 + 1).alias("innings"), (F.col("id") % 20).alias("ov"), F.lit(0).alias("wickets_down"),
        (F.col("id") % 7).alias("balls_before"), (F.col("id") % 20 / 10 + F.col("id") % 2).alias("runs_total"),
    )
    params = model.BoostingParams(max_iter=60)
    fitted = model.fit_expected_runs(rows, "runs_total", params)
    assert fitted.getNumTrees == 60
    error = model.predict(fitted, rows).agg(F.sqrt(F.avg((F.col("runs_total") - F.col("prediction")) ** 2))).first()[0]
    assert error < 0.15


def test_equal_states_are_scored_once(spark):
    columns = "innings int, ov int, wickets_down int, balls_before int, runs_total int, runs_batter int"
    rows = [(1, i % 3, 0, i % 2, i % 4, i % 2) for i in range(60)] + [(1, None, 0, 1, 2, 1)] * 2
    state = spark.createDataFrame(rows, columns).selectExpr("'m' match_id", "1S ball_in_over", "'x' batter_id", "'y' bowler_id", "*")
    fitted = model.fit_expected_runs(state.where("ov is not null"), "runs_total", model.BoostingParams(max_iter=3))
    scored = model.score_expected_runs(state, total_model=fitted, bat_model=fitted)
    expected = model.predict(fitted, state, "exp_total").withColumn("exp_bat", F.col("exp_total")).select(*scored.columns)
    assert _rows(scored) == _rows(expected)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("UDF") < plan.index("Aggregate")


def test_job_options_change_the_result(spark, tmp_path, monkeypatch):
    fx.listing(spark).coalesce(2).write.parquet(f"{tmp_path}/match_files.parquet")
    fx.aliases(spark).write.parquet(f"{tmp_path}/venue_aliases.parquet")
    folder = str(tmp_path)
    assert jobs.load_matches(spark, folder, last_seasons=1).count() < jobs.load_matches(spark, folder).count()
    for job in (jobs.phase_trend, jobs.phase_run_rate_pivot, jobs.toss_trend, jobs.toss_by_decision):
        assert _rows(job(spark, folder, lo=2026)) != _rows(job(spark, folder))
    plan = jobs.top_run_scorers(spark, folder, lo=2026, hi=2026)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(match_season" in plan
    assert jobs.bowler_vs_expected(spark, folder, min_balls=1).count() > jobs.bowler_vs_expected(spark, folder).count()
    assert jobs.top_runs_saved(spark, folder, min_balls=1, k=1).count() == 1
    with pytest.raises(checks.ChecksFailed):
        jobs.run_data_checks(spark, folder, raise_on_failure=True)
    assert jobs.incremental_match_ingest(spark, folder).count() > 0
