"""The hand-made league loaded end to end and checked row by row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crease import session
from crease.operators import checks, ingest, marts, reports
from crease.plans import load, model
from tests import fixture as fx


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t)) if order is None else out


def same(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(y, float) or isinstance(x, float):
                assert x is not None and y is not None and math.isclose(x, y, abs_tol=5e-5), (a, e)
            elif isinstance(x, str) and isinstance(y, int):
                assert x == str(y), (a, e)
            else:
                assert x == y, (a, e)


def sort(t):
    return sorted(t, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def league(spark):
    target = session.new_run_dir(spark, "test-load")
    t = load.load_tables(spark, fx.listing(spark), fx.aliases(spark), target, on_bad="fail")
    return t.matches, t.deliveries


def test_raw_tables(league):
    m, d = league
    same(rows(m), sort(fx.RAW_MATCHES))
    same(rows(d), sort(fx.RAW_DELIVERIES))


@pytest.mark.parametrize(
    "name",
    [
        "batter_season",
        "bowler_season",
        "phase_stats",
        "toss_impact",
        "toss_stats",
        "venue_stats",
        "chase_stats",
    ],
)
def test_marts_with_matches(league, name):
    m, d = league
    fn = getattr(marts, name)
    df = fn(m) if name in ("toss_impact", "toss_stats", "chase_stats") else fn(m, d)
    same(rows(df), sort(fx.EXPECTED[name]))


@pytest.mark.parametrize("name", ["phase_innings_stats", "matchups", "matchups_vs_baseline"])
def test_marts_on_deliveries(league, name):
    _, d = league
    same(rows(getattr(marts, name)(d)), sort(fx.EXPECTED[name]))


def test_batter_overall_unrounded(league):
    _, d = league
    got = {r.batter_id: (r.overall_sr, r.dis_per_ball) for r in marts.batter_overall(d).collect()}
    for bid, sr, dis in fx.BATTER_OVERALL:
        if sr is None:
            assert got[bid] == (None, None)
        else:
            assert math.isclose(got[bid][0], sr, abs_tol=5e-5) and math.isclose(got[bid][1], dis, abs_tol=5e-5)
    assert got["b1"][0] == 1000 / 3  # unrounded, nearest double to the exact ratio


def test_bowler_vs_expected_half_away_from_zero(league):
    _, d = league
    same(rows(marts.bowler_vs_expected(d, min_balls=1)), sort(fx.EXPECTED["bowler_vs_expected_min1"]))
    assert marts.bowler_vs_expected(d).count() == 0


def test_pre_ball_state(league):
    m, d = league
    st = model.pre_ball_state(m, d).select("match_id", "innings", "ov", "ball_in_over", "wickets_down", "balls_before")
    same(rows(st), sort(fx.EXPECTED["pre_ball_state"]))


def test_evaluate_baselines(league):
    m, d = league
    st = model.pre_ball_state(m, d)
    train, test = model.season_split(st, 2025, 2026)
    # Feed the over-mean baseline as the "model" so every row is exact.
    ev = model.evaluate_models(train, model.over_mean_baseline(train, test))
    got = {r.model: r for r in ev.collect()}
    assert got["constant"].rmse == 1.7321 and got["constant"].r2 is None
    assert got["over_mean"].rmse == 1.7795 and got["over_mean"].r2 == -0.0962
    assert got["model"].rmse == 1.7795
    assert got["constant"].train_rows == 7 and got["constant"].test_rows == 3


def test_reports(league):
    m, d = league
    vr = reports.venue_report(marts.venue_stats(m, d), marts.chase_stats(m), min_matches=1)
    assert [r.venue for r in vr.collect()] == ["North Park"]
    by_name = reports.top_run_scorers(marts.batter_season(m, d), min_balls=1, k=25).collect()
    assert [(r.batter, r.runs) for r in by_name if r.batter.startswith("A ")] == [("A One", 10), ("A Uno", 1), ("A Two", 1)]
    by_id = reports.top_run_scorers(marts.batter_season(m, d), min_balls=1, by_id=True).collect()
    assert ("A One", 11) in [(r.batter, r.runs) for r in by_id]
    pivot = reports.phase_run_rate_pivot(marts.phase_stats(m, d)).orderBy("season").collect()
    assert [tuple(r) for r in pivot] == [(2025, 0.0, 18.0, 24.0), (2026, None, None, 12.0)]
    assert [r.season for r in reports.list_seasons(m).collect()] == [2025, 2026]


def test_checks_default_thresholds(league):
    m, d = league
    got = {r.name: (r.value, r.passed) for r in checks.data_checks(m, d).collect()}
    assert got["empty_matches"] == (1, False)
    assert got["small_seasons"] == (2, False)
    assert got["total_matches"] == (4, False)
    assert all(v == (0, True) for k, v in got.items() if k not in ("empty_matches", "small_seasons", "total_matches"))
    with pytest.raises(checks.ChecksFailed):
        checks.run_data_checks(m, d, raise_on_failure=True)
    assert all(r.passed for r in checks.check_keys(m, d).collect())


def test_keep_last_season(league):
    m, d = league
    km, kd = ingest.keep_last_seasons(m, d, 1)
    assert sorted(r.match_id for r in km.collect()) == ["1002", "1003", "1004"]
    assert kd.count() == 4
    summary = ingest.load_summary(km, kd, 1).collect()[0]
    assert tuple(summary) == (3, 4, 2026, 2026)


def test_super_over_first_numbers_later_innings(spark):
    docs = {k: v for k, v in fx.DOCUMENTS.items() if k == "1002"}
    doc = dict(docs["1002"])
    inns = doc["innings"]
    doc = {**doc, "innings": [inns[2], inns[0], inns[1]]}
    parsed = ingest.classify_documents(fx.listing(spark, {"1002": doc}))
    d = ingest.flatten_deliveries(parsed)
    assert sorted(r.innings for r in d.collect()) == [2, 3]


def test_zero_wides_still_wide(spark):
    doc = {
        "info": {"dates": ["2026-01-01"], "teams": ["X", "Y"]},
        "innings": [{"team": "X", "overs": [{"over": 0, "deliveries": [
            {"batter": "p", "bowler": "q", "runs": {"batter": 0, "total": 0}, "extras": {"wides": 0}}]}]}],
    }
    d = ingest.flatten_deliveries(ingest.classify_documents(fx.listing(spark, {"9": doc})))
    r = d.collect()[0]
    assert (r.is_wide, r.is_legal) == (1, 0)


def test_file_stem_keeps_inner_dots_and_plus(spark):
    df = spark.createDataFrame([("league_json/a b+c.v1.json",)], "path string")
    from crease.functions.columns import file_stem

    assert df.select(file_stem("path")).first()[0] == "a b+c.v1"


def test_bad_documents_are_rejected_and_strict_load_keeps_old_tables(spark):
    target = session.new_run_dir(spark, "test-load")
    good = load.load_tables(spark, fx.listing(spark), fx.aliases(spark), target)
    before = good.version
    truncated = '{"info": {"dates": ["2026-01-01"], "teams": ["X", "Y"]'
    no_runs = (
        '{"info": {"dates": ["2026-01-01"], "teams": ["X", "Y"]}, "innings": [{"team": "X", "overs": '
        '[{"over": 0, "deliveries": [{"batter": "p", "bowler": "q"}]}]}]}'
    )
    extra = [
        ("league_json/2001.json", truncated),
        ("league_json/2002.json", no_runs),
        ("league_json/2003_copy.json", ""),
        ("league_json/._2004.json", "\x00\x05\x16\x07Mac OS X"),
        ("league_json/README.txt", "not a document"),
        ("league_json/revised/2005.json", truncated),
    ]
    bad_listing = fx.listing(spark, extra=extra)
    rejected = {r.path: (r.match_id, r.reason) for r in ingest.reject_bad_match_files(bad_listing).collect()}
    assert rejected == {
        "league_json/2001.json": ("2001", "invalid_json"),
        "league_json/2002.json": ("2002", "missing_field"),
        "league_json/2003_copy.json": ("2003_copy", "invalid_json"),
        "league_json/._2004.json": ("._2004", "invalid_json"),
        "league_json/revised/2005.json": ("2005", "invalid_json"),
    }
    with pytest.raises(load.LoadError):
        load.load_tables(spark, bad_listing, fx.aliases(spark), target, on_bad="fail")
    assert load.current_tables(spark, target).version == before
    assert load.current_tables(spark, target).matches.count() == 4
    quarantined = load.load_tables(spark, bad_listing, fx.aliases(spark), target, on_bad="quarantine")
    assert quarantined.matches.count() == 4
    assert quarantined.quarantine.count() == 4  # the revised/ copy is not in the folder itself


def test_repeated_listing_rows_load_once(spark):
    rows = fx.listing_rows()
    doubled = spark.createDataFrame(rows + rows[:2], fx.LISTING)
    target = session.new_run_dir(spark, "test-load")
    t = load.load_tables(spark, doubled, fx.aliases(spark), target)
    assert t.matches.count() == 4 and t.deliveries.count() == 14


def test_results_do_not_depend_on_partitioning(league):
    m, d = league
    a = rows(marts.batter_season(m, d))
    b = rows(marts.batter_season(m.repartition(3), d.repartition(5, F.col("batter_id"))))
    assert a == b


def test_deliveries_are_flattened_in_one_compiled_step(spark):
    docs = ingest.classify_documents(fx.listing(spark, fx.DOCUMENTS)).localCheckpoint()
    plan = ingest.flatten_deliveries(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan  # Spark can't compile a step that has one


def test_only_dismissals_of_a_known_kind_are_credited(spark):
    kinds = {"bowled": [["bowled"], ["run out", "caught"]], "none": [["run out"], ["retired hurt", None], [None], [], None]}
    data = [(name, k if k is None else [(x,) for x in k]) for name, ks in kinds.items() for k in ks]
    df = spark.createDataFrame(data, "name string, wickets array<struct<kind string>>")
    from crease.functions.columns import bowler_credited

    got = df.select("name", bowler_credited(df["wickets"])).collect()
    assert [credited for _, credited in got] == [name == "bowled" for name, _ in got]
