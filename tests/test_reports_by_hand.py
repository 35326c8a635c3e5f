"""Reports, rankings and checks on small hand-made marts."""

from __future__ import annotations

import pytest

from crease.operators import checks, reports
from crease.plans import model


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_phase_trend_and_innings_order(spark):
    stats = spark.createDataFrame(
        [(s, p, 6 * s, s, 1, 6.0) for s in (1, 2, 3, 4) for p in ("middle", "death")],
        "season int, phase string, runs int, legal_balls int, wickets int, run_rate double",
    )
    assert {r[:2] for r in rows(reports.phase_trend(stats, 2, 3))} == {(s, p) for s in (2, 3) for p in ("middle", "death")}
    assert rows(reports.phase_trend(stats.where("phase = 'death'"), 4)) == [(4, "death", 6.0, 24, 4, 1)]
    by_innings = spark.createDataFrame([(2, "death"), (1, "powerplay"), (2, "middle"), (1, "death")], "innings int, phase string")
    assert rows(reports.phase_by_innings(by_innings)) == [(1, "death"), (1, "powerplay"), (2, "death"), (2, "middle")]


def test_toss_reports(spark):
    impact = spark.createDataFrame([(3, 10, 5, 50.0), (1, 4, 1, 25.0), (2, 3, 1, 33.3)], "season int, matches int, toss_winner_won int, toss_win_pct double")
    assert rows(reports.toss_trend(impact, 2)) == [(2, 33.3), (3, 50.0)]
    stats = spark.createDataFrame(
        [(1, "bat", 1, 1), (2, "bat", 7, 1), (3, "bat", 1, 0), (3, "field", 3, 2), (2, None, 1, None)],
        "season int, toss_decision string, matches int, toss_winner_won int",
    )
    # The share comes from the sums (1 of 8), not from the shares of the seasons.
    assert set(rows(reports.toss_by_decision(stats, 2, 3))) == {("bat", 8, 1, 12.5), ("field", 3, 2, 66.7), (None, 1, None, None)}


def test_top_wicket_takers(spark):
    season = spark.createDataFrame(
        [("a", "Al", 1, 9, 10, 99), ("a", "Al", 2, 3, 10, 10), ("a", "Alan", 3, 2, 20, 21), ("b", "Bo", 2, 3, 30, 5), ("c", "Cy", 2, 8, 9, 9)],
        "bowler_id string, bowler string, season int, wickets int, legal_balls int, runs_conceded int",
    )
    assert rows(reports.top_wicket_takers(season, 2, 3, min_balls=10)) == [("Al", 3, 10, 6.0), ("Bo", 3, 30, 1.0), ("Alan", 2, 20, 6.3)]
    assert rows(reports.top_wicket_takers(season, 2, 3, min_balls=10, k=1, by_id=True)) == [("Al", 5, 30, 6.2)]


def test_top_runs_saved_and_matchup_search(spark):
    expected = spark.createDataFrame(
        [("b", "Bo", 1.5), ("a", "Al", 1.5), ("c", "Cy", None), ("d", "Di", 9.0)], "bowler_id string, bowler string, runs_saved double"
    ).selectExpr("*", "1 as balls", "1 as wickets", "1 as expected_wickets", "1 as wickets_above_expected", "1 as economy")
    assert [(r.bowler, r.runs_saved) for r in reports.top_runs_saved(expected, 3).collect()] == [("Di", 9.0), ("Al", 1.5), ("Bo", 1.5)]
    pairs = spark.createDataFrame([("José", "Al", 50), ("Bo", "JOSÉ", 20), ("Bo", "Al", 90), ("José", "Cy", 19)], "batter string, bowler string, balls int")
    assert rows(reports.search_matchups(pairs, name="^josé$")) == [("José", "Al", 50), ("Bo", "JOSÉ", 20)]
    assert rows(reports.search_matchups(pairs, name="josé", k=1)) == [("José", "Al", 50)]
    assert rows(reports.search_matchups(pairs, min_balls=60)) == [("Bo", "Al", 90)]


SCORED = "match_id string, innings int, ov int, ball_in_over int, batter_id string, bowler_id string, runs_total int, runs_batter int, exp_total double, exp_bat double"


def test_players_against_given_expectations(spark):
    balls = [("m", 1, 0, i, "a", "x", 2, 1, 1.25, 0.75) for i in range(3)] + [("m", 1, 1, i, "b", "x", 0, 0, 0.5, 0.625) for i in range(2)]
    balls += [("m", 1, 2, 0, "c", "y", 6, 6, 1.0, 1.0)]
    scored = spark.createDataFrame(balls, SCORED)
    names = [("a", "Al", "x", "Xi"), ("a", "Aaron", "x", "Xi"), ("b", "Bo", "x", "Xi"), ("c", "Cy", "y", "Yu")]
    state = spark.createDataFrame(names, "batter_id string, batter string, bowler_id string, bowler string")
    batters = model.batter_runs_above_expected(scored, state, min_balls=2)
    # 3 - 2.25 = 0.75 and 0 - 1.25 = -1.25 are ties, which go to the even digit; the rates use the rounded differences.
    assert rows(batters) == [("a", "Aaron", 3, 3, 2.25, 0.8, 26.7), ("b", "Bo", 2, 0, 1.25, -1.2, -60.0)]
    bowlers = model.bowler_runs_saved(scored, state, min_balls=1)
    assert rows(bowlers) == [("x", "Xi", 5, 6, 4.75, -1.2, -24.0), ("y", "Yu", 1, 6, 1.0, -5.0, -500.0)]
    assert rows(model.top_vs_expected(batters, bowlers, k=1)) == [("batters", 1, "Aaron", 3, 0.8, 26.7), ("bowlers", 1, "Xi", 5, -1.2, -24.0)]


def test_both_expectations_are_fitted_on_all_rows(spark):
    state = spark.createDataFrame(
        [(str(i), 1, i % 4, 1, 2020 + i % 3, "a", "x", 3 * (i % 4), i % 4, 0, i % 4) for i in range(400)],
        "match_id string, innings int, ov int, ball_in_over int, season int, batter_id string, bowler_id string, runs_total int, runs_batter int, wickets_down int, balls_before int",
    )
    scored = model.score_expected_runs(state, model.BoostingParams(max_iter=5)).collect()
    assert len(scored) == 400
    for column, label in (("exp_total", "runs_total"), ("exp_bat", "runs_batter")):
        assert sum(r[column] for r in scored) == pytest.approx(sum(r[label] for r in scored))
        assert all(abs(r[column] - r[label]) < 0.3 for r in scored)


MATCHES = "match_id string, season int, venue string, team1 string, team2 string, toss_winner string, winner string"


def test_every_match_check_can_fail(spark):
    good = [(str(i), 2020, "Oval", "A", "B", "A", None) for i in range(5)]
    fine = checks.match_checks(spark.createDataFrame(good, MATCHES), min_season_matches=5).first().asDict()
    assert fine.pop("total_matches") == 5 and set(fine.values()) == {0}
    bad = [("1", 2020, None, "A", "B", "C", "A"), ("1", 2020, "Old Quay, East", "A", "B", None, "C"), ("2", 2021, "old quay", "A", "B", "B", "D")]
    found = checks.match_checks(spark.createDataFrame(good + bad, MATCHES), min_season_matches=5).first().asDict()
    assert found == {
        "duplicate_matches": 3, "null_venue": 1, "stale_alias": 1, "toss_winner_not_team": 1, "winner_not_team": 2,
        "total_matches": 8, "small_seasons": 1,
    }


def test_every_key_check_can_fail(spark):
    m = spark.createDataFrame([("1",), ("1",), (None,), ("2",)], "match_id string")
    balls = [("1", 1, 0, 1), ("1", 1, 0, 1), ("1", 1, 0, 1), ("1", 1, None, 2), ("9", 1, 0, 1), ("2", 1, 0, 1)]
    found = checks.check_keys(m, spark.createDataFrame(balls, "match_id string, innings int, over int, ball_in_over int"))
    assert set(rows(found)) == {
        ("matches_null_key", 1, False), ("matches_repeated_key", 1, False), ("deliveries_null_key", 1, False),
        ("deliveries_repeated_key", 2, False), ("orphan_deliveries", 1, False),
    }


def test_repeated_balls_are_found_in_overs_of_any_length(spark):
    m = spark.createDataFrame([("a",)], "match_id string")
    balls = [("a", 1, 0, i) for i in range(1, 200)] + [("a", 1, 0, i) for i in (1, 65, 65, 129)] + [("a", 2, 0, 1), ("b", 1, 0, 1), ("b", 1, 0, 2)]
    d = spark.createDataFrame(balls, "match_id string, innings smallint, over smallint, ball_in_over smallint")
    found = {r.name: r.value for r in checks.check_keys(m, d).collect()}
    assert found["deliveries_repeated_key"] == 4 and found["orphan_deliveries"] == 2


def test_least_names_are_sought_among_spellings_not_balls(spark):
    state = spark.range(100).selectExpr("id % 2 AS bowler_id", "concat('n', id % 4) AS bowler")
    names = model._names(state, "bowler_id", "bowler")
    assert sorted(rows(names)) == [(0, "n0"), (1, "n1")]
    assert names._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
