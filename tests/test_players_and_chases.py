"""League tables, name repairs, chases and player quality on hand-made rows."""

from __future__ import annotations

import json
import unicodedata
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from crease.operators.ingest import classify_documents
from crease.operators.players import player_id_repairs
from crease.operators.standings import season_standings
from crease.plans import jobs
from crease.plans.chase import chase_state, win_probability
from crease.plans.model import BoostingParams
from crease.plans.player_quality import earlier_rates, player_quality_runs_model

MATCH = "match_id string, season int, team1 string, team2 string, winner string"
INNINGS = "match_id string, innings int, batting_team string, runs_total int, is_legal int, is_wicket int"


def test_standings(spark):
    m = [("1", 2020, "A", "B", "A"), ("2", 2020, "B", "A", None), ("3", 2020, "C", None, "C"), ("4", 2020, "C", "D", "D"), ("5", 2021, "A", "B", "B")]
    d = [("1", 1, "A", 1, 1, 0)] * 60 + [("1", 2, "B", 1, 1, 1)] * 10 + [("1", 2, "B", 5, 0, 0)]
    d += [("2", 1, "B", 2, 1, 0)] * 6  # no second innings, so this match counts for no rate
    d += [("4", 1, "C", 1, 1, 0)] * 12 + [("4", 2, "D", 1, 1, 0)] * 12
    found = season_standings(spark.createDataFrame(m, MATCH), spark.createDataFrame(d, INNINGS)).collect()
    ahead = round(6 * 60 / 60 - 6 * 15 / 120, 3)
    assert {tuple(r) for r in found} == {
        (2020, "A", 2, 1, 0, 1, 3, ahead, 1), (2020, "D", 1, 1, 0, 0, 2, 0.0, 2), (2020, "C", 2, 1, 1, 0, 2, 0.0, 2),
        (2020, "B", 2, 0, 1, 1, 1, -ahead, 4), (2021, "B", 1, 1, 0, 0, 2, None, 1), (2021, "A", 1, 0, 1, 0, 0, None, 2),
    }


def document(names: list[str], people: dict[str, str] | None) -> str:
    """A made-up match in which every name bats one ball against the bowler Q."""
    balls = [{"batter": n, "bowler": "Q", "runs": {"batter": 0, "total": 0}} for n in names]
    info = {"dates": ["2020-01-01"], "teams": ["A", "B"], "registry": {"people": people}}
    return json.dumps({"info": info, "innings": [{"team": "A", "overs": [{"over": 0, "deliveries": balls}]}]})


def test_missed_names_find_their_ids(spark):
    apart = unicodedata.normalize("NFD", "José Núñez")
    bodies = {
        "1": document(["José Núñez", apart, " jOSÉ  núñez ", "Sam Roe", "Nobody"], {"José Núñez": "j1", "Q": "q"}),
        "2": document(["sam roe", "Al Fox", "al fox"], {"Sam Roe": "s1", "Al Fox": "f1", "AL FOX": "f2", "Q": "q"}),
        "3": document(["Al Fox", "José Núñez "], None),
    }
    docs = classify_documents(spark.createDataFrame([(f"{k}.json", v) for k, v in bodies.items()], "path string, body string"))
    assert docs.where("reason is not null").count() == 0
    assert {tuple(r) for r in player_id_repairs(docs).collect()} == {
        ("1", apart, 1, 1, "j1"), ("1", " jOSÉ  núñez ", 1, 1, "j1"), ("1", "Sam Roe", 1, 1, "s1"), ("1", "Nobody", 1, 0, None),
        ("2", "sam roe", 1, 1, "s1"), ("2", "al fox", 1, 2, None),
        ("3", "Al Fox", 1, 2, None), ("3", "José Núñez ", 1, 1, "j1"), ("3", "Q", 2, 1, "q"),
    }


def test_the_state_of_a_chase(spark):
    balls = "match_id string, innings int, batting_team string, over int, ball_in_over int, runs_total int, is_legal int, is_wicket int"
    d = [("1", 1, "A", 0, 1, 6, 1, 0), ("1", 1, "A", 0, 2, 1, 0, 0)]
    d += [("1", 2, "B", 0, 1, 1, 0, 1), ("1", 2, "B", 0, 2, 2, 1, 0), ("1", 2, "B", 1, 1, 4, 1, 1), ("1", 2, "B", 1, 2, 1, 1, 0)]
    d += [("2", 1, "A", 0, 1, 6, 1, 0), ("2", 2, "B", 0, 1, 1, 1, 0), ("3", 1, "A", 0, 1, 6, 1, 0)]
    m = [("1", 2020, "A", "B", "B"), ("2", 2020, "A", "B", None), ("3", 2020, "A", "B", "A")]
    state = chase_state(spark.createDataFrame(m, MATCH), spark.createDataFrame(d, balls))
    assert sorted(map(tuple, state.collect())) == [
        ("1", 0, 2, 2020, 7, 0, 1, True), ("1", 1, 1, 2020, 5, 1, 1, True), ("1", 1, 2, 2020, 1, 2, 2, True),
    ]
    assert {r.win_probability for r in win_probability(state, 2019).collect()} == {None}
    assert {r.win_probability for r in win_probability(state).collect()} == {1.0}


def test_probabilities_beat_the_share_of_wins(spark, data_dir):
    rows = jobs.win_probability(spark, str(data_dir / "sf0.01"), train_to=2022)
    same = rows.groupBy("needed", "balls_before", "wickets_down").agg(F.count_distinct("win_probability").alias("n"))
    assert same.agg(F.max("n")).first()[0] == 1
    share = rows.where("season <= 2022").agg(F.avg(F.col("won").cast("int"))).first()[0]
    y, p = F.col("won").cast("int"), F.col("win_probability")
    for r in rows.groupBy((F.col("season") <= 2022).alias("fitted")).agg(
        F.avg((y - p) ** 2).alias("model"), F.avg((y - share) ** 2).alias("constant"), F.min(p).alias("least"), F.max(p).alias("most")
    ).collect():
        assert r.model <= 0.8 * r.constant and 0 <= r.least <= r.most <= 1


STATE = "match_id string, innings int, ov int, ball_in_over int, season int, batter_id string, bowler_id string, runs_total int, runs_batter int, wickets_down int, balls_before int"


def test_rates_never_see_the_same_day(spark):
    days = {"1": date(2020, 1, 1), "2": date(2020, 1, 2), "3": date(2020, 1, 2), "4": date(2020, 1, 4)}
    runs = {"1": 6, "2": 1, "3": 2, "4": 0}
    m = spark.createDataFrame(list(days.items()), "match_id string, date date")
    balls = [(k, 1, 0, 1, 2020, "b", "w" if k != "4" else "new", r + 1, r, 0, 0) for k, r in runs.items()]
    found = {r.match_id: (r.batter_rate, r.bowler_rate) for r in earlier_rates(spark.createDataFrame(balls, STATE), m).collect()}
    assert found == {"1": (None, None), "2": (6.0, 7.0), "3": (6.0, 7.0), "4": (3.0, None)}


@pytest.mark.parametrize("train_to", [2020, 2000])
def test_good_batters_are_expected_to_score(spark, train_to):
    m = spark.createDataFrame([(str(i), date(2020, 1, 1) + timedelta(i)) for i in range(60)], "match_id string, date date")
    balls = [(str(i), 1, k // 6, k % 6, 2020 + i // 50, f"b{k % 2}", "w", 4 * (k % 2), 4 * (k % 2), 0, k // 2) for i in range(60) for k in range(40)]
    found = player_quality_runs_model(spark.createDataFrame(balls, STATE), m, train_to, BoostingParams(max_iter=20)).where("season = 2021")
    means = {r.runs_total: r.mean for r in found.groupBy("runs_total").agg(F.avg("prediction").alias("mean")).collect()}
    assert means == {0: None, 4: None} if train_to == 2000 else means[0] < 0.3 and means[4] > 3.7


def test_documents_are_decoded_once_for_name_repairs(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    bodies = [("1.json", document(["Sam Roe", "sam roe"], {"Sam Roe": "s1", "Q": "q"})), ("2.json", document(["SAM ROE"], None))]
    files = spark.createDataFrame(bodies, "path string, body string")
    found = player_id_repairs(classify_documents(files.mapInArrow(counted, files.schema)))
    assert {tuple(r) for r in found.collect()} == {("1", "sam roe", 1, 1, "s1"), ("2", "SAM ROE", 1, 1, "s1"), ("2", "Q", 1, 1, "q")}
    assert read.value == len(bodies)
