"""Marts kept up to date batch by batch against marts built anew. All matches are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from crease.plans.sql import mart_frames
from crease.schemas import DELIVERY_COLUMNS, LISTING, MATCH_COLUMNS
from crease.streaming.ingest import classify_batch, split_batch
from crease.streaming.marts import apply_batch, current_marts, player_totals, run_incremental_marts

PEOPLE = {f"P {c}": c.lower() for c in "ABCDEFGH"}
#: Two ways to write one player.
PEOPLE["Q A"] = "a"


def document(rng: random.Random) -> str:
    def ball():
        runs = rng.choice([0, 1, 4, 6])
        made = {"batter": rng.choice(list(PEOPLE)), "bowler": rng.choice(list(PEOPLE)), "runs": {"batter": runs, "total": runs}}
        if rng.random() < 0.2:
            made |= {"runs": {"batter": 0, "total": 1}, "extras": {"wides": 1}}
        if rng.random() < 0.2:
            made["wickets"] = [{"kind": rng.choice(["bowled", "run out"])}]
        return made

    overs = [{"over": o, "deliveries": [ball() for _ in range(3)]} for o in (0, 7, 16)]
    info = {
        "dates": [f"{rng.choice([2024, 2025])}-05-01"],
        "teams": ["Ash", "Birch"],
        "outcome": rng.choice([{"winner": "Ash"}, {"winner": "Birch"}, {"result": "tie"}]),
        "registry": {"people": PEOPLE},
    }
    if rng.random() < 0.8:
        info["venue"] = rng.choice(["North Park", "Lake Oval"])
    if rng.random() < 0.8:
        info["toss"] = {"winner": rng.choice(["Ash", "Birch"]), "decision": rng.choice(["bat", "field"])}
    return json.dumps({"info": info, "innings": [{"team": t, "overs": overs} for t in ("Ash", "Birch")[: rng.choice([0, 1, 2, 2])]]})


def file(rng: random.Random, match: int, age: int, body: str | None = None) -> tuple:
    path = f"league_json/{'revised/' * (age > 0)}{match}.json"
    body = document(rng) if body is None else body
    return path, datetime(2026, 1, 1) + timedelta(days=age), len(body), body


def rows(marts: dict) -> dict:
    return {name: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for name, df in marts.items()}


def rebuilt(spark, files: list[tuple]) -> dict:
    _, m, d = split_batch(classify_batch(spark.createDataFrame(files, LISTING)), None)
    frames = mart_frames(m.select(*MATCH_COLUMNS).cache(), d.select(*DELIVERY_COLUMNS).cache())
    return rows({name: df for name, df in frames.items() if not name.startswith("raw_")})


def test_batches_in_any_order_equal_a_rebuild(spark, tmp_path):
    rng = random.Random(1)
    files = [file(rng, match, age) for match in range(6) for age in range(rng.choice([1, 2, 3]))]
    files += [file(rng, 90, 0, "{"), file(rng, 2, 9, "")]
    files += rng.sample(files, 4)
    rng.shuffle(files)
    for i in range(3):
        apply_batch(spark.createDataFrame(files[i::3], LISTING), i, None, str(tmp_path))
        if i != 1:
            seen = [f for j in range(i + 1) for f in files[j::3]]
            assert rows(current_marts(spark, str(tmp_path))) == rebuilt(spark, seen)
    before = rows(current_marts(spark, str(tmp_path)))
    apply_batch(spark.createDataFrame(files[2::3], LISTING), 2, None, str(tmp_path))
    assert rows(current_marts(spark, str(tmp_path))) == before


def test_a_revision_takes_its_players_and_names_back(spark, tmp_path):
    def match(batter: str) -> str:
        ball = {"batter": batter, "bowler": "P B", "runs": {"batter": 4, "total": 4}}
        info = {"dates": ["2025-05-01"], "teams": ["Ash", "Birch"], "registry": {"people": PEOPLE}}
        return json.dumps({"info": info, "innings": [{"team": "Ash", "overs": [{"over": 0, "deliveries": [ball]}]}]})

    table, root = str(tmp_path / "listing"), str(tmp_path / "marts")

    def arrive(*files: tuple) -> list[tuple]:
        spark.createDataFrame([(*f[:2], len(f[2]), f[2]) for f in files], LISTING).coalesce(1).write.mode("append").parquet(table)
        stream = spark.readStream.schema(LISTING).parquet(table)
        run_incremental_marts(stream, None, root, str(tmp_path / "checkpoint"))
        found = player_totals(current_marts(spark, root)).where("mart = 'batter_season'").collect()
        return sorted((r.subject, r.name, r.runs, r.balls) for r in found)

    day = datetime(2026, 1, 1)
    first = arrive(("league_json/1.json", day, match("P A")), ("league_json/2.json", day, match("Q A")), ("league_json/3.json", day, match("P C")))
    assert first == [("a", "P A", 8, 2), ("c", "P C", 4, 1)]
    later = arrive(("league_json/revised/1.json", day + timedelta(1), match("P D")), ("league_json/revised/3.json", day + timedelta(1), match("P D")))
    assert later == [("a", "Q A", 4, 1), ("d", "P D", 8, 2)]
    # An older version that comes late changes nothing.
    assert arrive(("league_json/old/1.json", day - timedelta(1), match("P H"))) == later
