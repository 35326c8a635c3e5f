"""Live matches between two loads, archives read by member, and projected totals."""

from __future__ import annotations

import zipfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from crease import session
from crease.plans import daily, load
from crease.plans.projection import first_innings, project_totals
from crease.schemas import FEED, MATCHES, VENUE_ALIASES
from crease.sources.files import read_match_zip

from . import fixture as fx


def ball(match: str, innings: int, over: int, number: int, runs: int, **more) -> dict:
    """A made-up feed message."""
    time = datetime(2031, 1, 1, 23, 50 + over, number, tzinfo=timezone.utc)
    row = dict(event_id=number, match_id=match, innings=innings, over=over, ball=number, batter="a", bowler="b", venue="Old")
    return row | dict(runs_batter=runs, runs_extras=0, runs_total=runs, batting_team=f"T{innings}", event_time=time) | more


def test_live_matches_count_until_their_document_is_loaded(spark, monkeypatch):
    base = load.load_tables(spark, fx.listing(spark), fx.aliases(spark), session.new_run_dir(spark, "test-base"))
    known = base.matches.first().match_id
    feed = [ball("live", 1, 0, 1, 4), ball("live", 1, 9, 2, 1, venue=None), ball("live", 2, 0, 1, 6), ball(known, 1, 0, 1, 6)]
    feed += [ball("live", 3, 0, 1, 6, super_over=True), ball("tied", 3, 0, 1, 6, super_over=True), ball("short", 2, 9, 1, 0)]
    current = spark.createDataFrame(feed, FEED)
    aliases = spark.createDataFrame([("Old", "New")], VENUE_ALIASES)
    target = session.new_run_dir(spark, "test-daily")

    found = {r.match_id: r for r in daily.add_live_matches(spark, base, current, aliases, target).collect()}
    assert {k for k, r in found.items() if r.source == "feed"} == {"live", "short"}
    assert tuple(found["live"]) == ("live", "feed", 2031, date(2031, 1, 1), "New", "T1", "T2", None, 3, 11)
    assert tuple(found["short"])[5:] == (None, "T2", None, 1, 0)
    assert sum(r.deliveries for r in found.values()) == base.deliveries.count() + 4
    tables = load.current_tables(spark, target)
    assert load.named_tables(tables)["batter_season"].where("season = 2031").agg(F.sum("runs")).first()[0] == 11

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(load, "store_marts", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        daily.add_live_matches(spark, base, current.limit(0), aliases, target)
    assert load.current_tables(spark, target).version == tables.version

    document = spark.createDataFrame([{"match_id": "live", "season": 2031}], MATCHES)
    assert {r.match_id for r in daily.live_matches(current, base.matches.union(document), None).collect()} == {"short"}


def test_archives_are_read_member_by_member(spark, tmp_path):
    bodies = {f"a/{i}.json": f'{{"n": "é{i}"}}' * 50 for i in range(6)}
    for k in range(2):
        with zipfile.ZipFile(tmp_path / f"{k}.zip", "w") as archive:
            for i, (name, body) in enumerate(bodies.items()):
                if i % 2 == k:
                    archive.writestr(name, body, [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2][i // 2])
    (tmp_path / "notes.txt").write_text("no archive")
    found = {r.path: r.body for r in read_match_zip(spark, str(tmp_path)).collect()}
    # Members that are packed in another way are listed without a body, so a load reports them.
    assert found == bodies | {"a/4.json": None, "a/5.json": None}

    data = bytearray((tmp_path / "0.zip").read_bytes())
    data[60] ^= 0xFF  # deliberate damage inside the first member
    (tmp_path / "damaged").write_bytes(data)
    damaged = read_match_zip(spark, str(tmp_path / "damaged")).where("body is null").collect()
    assert {r.path for r in damaged} == {"a/0.json", "a/4.json"}


BALLS = "match_id string, innings int, over int, ball_in_over int, runs_total int, is_legal int, is_wicket int"


def test_projection_finds_planted_totals(spark):
    # Every innings scores at a steady rate of its own, from one to three runs a ball.
    balls = [(str(i), 1, k // 6, k % 6 + 1, 1 + i % 3, 1, 0) for i in range(30) for k in range(120)]
    balls += [("0", 1, 0, 0, 5, 0, 1), ("0", 2, 0, 1, 6, 1, 0)]
    m = spark.createDataFrame([(str(i), 2020 + i // 20) for i in range(30)], "match_id string, season int")
    state = first_innings(m, spark.createDataFrame(balls, BALLS))
    assert state.count() == 30 * 120
    first = state.where("match_id = '0' and over = 0 and ball_in_over = 1").first()
    assert (first.runs_before, first.balls_before, first.wickets_down, first.total) == (5, 0, 1, 125)

    rows = project_totals(state, 2020)
    assert rows.where("not (runs_before <= low and low <= projected and projected <= high)").count() == 0
    error = rows.where("season = 2021 and over >= 10").agg(F.avg(F.abs(F.col("total") - F.col("projected")))).first()[0]
    assert error < 15  # always saying the median is 80 off
    assert {r.projected for r in project_totals(state, 2000).collect()} == {None}
