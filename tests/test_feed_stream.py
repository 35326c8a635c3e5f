"""The event-time window job across several micro-batches, with a late message."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

from crease import session
from crease.schemas import FEED
from crease.streaming import feed as FD

T0 = datetime(2024, 4, 1, 14, 0, 0)


def message(event_id, over, ball, minutes, received_minutes, runs=1, wide=False, revision=1):
    """One feed message of an invented match 'M1'."""
    extras = {"wides": 1, "noballs": None, "byes": None, "legbyes": None, "penalty": None} if wide else None
    extra_runs = 1 if wide else 0
    return (
        event_id, "M1", "Ground", 1, False, "Team A", over, ball, "Bat", "b1", "Bowl", "w1", "Other",
        runs, extra_runs, runs + extra_runs, extras, [], revision,
        T0 + timedelta(minutes=minutes), T0 + timedelta(minutes=received_minutes),
    )


def write_file(spark, rows, folder, name):
    tmp = f"{folder}/_{name}"
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    os.rename(part, f"{folder}/{name}.parquet")


def test_windows_exact_without_late_messages_and_stable_on_restart(spark, tmp_path):
    src = tmp_path / "feed"
    os.makedirs(src)
    first = [message(i, i // 6, i % 6 + 1, 2 * i, 2 * i) for i in range(1, 16)]
    first.append(message(100, 1, 3, 16, 17, runs=4, revision=2))  # a correction of event 8
    write_file(spark, first, str(src), "a")
    # Arrives after the watermark passed 14:20: event time 14:02, received at 14:45.
    late = message(200, 0, 9, 2, 45, runs=6)
    on_time = message(201, 3, 1, 40, 41, runs=2, wide=True)
    write_file(spark, [late, on_time], str(src), "b")

    root = session.new_run_dir(spark, "test-windows")

    def run():
        stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(str(src))
        FD.maintain_windowed_run_rate(stream, f"{root}/table", f"{root}/_checkpoint")
        return {
            r.window_start: (r.runs, r.legal_balls, r.wickets)
            for r in FD.window_totals(spark.read.parquet(f"{root}/table")).collect()
        }

    got = run()
    # Exact totals without the late message; the correction (revision 2) replaces event 9.
    exact: dict = {}
    msgs = first + [on_time]
    best = {}
    for m in msgs:
        key = (m[6], m[7])
        if key not in best or m[18] > best[key][18]:
            best[key] = m
    for m in best.values():
        start = m[19].replace(minute=m[19].minute - m[19].minute % 5, second=0)
        runs, legal, wk = exact.get(start, (0, 0, 0))
        exact[start] = (runs + m[15], legal + (0 if m[16] else 1), wk)
    late_window = T0
    for start, totals in exact.items():
        if start != late_window:
            assert got[start] == totals
    with_late = (exact[late_window][0] + 6, exact[late_window][1] + 1, 0)
    assert got[late_window] in (exact[late_window], with_late)
    assert run() == got


def test_one_batch_is_its_own_snapshot_and_later_ones_are_merged(spark, tmp_path):
    src = tmp_path / "feed"
    os.makedirs(src)
    root = session.new_run_dir(spark, "test-current")

    def run():
        stream = spark.readStream.schema(FEED).parquet(str(src))
        FD.maintain_current_deliveries(spark, stream, f"{root}/table", f"{root}/bad", f"{root}/_checkpoint")
        path = FD.compact_current(spark, f"{root}/table", f"{root}/snapshots")
        return path, {(r.over, r.ball, r.event_id, r.runs_total) for r in spark.read.parquet(path).collect()}

    write_file(spark, [message(1, 0, 1, 0, 0), message(1, 0, 1, 0, 0), message(2, 0, 1, 0, 3, runs=4, revision=2)], str(src), "a")
    path, rows = run()
    assert rows == {(0, 1, 2, 4)} and not session.path_exists(spark, f"{root}/snapshots")
    assert path.endswith("/table/batch_id=0")
    write_file(spark, [message(3, 0, 1, 0, 9, runs=6, revision=3), message(4, 0, 2, 1, 1)], str(src), "b")
    assert run()[1] == {(0, 1, 3, 6), (0, 2, 4, 1)}


def test_batches_are_not_copied_for_their_outputs(spark, tmp_path):
    src = tmp_path / "feed"
    os.makedirs(src)
    write_file(spark, [message(1, 0, 1, 0, 0)], str(src), "a")
    root, cached = session.new_run_dir(spark, "test-batches"), []

    def noted(batch):
        cached.append(batch.is_cached)
        return batch.select("event_id")

    stream = spark.readStream.schema(FEED).parquet(str(src))
    FD.run_batches(stream, f"{root}/_checkpoint", {f"{root}/x": noted, f"{root}/y": noted})
    assert cached == [False, False]
    assert spark.read.parquet(f"{root}/y").count() == 1


def test_late_events_carry_only_what_they_report(spark):
    rows = [message(1, 0, 1, 0, 0), message(2, 0, 2, 30, 30), message(3, 0, 3, 5, 31), message(3, 0, 3, 5, 40)]
    late = FD.late_feed_events(spark.createDataFrame(rows, FEED), buckets=2)
    assert [(r.event_id, r.behind_seconds) for r in late.collect()] == [(3, 900.0)]
    exchanged = [x for x in late._jdf.queryExecution().executedPlan().toString().splitlines() if "SortAggregate" in x]
    assert exchanged and not any("venue" in x or "non_striker" in x for x in exchanged)
