from __future__ import annotations

import random
import zlib

import pytest

from crease.llm.warc import payload_digest, read_archives, record_bytes, salvage, write_archives
from crease.session import new_run_dir


def member(record: bytes) -> bytes:
    return zlib.compress(record, wbits=31)


RECORDS = [record_bytes(i, f"http://x/{i}", f"page {i} ".encode() * 50, None, False) for i in range(5)]


def ids(data: bytes) -> list[str | None]:
    return [r.fields["warc-record-id"] if r.fields else None for r in salvage(data)]


@pytest.mark.parametrize("pack", [member, bytes])
def test_records_after_damage_are_recovered(pack):
    # Deliberately damaged archives.
    parts = [pack(r) for r in RECORDS]
    whole = b"".join(parts)
    assert ids(whole) == [f"<urn:page:{i}>" for i in range(5)]
    flipped = bytearray(whole)
    flipped[len(parts[0]) + len(parts[1]) // 2] ^= 0xFF
    found = list(salvage(bytes(flipped)))
    assert ids(bytes(flipped)) == ["<urn:page:0>", None, *[f"<urn:page:{i}>" for i in (2, 3, 4)]]
    assert (found[1].start, found[1].end) == (len(parts[0]), len(parts[0]) + len(parts[1]))
    cut = whole[: -len(parts[4]) // 2]
    assert ids(cut) == [*[f"<urn:page:{i}>" for i in range(4)], None]
    assert ids(b"garbage" + whole[3:]) == [None, *[f"<urn:page:{i}>" for i in range(1, 5)]]
    assert ids(b"") == []


def test_records_around_damage_inside_a_member_are_recovered():
    # Deliberately damaged archives.
    for bad in (0, 2, 4):
        records = [r.replace(b" page", b" pagf", 1) if i == bad else r for i, r in enumerate(RECORDS)]
        assert ids(member(b"".join(records))) == [None if i == bad else f"<urn:page:{i}>" for i in range(5)]
    noise = [record_bytes(i, "u", random.Random(i).randbytes(9_000), None, False) for i in range(5)]
    packed = member(b"".join(noise))
    after = member(RECORDS[4])
    cut = packed[: len(packed) * 7 // 10]
    assert ids(cut) == ["<urn:page:0>", "<urn:page:1>", "<urn:page:2>", None]
    assert ids(cut + after) == ["<urn:page:0>", "<urn:page:1>", "<urn:page:2>", None, "<urn:page:4>"]
    assert ids(packed[:-8] + bytes(8) + after) == [*[f"<urn:page:{i}>" for i in range(5)], None, "<urn:page:4>"]


def test_pages_come_back_once_with_revisits(spark):
    rows = [(1, "u", "same"), (9, "v", "same"), (9, "v", "same"), (3, "w", None), (4, None, ""), (5, "é\r\nX: y", "ü" * 99), (None, "n", "null id")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, row long")
    path = new_run_dir(spark, "test")
    write_archives(pages, path)
    found = read_archives(spark, path).collect()
    assert len(found) == len(rows)
    kinds = sorted((r.record_id, r.type, r.refers_to, r.payload_bytes) for r in found)
    assert kinds == [
        ("<urn:page:1>", "revisit", "<urn:page:9>", 4),
        ("<urn:page:3>", "revisit", "<urn:page:4>", 0),
        ("<urn:page:4>", "response", None, 0),
        ("<urn:page:5>", "response", None, 198),
        ("<urn:page:9>", "response", None, 4),
        ("<urn:page:9>", "revisit", "<urn:page:9>", 4),
        ("<urn:page:>", "response", None, 7),
    ]
    assert {r.payload_digest for r in found if r.payload_bytes == 4} == {payload_digest(b"same")}
    assert [bytes(r.payload).decode() for r in found if r.payload_bytes == 198] == ["ü" * 99]


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc")], "page_id long, url string, html string")
    path = new_run_dir(spark, "test")
    write_archives(pages, path, least_bytes=4)
    assert [r.type for r in read_archives(spark, path).collect()] == ["response"] * 2


@pytest.mark.parametrize("head", [b"WARC/1.1\r\n", b"WARC/1.1\r\nContent-Length: 5\r\n\r\n"])
def test_false_heads_take_linear_time(head):
    # Made-up damage: version lines without a record, which would take minutes if each were searched to the end.
    assert ids(head * 300_000 + member(RECORDS[0])) == [None, "<urn:page:0>"]


def test_large_pages_are_cut_into_archives_by_bytes(spark):
    noise = [random.Random(i).randbytes(500_000).hex() for i in range(6)]
    pages = spark.createDataFrame(list(enumerate(["u"] * 6)), "page_id long, url string").coalesce(1)
    texts = spark.createDataFrame(list(enumerate(noise)), "page_id long, html string")
    path = new_run_dir(spark, "test")
    write_archives(pages.join(texts, "page_id").coalesce(1), path, archive_bytes=1_000_000)
    found = read_archives(spark, path).select("archive", "record_id", "payload").collect()
    assert sorted(r.payload.decode() for r in found) == sorted(noise)
    assert len({r.archive for r in found}) == 3


def test_no_pages_give_no_records(spark):
    path = new_run_dir(spark, "test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
