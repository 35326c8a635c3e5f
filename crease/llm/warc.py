"""Web archives: writing pages as WARC records and salvaging damaged files.

Every record is a gzip member of its own. Equal payloads are stored once; later
records revisit the one that holds them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tables import broadcast_if_small, join_facts, materialize

#: Compressed bytes after which a new archive starts; a task reads an archive as a whole.
ARCHIVE_BYTES = 1 << 27
#: Bytes that are decompressed at once.
CHUNK = 1 << 14
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
#: The version line, the header lines and the empty line of a record.
HEAD = re.compile(rb"WARC/1\.\d+\r\n((?:[^\r\n:]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+)\r\n")

RECORD = (
    "archive string, start long, length long, type string, record_id string, target_uri string,"
    " refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the headers of the response and no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s+", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{'' if refers_to is None else refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that with the
    largest ``page_id`` is a response and all others revisit it; of repeated rows
    one is. A null ``html`` is an empty payload. Between two members stands a
    zero byte, which readers of gzip files skip. An archive ends with the record that
    brings it to ``archive_bytes``, so its size doesn't depend on that of the pages.
    """
    data = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = materialize(pages.select("page_id", "url", data.alias("payload")), "pages", "row")
    keys = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "row", F.sha2("payload", 256).alias("digest"))
    keys = materialize(keys, "payloads")
    last = F.max(F.struct("page_id", "row"))
    groups = materialize(keys.groupBy("digest").agg(last.alias("last"), F.count("*").alias("copies")), "payload-groups")
    again = join_facts(keys, groups.where("copies > 1"), "digest", "copies", keys.count())
    again = again.where(F.col("row") != F.col("last.row"))
    again = again.select("row", F.col("last.page_id").alias("refers_to"), F.lit(True).alias("revisit"))
    again = broadcast_if_small(materialize(again, "revisits"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(start, 500).columns]
                made, archives = [], []
                for i, url, payload, refers_to, revisit in zip(*columns):
                    made.append(zlib.compress(record_bytes(i, url, payload, refers_to, bool(revisit)), wbits=31))
                    archives.append(written // archive_bytes)
                    written += len(made[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(archives, pa.int64()), pa.array(made, pa.binary())], names=["archive", "member"]
                )

    records = rows.join(again, "row", "left").select("page_id", "url", "payload", "refers_to", "revisit")
    members = records.mapInArrow(write, "archive long, member binary").withColumn("member", F.col("member").cast("string"))
    members.write.partitionBy("archive").option("lineSep", "\0").text(path)


@dataclass(frozen=True)
class Record:
    """A record that passed its checks, or with no ``fields`` a gap of bytes that hold none."""

    start: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int] | None:
    """The record at ``start`` and its end, if its lengths and digests are right."""
    if not (head := HEAD.match(data, start)):
        return None
    lines = head[1].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not re.fullmatch(r"\d{1,18}", fields.get("content-length", "")):
        return None
    first = head.end()
    end = first + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block, digest = data[first:end], fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != payload_digest(block):
        return None
    return fields, block, end + 4


def _member(data: memoryview, start: int) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``start`` and its end; of a damaged one what comes before the damage, and None."""
    reader, parts, at = zlib.decompressobj(31), [], start
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + CHUNK]))
            at += CHUNK
    except zlib.error:
        # The failed call returns nothing, so its chunk is read again in ever smaller steps.
        reader = zlib.decompressobj(31)
        parts = [reader.decompress(data[i : i + CHUNK]) for i in range(start, at, CHUNK)]
        try:
            for i in range(at, min(at + CHUNK, len(data))):
                parts.append(reader.decompress(data[i : i + 1]))
        except zlib.error:
            pass
        return b"".join(parts), None
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data) if reader.eof else None


def _inside(content: bytes, start: int, end: int) -> list[Record]:
    """The whole records in a member's content, and a gap with the member's place for each damaged part."""
    found: list[Record] = []
    at, gap = 0, False
    while 0 <= at < len(content):
        if parsed := _parse(content, at):
            if gap:
                found.append(Record(start, end))
            found.append(Record(start, end, parsed[0], parsed[1]))
            at, gap = parsed[2], False
        else:
            at, gap = content.find(VERSION, at + 1), True
    return [*found, Record(start, end)] if gap else found


def salvage(data: bytes) -> Iterator[Record]:
    """All whole records of an archive, compressed or not, and the gaps between them.

    Where a record fails its checks, the next gzip member or version line that
    starts a valid record is searched, and the bytes up to it are one gap. Inside
    a gzip member the search goes on in its content; records and gaps there have
    the place of the member. Of a member that is damaged or cut off, the records
    before the damage are kept, with no length of their own, and its bytes are a gap.
    """
    view, at, gap = memoryview(data), 0, None
    ahead = {GZIP: -1, VERSION: -1}  # where each comes next, so that no part is searched twice
    while at < len(data):
        found: list[Record] = []
        if data.startswith(GZIP, at):
            content, end = _member(view, at)
            found = _inside(content, at, at if end is None else end)
            if not any(r.fields for r in found):
                found = []
            elif end is None:  # the search goes on behind the head of the damaged member
                if gap is not None:
                    yield Record(gap, at)
                yield from (r for r in found if r.fields)
                gap, found = at, []
        elif parsed := _parse(data, at):
            found = [Record(at, parsed[2], parsed[0], parsed[1])]
        elif data[at] == 0 and gap is None:
            at += 1
            continue
        if found:
            if gap is not None:
                yield Record(gap, at)
                gap = None
            yield from found
            at = found[-1].end
            continue
        gap = at if gap is None else gap
        for start, place in ahead.items():
            if place <= at:
                place = data.find(start, at + 1)
                ahead[start] = len(data) if place < 0 else place
        at = min(ahead.values())
    if gap is not None:
        yield Record(gap, len(data))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, and their gaps.

    Files are read whole, each by one task, so they should have at most some
    hundred megabytes, as those of :func:`write_archives` do. Returns the columns ``RECORD``: the file, where the record
    starts and how many bytes it takes there, its fields and its payload.
    ``payload_bytes`` is the length of the full payload, which a revisit itself
    does not have. Gaps have a place and length and no ``type``.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows: list[tuple] = []
                for r in salvage(content.as_py()):
                    place = (archive, r.start, r.end - r.start)
                    if r.fields is None:
                        rows.append((*place, *[None] * 7))
                    else:
                        head, _, payload = r.block.partition(b"\r\n\r\n")
                        size = re.search(rb"(?i)^content-length:\s*(\d+)", head, re.MULTILINE)
                        values = [r.fields.get(f"warc-{k}") for k in ("type", "record-id", "target-uri", "refers-to")]
                        digest = r.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        revisit = values[0] == "revisit"
                        full = int(size[1]) if revisit and size else len(payload)
                        rows.append((*place, *values, digest, full, None if revisit else payload))
                    if len(rows) == 500:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and list the records as they are read back."""
    path = new_run_dir(spark, "llm/archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
