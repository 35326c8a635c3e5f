"""Readers for folders and archives of match documents.

Every reader returns a *listing*: one row per file with ``path``, ``modified_at``,
``size_bytes`` and the whole UTF-8 ``body`` (schema ``crease.schemas.LISTING``).
The ingest jobs only ever see listings, so a folder on a distributed file
system, a zip archive, and a table that already holds file contents all load the
same way.
"""

from __future__ import annotations

import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LISTING
from ..session import read_table_stream


def open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; ``root`` is a URI or an absolute path."""
    if root.startswith("/"):
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", root)))


def utf8(data: bytes) -> str | None:
    """The text of a file, None if it is not UTF-8, so that a load reports the file."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def read_match_folder(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """List every file under the folder ``root``, at any depth, with its contents.

    Paths come back relative to the folder's parent, so a file
    ``/data/league_json/1001.json`` is listed as ``league_json/1001.json``. Names are
    taken as they are: Spark's own file sources leave out names that start with ``_``
    or ``.`` and write others in percent codes.

    One task lists the folder; its files are then dealt over ``partitions`` tasks
    (default: the session's shuffle partitions), which open them by name.
    """
    root = root.rstrip("/")
    parent = root.rpartition("/")[0]

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            system, base = open_folder(root)
            found = [f for f in system.get_file_info(fs.FileSelector(base, recursive=True)) if f.is_file]
            paths = [f"{root}{f.path.removeprefix(base)}".removeprefix(f"{parent}/") for f in found]
            kinds = [pa.string(), pa.timestamp("us", tz="UTC"), pa.int64()]
            columns = [paths, [f.mtime for f in found], [f.size for f in found]]
            yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(columns, kinds)], ["path", "modified_at", "size_bytes"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(root)
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                with system.open_input_stream(base + f"{parent}/{path}".removeprefix(root)) as file:
                    body = pa.array([utf8(file.readall())], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, body], [*batch.schema.names, "body"])

    listed = spark.range(1, numPartitions=1).mapInArrow(names, "path string, modified_at timestamp, size_bytes long")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(n).mapInArrow(contents, LISTING)


def read_match_folder_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Stream the files that appear under the folder ``root`` as listing rows.

    The file source takes new files in modification-time order; ``max_files``
    bounds how many files one micro-batch takes.
    """
    root = root.rstrip("/")
    base = root.rsplit("/", 1)[-1]
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(root)
    rel = F.regexp_extract(F.col("path"), "(?:^|/)(" + _regex_quote(base) + "/.*)$", 1)
    return raw.select(
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def read_listing_stream(spark: SparkSession, folder: str, name: str = "match_files.parquet") -> DataFrame:
    """Stream the listing table ``name`` in ``folder``, a file or a folder of part files."""
    return read_table_stream(spark, f"{folder.rstrip('/')}/{name}", LISTING)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def inflate(file: pa.NativeFile, start: int, packed: int, method: int, crc: int) -> bytes | None:
    """The contents of the zip member whose header is at ``start``, None if they are damaged or packed in another way."""
    file.seek(start)
    head = file.read(30)
    names = int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little")
    file.seek(start + 30 + names)
    data = file.read(packed)
    try:
        if method != zipfile.ZIP_STORED:
            data = zlib.decompress(data, wbits=-15) if method == zipfile.ZIP_DEFLATED else None
    except zlib.error:
        return None
    return data if data is not None and zlib.crc32(data) == crc else None


def read_match_zip(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """List every member of the zip archive at ``path``, or of all archives directly in that folder, with its contents.

    One task reads only the directories of the archives. Their members are then dealt
    over ``partitions`` tasks (default: the session's shuffle partitions), each of which
    reads and inflates its own byte ranges. Damaged or encrypted members have no
    ``body``, so that a load reports them.
    """
    path = path.rstrip("/")
    place = "archive string, start long, packed long, method int, crc long"
    kinds = [pa.string(), pa.timestamp("us", tz="UTC"), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["path", "modified_at", "size_bytes", "archive", "start", "packed", "method", "crc"]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            system, base = open_folder(path)
            archives = [base]
            if system.get_file_info(base).type == fs.FileType.Directory:
                archives = [f.path for f in system.get_file_info(fs.FileSelector(base)) if f.is_file and f.path.endswith(".zip")]
            for archive in archives:
                with system.open_input_file(archive) as file, zipfile.ZipFile(file) as opened:
                    rows = [
                        (i.filename, datetime(*i.date_time, tzinfo=timezone.utc), i.file_size, archive)
                        + (i.header_offset, i.compress_size, -1 if i.flag_bits & 1 else i.compress_type, i.CRC)
                        for i in opened.infolist()
                        if not i.is_dir()
                    ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(path)
        opened, file = None, None
        for batch in batches:
            for i, row in enumerate(batch.select(names[3:]).to_pylist()):
                if row["archive"] != opened:
                    opened, file = row["archive"], system.open_input_file(row["archive"])
                data = inflate(file, row["start"], row["packed"], row["method"], row["crc"])
                body = pa.array([None if data is None else utf8(data)], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], body], [*names[:3], "body"])

    listed = spark.range(1, numPartitions=1).mapInArrow(members, f"path string, modified_at timestamp, size_bytes long, {place}")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(n).mapInArrow(contents, LISTING)


def json_files(listing: DataFrame, folder: str | None = None, top_level: bool = False) -> DataFrame:
    """Rows of ``listing`` whose path ends in ``.json``.

    With ``folder``, only paths inside that folder; with ``top_level``, only files
    directly in it (``league_json/1001.json`` but not ``league_json/revised/1001.json``).
    """
    cond = F.col("path").endswith(".json")
    if folder is not None:
        prefix = folder.rstrip("/") + "/"
        cond = cond & F.col("path").startswith(prefix)
        if top_level:
            cond = cond & ~F.substring_index(F.col("path"), prefix, -1).contains("/")
    return listing.where(cond)


def one_file_per_path(listing: DataFrame) -> DataFrame:
    """Collapse repeated listing rows: per path, the row with the latest ``modified_at``.

    One shuffle keyed by path; the partial aggregate drops exact repeats on the map
    side before anything is sent.
    """
    latest = listing.groupBy("path").agg(
        F.max_by(F.struct("modified_at", "size_bytes", "body"), "modified_at").alias("f")
    )
    return latest.select("path", "f.modified_at", "f.size_bytes", "f.body")
