"""Where jobs keep their tables, checkpoints and streaming state.

Jobs never pick a machine-local folder: they work under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or the one the SparkContext was given
with ``setCheckpointDir``), so lost executors and restarted drivers find the same
files.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's durable work files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        root = getter() if getter else None
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/crease/{kind}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (fails if it already exists)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def file_states(spark: SparkSession, path: str) -> set[str]:
    """Name, size and modification time of every data file at the path."""
    p, fs = _fs(spark, path)
    found = set()
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            s = files.next()
            name = s.getPath().getName()
            if name[0] not in "_.":
                found.add(f"{name}:{s.getLen()}:{s.getModificationTime()}")
    return found


def fingerprint(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A short digest of every data file at the paths: its name, size and modification time."""
    h = hashlib.sha1(extra.encode("utf-8"))
    for path in paths:
        h.update(path.encode("utf-8"))
        h.update("|".join(sorted(file_states(spark, path))).encode())
    return h.hexdigest()[:16]


def stream_root(spark: SparkSession, root: str, path: str) -> str:
    """The folder under ``root`` for the checkpoints and tables of streams over ``path``.

    A stream remembers files by name, so it can go on only while the files it has
    read stay as they are. The folder of the last run is returned as long as files
    are only added; when one has changed or gone, a new folder starts afresh.
    """
    now = file_states(spark, path)
    noted = glob_paths(spark, f"{root}/*/_files/*")
    if noted:
        seen = set(read_marker(spark, noted[-1]).splitlines())
        if seen == now:
            return noted[-1].rsplit("/", 2)[0]
    folder = noted[-1].rsplit("/", 2)[0] if noted and seen < now else f"{root}/{time.time_ns():020d}"
    write_marker(spark, f"{folder}/_files/{time.time_ns():020d}", "\n".join(sorted(now)))
    return folder


def path_key(path: str) -> str:
    """A short name for a path, the same in every run."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def read_table_stream(spark: SparkSession, path: str, schema, max_bytes: int = 64 << 30) -> DataFrame:
    """Stream a Parquet table that is one file or a folder of part files.

    A micro-batch takes files of about ``max_bytes`` together, so a first run over
    a large table is cut into batches too.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
