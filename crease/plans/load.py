"""Full-refresh load of the match and delivery tables.

The load never touches the tables readers use until it has proved the new ones
right. Every run writes a new version folder ``<target>/versions/<stamp>`` with both
tables and, if asked, the marts over them; only after the stored match count
reconciles with the kept documents and the key checks pass does it add a pointer to
it under ``<target>/published``. Readers follow the newest pointer, so all tables
change together, a failed or interrupted load leaves the previous ones in place, and
nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators.checks import check_keys
from ..operators.ingest import SEASON, classify_documents, extract_matches, flatten_deliveries, keep_last_seasons
from ..schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from ..sources.files import json_files, one_file_per_path, read_match_folder
from .sql import MART_NAMES, mart_frames


class LoadError(RuntimeError):
    """A load was refused; the previously published tables are unchanged."""


@dataclass(frozen=True)
class LoadedTables:
    version: str
    matches: DataFrame
    deliveries: DataFrame
    quarantine: DataFrame | None


def document_files(listing: DataFrame, folder: str | None = "league_json") -> DataFrame:
    """The documents of a folder: ``.json`` files directly in it, one per path.

    With ``folder=None`` every ``.json`` path counts, at any depth (archives).
    """
    if folder is None:
        return one_file_per_path(json_files(listing))
    return one_file_per_path(json_files(listing, folder, top_level=True))


def build_tables(
    docs: DataFrame, venue_aliases: DataFrame | None, last_seasons: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Match and delivery tables of already validated, decoded documents; deliveries carry their season."""
    m = extract_matches(docs, venue_aliases)
    d = flatten_deliveries(docs, with_season=True)
    return keep_last_seasons(m, d, last_seasons)


def load_tables(
    spark: SparkSession,
    listing: DataFrame,
    venue_aliases: DataFrame | None,
    target: str,
    folder: str | None = "league_json",
    last_seasons: int | None = None,
    on_bad: str = "fail",
    with_marts: bool = False,
    source: str = "",
) -> LoadedTables:
    """Load a folder listing into a new published version under ``target``.

    ``on_bad="fail"`` refuses the whole load when any document cannot be loaded
    (a strict full refresh); ``on_bad="quarantine"``
    writes those files with their reason to a ``quarantine`` table beside the
    version and loads the rest. ``with_marts`` stores the twelve marts too. ``source``
    is a word without underscores that tells what was loaded, see :func:`published`.
    """
    if on_bad not in ("fail", "quarantine"):
        raise ValueError("on_bad must be 'fail' or 'quarantine'")
    files = document_files(listing, folder)
    classified = classify_documents(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = classified.where(F.col("reason").isNotNull())
        version = session.new_run_dir(spark, "load").rsplit("/", 1)[-1]
        vdir = f"{target.rstrip('/')}/versions/{version}"
        if on_bad == "fail":
            sample = bad.select("path", "reason").limit(10).collect()
            if sample:
                shown = ", ".join(f"{r.path} ({r.reason})" for r in sample)
                raise LoadError(f"load refused, bad documents: {shown}")
        else:
            bad.select("path", "match_id", "reason").write.parquet(f"{vdir}/quarantine")

        docs = classified.where(F.col("reason").isNull())
        publish(spark, *build_tables(docs, venue_aliases, last_seasons), target, version, with_marts, source)
    finally:
        classified.unpersist()
    return current_tables(spark, target)


def publish(
    spark: SparkSession, m: DataFrame, d: DataFrame, target: str, version: str, with_marts: bool = False, source: str = ""
) -> None:
    """Store both tables as ``version`` under ``target``, check them and let readers see them.

    ``d`` carries the season of each delivery. Extra columns of ``m`` are stored too.
    """
    vdir = f"{target.rstrip('/')}/versions/{version}"
    m.write.parquet(f"{vdir}/matches")
    d.hint("rebalance", SEASON).write.partitionBy(SEASON).parquet(f"{vdir}/deliveries")

    stored_m = spark.read.parquet(f"{vdir}/matches")
    stored_d = spark.read.parquet(f"{vdir}/deliveries")
    kept = m.count()
    stored = stored_m.count()
    if kept != stored:
        raise LoadError(f"reconciliation failed: {kept} documents kept, {stored} matches stored")
    failed = check_keys(stored_m, stored_d).where(~F.col("passed")).collect()
    if failed:
        raise LoadError("key checks failed: " + ", ".join(f"{r.name}={r.value}" for r in failed))
    if with_marts:
        store_marts(stored_m.select(*MATCH_COLUMNS), stored_d.select(*DELIVERY_COLUMNS), f"{vdir}/marts")
    # One new file moves all readers at once; its name sorts after all earlier ones.
    session.write_marker(spark, f"{target.rstrip('/')}/published/{time.time_ns():020d}_{version}_{source}")


def load_match_folder(
    spark: SparkSession, root: str, venue_aliases: DataFrame | None, target: str, last_seasons: int | None = None
) -> LoadedTables:
    """Load the documents that lie directly in the folder ``root``, a path or URI, as a strict full refresh.

    Every file that ends in ``.json`` is a document under its true name. Other files
    and subfolders are passed over.
    """
    listing = read_match_folder(spark, root)
    return load_tables(spark, listing, venue_aliases, target, root.rstrip("/").rpartition("/")[2], last_seasons)


def store_marts(m: DataFrame, d: DataFrame, path: str) -> None:
    """Write every mart to a folder of its name, a few at a time."""
    marts = {name: df for name, df in mart_frames(m, d).items() if not name.startswith("raw_")}
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(df.write.parquet, f"{path}/{name}") for name, df in marts.items()]:
            done.result()


def published(spark: SparkSession, target: str) -> tuple[str, str] | None:
    """Folder and source of the version that readers see, None before the first load."""
    pointers = session.glob_paths(spark, f"{target.rstrip('/')}/published/*")
    if not pointers:
        return None
    _, version, source = pointers[-1].rsplit("/", 1)[-1].split("_")
    return f"{target.rstrip('/')}/versions/{version}", source


def current_tables(spark: SparkSession, target: str) -> LoadedTables:
    """The newest published version under ``target``."""
    found = published(spark, target)
    if not found:
        raise LoadError(f"no published tables under {target}")
    vdir = found[0]
    m = spark.read.parquet(f"{vdir}/matches").select(*MATCH_COLUMNS)
    d = spark.read.parquet(f"{vdir}/deliveries").select(*DELIVERY_COLUMNS)
    q = f"{vdir}/quarantine"
    quarantine = spark.read.parquet(q) if session.path_exists(spark, q) else None
    return LoadedTables(vdir, m, d, quarantine)


def in_seasons(tables: LoadedTables, lo: int | None = None, hi: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The matches and deliveries of seasons ``lo`` to ``hi``; only their deliveries are read."""
    m, d = tables.matches, tables.matches.sparkSession.read.parquet(f"{tables.version}/deliveries")
    for bound, passes in ((lo, "__ge__"), (hi, "__le__")):
        if bound is not None:
            m, d = m.where(getattr(m["season"], passes)(bound)), d.where(getattr(d[SEASON], passes)(bound))
    return m, d.select(*DELIVERY_COLUMNS)


def named_tables(tables: LoadedTables) -> dict[str, DataFrame]:
    """Both tables and the twelve marts of one version by name; marts that it doesn't store are computed."""
    spark = tables.matches.sparkSession
    frames = mart_frames(tables.matches, tables.deliveries)
    if session.path_exists(spark, f"{tables.version}/marts"):
        frames |= {n: spark.read.parquet(f"{tables.version}/marts/{n}") for n in MART_NAMES if not n.startswith("raw_")}
    return frames
