"""Match documents -> the match table and the delivery table.

A document is decoded once with ``from_json`` under ``schemas.DOCUMENT``. Its innings,
overs and deliveries are exploded one after the other in a single compiled step that
also looks up the player ids, so the registry map is never copied onto delivery rows
and nothing here shuffles. A lambda function in that step would keep Spark from compiling it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    blank_to_null,
    bowler_credited,
    file_stem,
    flag,
    has_wicket,
    phase_of,
    season_year,
)
from ..schemas import DELIVERY_COLUMNS, DOCUMENT, MATCH_COLUMNS

INVALID_JSON = "invalid_json"
MISSING_FIELD = "missing_field"
#: Column by which stored deliveries are partitioned.
SEASON = "match_season"


def _none(arr: Column, pred) -> Column:
    """True when no element of ``arr`` satisfies ``pred``; a NULL array has none."""
    return ~F.coalesce(F.exists(arr, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def _delivery_incomplete(dl: Column) -> Column:
    return (
        dl["batter"].isNull()
        | dl["bowler"].isNull()
        | dl["runs"]["batter"].isNull()
        | dl["runs"]["total"].isNull()
        | ~_none(dl["wickets"], lambda w: w["kind"].isNull())
    )


def _over_incomplete(ov: Column) -> Column:
    return (
        ov["over"].isNull()
        | ov["deliveries"].isNull()
        | ~_none(ov["deliveries"], _delivery_incomplete)
    )


def _innings_incomplete(inn: Column) -> Column:
    return inn["team"].isNull() | inn["overs"].isNull() | ~_none(inn["overs"], _over_incomplete)


def _complete(doc: Column) -> Column:
    """The fields a load cannot do without: a first date, two teams, and for every
    innings its team and overs, every over its number and deliveries, every delivery
    its batter, bowler and both run counts, and every wicket its kind."""
    info = doc["info"]
    teams = info["teams"]
    return (
        F.get(info["dates"], 0).isNotNull()
        & F.get(teams, 0).isNotNull()
        & F.get(teams, 1).isNotNull()
        & _none(doc["innings"], _innings_incomplete)
    )


def classify_documents(files: DataFrame) -> DataFrame:
    """Decode each file and give the reason it cannot be loaded, if any.

    Adds ``match_id`` (file stem), ``doc`` (decoded document) and ``reason``:
    ``invalid_json`` when the body is not one parseable JSON object (empty bodies
    included), ``missing_field`` when a required field is absent, else NULL.
    A narrow projection: no shuffle.
    """
    # Only a body that is one object makes an array of one object when put in brackets.
    rest = [c for c in files.columns if c not in ("path", "body")]
    decoded = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(DOCUMENT))
    docs = files.select("path", file_stem("path").alias("match_id"), decoded.alias("docs"), *rest)
    one = F.when(F.size("docs") == 1, F.get("docs", F.lit(0)))
    parsed = docs.select("path", "match_id", one.alias("doc"), *rest)
    reason = (
        F.when(F.col("doc").isNull(), F.lit(INVALID_JSON))
        .when(~F.coalesce(_complete(F.col("doc")), F.lit(False)), F.lit(MISSING_FIELD))
    )
    return parsed.withColumn("reason", reason)


def reject_bad_match_files(listing: DataFrame) -> DataFrame:
    """Files ending in ``.json`` (any depth) that cannot be loaded, with the reason.

    One row per distinct failing path: (path, match_id, reason). Repeated listing
    rows of one path are copies, so the first reason found per path is kept.
    """
    files = listing.where(F.col("path").endswith(".json")).select("path", "body")
    bad = classify_documents(files).where(F.col("reason").isNotNull())
    return bad.groupBy("path").agg(F.min("match_id").alias("match_id"), F.min("reason").alias("reason"))


def extract_matches(docs: DataFrame, venue_aliases: DataFrame | None = None) -> DataFrame:
    """One row per decoded document: the match table.

    ``date`` is the first listed date and ``season`` its year; the document's own
    season label is ignored. ``venue`` is replaced by its canonical name when it
    equals an alias exactly. Absent fields and empty strings become NULL; other
    text is kept exactly as written.
    """
    info = F.col("doc.info")
    first_date = F.get(info["dates"], 0)
    m = docs.select(
        F.col("match_id"),
        season_year(first_date).alias("season"),
        F.try_to_date(first_date).alias("date") if hasattr(F, "try_to_date") else F.to_date(first_date).alias("date"),
        blank_to_null(info["venue"]).alias("raw_venue"),
        blank_to_null(info["city"]).alias("city"),
        blank_to_null(F.get(info["teams"], 0)).alias("team1"),
        blank_to_null(F.get(info["teams"], 1)).alias("team2"),
        blank_to_null(info["toss"]["winner"]).alias("toss_winner"),
        blank_to_null(info["toss"]["decision"]).alias("toss_decision"),
        blank_to_null(info["outcome"]["winner"]).alias("winner"),
    )
    m = normalize_venue(m, venue_aliases, "raw_venue", "venue")
    return m.select(*MATCH_COLUMNS)


def normalize_venue(
    df: DataFrame, venue_aliases: DataFrame | None, raw: str = "venue", out: str = "venue"
) -> DataFrame:
    """Replace a venue spelling by its canonical name on an exact alias match.

    A left join: Spark broadcasts the alias list when its size is under the
    broadcast threshold (it is a handful of rows) and shuffles otherwise.
    """
    if venue_aliases is None:
        return df.withColumn(out, F.col(raw))
    aliases = venue_aliases.select(
        F.col("alias").alias("_alias"), F.col("venue").alias("_canonical")
    )
    joined = df.join(aliases, df[raw] == aliases["_alias"], "left")
    cols = [c for c in df.columns if c != out]
    return joined.select(*cols, F.coalesce("_canonical", raw).alias(out)).drop(
        *([raw] if raw != out else [])
    )


def _resolve(people: Column, name: Column) -> Column:
    """Registry id of this exact name, else the name itself."""
    return F.coalesce(F.try_element_at(people, name), name)


def flatten_deliveries(docs: DataFrame, with_season: bool = False) -> DataFrame:
    """One row per delivery of every innings that is not a super over.

    Innings are numbered by position before super overs are dropped; ``over`` is
    the document's 0-based value; ``ball_in_over`` is the 1-based position in the
    over's list, illegal balls included. A wide or no-ball is any delivery whose
    extras carry that key, whatever its value.
    """
    season = season_year(F.get(F.col("doc.info.dates"), F.lit(0))).alias(SEASON)
    people = F.col("doc.info.registry.people").alias("people")
    innings = docs.select("match_id", season, people, F.posexplode("doc.innings").alias("i", "inn"))
    overs = innings.where(~F.coalesce(F.col("inn.super_over"), F.lit(False))).select(
        "match_id", SEASON, "people", "i", blank_to_null("inn.team").alias("batting_team"), F.inline("inn.overs")
    )
    balls = overs.select(
        "match_id", SEASON, "people", "i", "batting_team", "over", F.posexplode("deliveries").alias("j", "dl")
    )
    extras = F.col("dl.extras")
    wide = F.coalesce(F.map_contains_key(extras, F.lit("wides")), F.lit(False))
    noball = F.coalesce(F.map_contains_key(extras, F.lit("noballs")), F.lit(False))
    batter, bowler = blank_to_null("dl.batter"), blank_to_null("dl.bowler")
    return balls.select(
        "match_id",
        (F.col("i") + 1).cast("smallint").alias("innings"),
        "batting_team",
        F.col("over").cast("smallint"),
        (F.col("j") + 1).cast("smallint").alias("ball_in_over"),
        phase_of("over").alias("phase"),
        _resolve(F.col("people"), batter).alias("batter_id"),
        batter.alias("batter"),
        _resolve(F.col("people"), bowler).alias("bowler_id"),
        bowler.alias("bowler"),
        F.col("dl.runs.batter").cast("smallint").alias("runs_batter"),
        F.col("dl.runs.total").cast("smallint").alias("runs_total"),
        flag(wide).alias("is_wide"),
        flag(noball).alias("is_noball"),
        flag(~(wide | noball)).alias("is_legal"),
        flag(has_wicket(F.col("dl.wickets"))).alias("is_wicket"),
        flag(bowler_credited(F.col("dl.wickets"))).alias("is_bowler_wicket"),
        SEASON,
    ).select(*DELIVERY_COLUMNS, *[SEASON] * with_season)


def keep_last_seasons(
    m: DataFrame, d: DataFrame, n: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Keep seasons ``>= max(season) - n + 1``; ``None`` or 0 keeps everything.

    Counts calendar years, not seasons present. The bound is a one-row aggregate
    joined back (a broadcast of one row), and deliveries follow their matches
    through a semi join.
    """
    if not n:
        return m, d
    bound = m.agg((F.max("season") - F.lit(n - 1)).alias("_first"))
    kept = m.join(F.broadcast(bound), m["season"] >= bound["_first"]).drop("_first")
    return kept, d.join(kept.select("match_id"), "match_id", "left_semi")


def load_summary(m: DataFrame, d: DataFrame, n: int | None = None) -> DataFrame:
    """One row: matches, deliveries, first_season, latest_season of a load.

    ``first_season`` is the lower bound the season option implies
    (``latest - n + 1``) when ``n`` is given, else the least season loaded.
    """
    ms = m.agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("season").alias("_min"),
        F.max("season").alias("latest_season"),
    )
    ds = d.agg(F.count(F.lit(1)).alias("deliveries"))
    first = (F.col("latest_season") - F.lit(n - 1)) if n else F.col("_min")
    return ms.crossJoin(ds).select(
        "matches", "deliveries", first.cast("int").alias("first_season"), F.col("latest_season").cast("int")
    )


def venue_alias_audit(docs: DataFrame, venue_aliases: DataFrame, stale_text: str = "Old Quay") -> DataFrame:
    """Venue spellings as written in the documents and what the loader makes of them.

    One row per raw spelling (absent or empty is one NULL group): its canonical
    name, whether it is a listed alias, whether it looks stale (contains
    ``stale_text``, case-sensitive) and how many documents use it.
    """
    raw = docs.select(blank_to_null(F.col("doc.info.venue")).alias("raw_venue"))
    counts = raw.groupBy("raw_venue").agg(F.count(F.lit(1)).alias("matches"))
    aliases = venue_aliases.select(F.col("alias").alias("_alias"), F.col("venue").alias("_canonical"))
    j = counts.join(aliases, counts["raw_venue"] == aliases["_alias"], "left")
    return j.select(
        "raw_venue",
        F.coalesce("_canonical", "raw_venue").alias("canonical"),
        F.col("_alias").isNotNull().alias("is_alias"),
        F.col("raw_venue").contains(stale_text).alias("stale"),
        F.col("matches").cast("long"),
    )
