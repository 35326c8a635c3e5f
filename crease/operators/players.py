"""Players whose names missed the registry of their match."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank_to_null
from ..session import new_run_dir


def plain_name(name: str) -> str:
    """A name without what people write in different ways: case, spaces around and runs of them, Unicode form."""
    composed = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower())
    return " ".join(part for part in composed.split(" ") if part)


def _with_plain_name(names: DataFrame) -> DataFrame:
    @F.arrow_udf("string")
    def plain(column: pa.Array) -> pa.Array:
        return pa.array([None if n is None else plain_name(n) for n in column.to_pylist()], pa.string())

    return names.withColumn("plain", plain("name"))


def match_names(docs: DataFrame) -> DataFrame:
    """Per document its registry, as ``people``, and the batter and bowler of every delivery outside super overs, as ``names``."""
    played = F.filter("doc.innings", lambda inn: ~F.coalesce(inn["super_over"], F.lit(False)))

    def pair(ball: Column) -> Column:
        return F.array(blank_to_null(ball["batter"]), blank_to_null(ball["bowler"]))

    def over_names(over: Column) -> Column:
        return F.flatten(F.transform(over["deliveries"], pair))

    names = F.flatten(F.transform(played, lambda inn: F.flatten(F.transform(inn["overs"], over_names))))
    return docs.select("match_id", F.map_entries("doc.info.registry.people").alias("people"), names.alias("names"))


def player_id_repairs(docs: DataFrame) -> DataFrame:
    """Names that a match uses but its own registry lacks, and the id that each should have.

    Such a name stands in for an id in the delivery table, which splits the player in
    two. Names are alike if :func:`plain_name` makes them equal. Candidates are the ids
    that the match's own registry gives to names like it or, if there are none, those
    that all registries do. ``player_id`` is the candidate if it is the only one.

    ``docs`` are decoded documents that can be loaded. Decoding is most of the work, so
    their names are stored in the session's work folder first and the documents are read
    once. Deliveries are counted per match and name before anything is shuffled or compared.
    """
    spark, kept = docs.sparkSession, new_run_dir(docs.sparkSession, "match-names")
    match_names(docs).write.parquet(kept)
    stored = spark.read.parquet(kept)
    people = stored.select("match_id", F.inline("people").alias("name", "id"))
    balls = stored.select("match_id", F.explode("names").alias("name"))
    uses = balls.where(F.col("name").isNotNull()).groupBy("match_id", "name").agg(F.count("*").alias("uses"))
    missed = _with_plain_name(uses.join(people, ["match_id", "name"], "left_anti"))
    known = _with_plain_name(people.where(F.col("id").isNotNull()))

    def candidates(keys: list[str], prefix: str) -> DataFrame:
        found = known.groupBy(*keys, "id").count().groupBy(*keys)
        return found.agg(F.count("*").alias(f"{prefix}_ids"), F.min("id").alias(f"{prefix}_id"))

    both = missed.join(candidates(["match_id", "plain"], "own"), ["match_id", "plain"], "left")
    both = both.join(candidates(["plain"], "league"), "plain", "left")
    count = F.coalesce("own_ids", "league_ids", F.lit(0))
    return both.select(
        "match_id", "name", "uses", count.alias("candidates"), F.when(count == 1, F.coalesce("own_id", "league_id")).alias("player_id")
    )
