"""Column expressions shared by the ingest, mart and feed jobs.

Everything here returns a ``Column`` built from Spark's own functions, so each
helper compiles into the surrounding whole-stage-codegen span and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds that do not credit the bowler with a wicket.
NOT_BOWLER_WICKET = ("run out", "retired hurt", "retired out", "obstructing the field")

# First over (0-based) of the middle and death phases of a twenty-over innings.
MIDDLE_FIRST_OVER = 6
DEATH_FIRST_OVER = 15


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_year(date_text: Column | str) -> Column:
    """Season of a match: the first four characters of its first ISO date, as int.

    The season label inside a document (``2019/20``) is ignored on purpose: it can
    disagree with the date, and two labels would otherwise split one calendar year.
    """
    return F.substring(col(date_text), 1, 4).try_cast("int")


def phase_of(over: Column | str) -> Column:
    """Innings phase of a 0-based over: powerplay 0-5, middle 6-14, death 15 and up."""
    o = col(over)
    return (
        F.when(o < MIDDLE_FIRST_OVER, F.lit("powerplay"))
        .when(o < DEATH_FIRST_OVER, F.lit("middle"))
        .when(o.isNotNull(), F.lit("death"))
    )


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is kept byte for byte."""
    return F.nullif(col(c), F.lit(""))


def file_stem(path: Column | str) -> Column:
    """File name without its directory and its last extension (``a b+c.v1.json`` -> ``a b+c.v1``)."""
    name = F.regexp_extract(col(path), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def flag(c: Column) -> Column:
    """Boolean predicate as a 0/1 smallint; NULL counts as 0."""
    return F.coalesce(c, F.lit(False)).cast("smallint")


def bowler_credited(wickets: Column) -> Column:
    """True when some dismissal on the delivery is credited to the bowler; one without a kind is not."""
    others = F.array(*[F.lit(kind) for kind in NOT_BOWLER_WICKET], F.lit(None).cast("string"))
    return F.coalesce(F.size(F.array_except(wickets["kind"], others)) > 0, F.lit(False))


def has_wicket(wickets: Column) -> Column:
    """True when the delivery carries at least one dismissal; NULL counts as none."""
    return F.coalesce(F.size(wickets) > 0, F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL is not counted); 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_or_zero(c: Column | str) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("long")
