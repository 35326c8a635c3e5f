"""Counts over whole texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = "[\\x20\\x09-\\x0D]"
NOT_WHITE = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Length of the word windows that count as repeated.
WINDOW = 3

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_marks", "n_distinct_words",
]


def _windows(words: Column) -> Column:
    """A hash of every window of three words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _repeated(windows: Column) -> Column:
    """Number of words in windows that have the hash of another window.

    Most texts repeat no window, which a set of the hashes shows. In the others
    sorting brings equal hashes together with their places.
    """

    def places(pairs: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            before = F.get(pairs, F.greatest(i - 1, F.lit(0)))["h"]
            return F.when((x["h"] == F.get(pairs, i + 1)["h"]) | ((i > 0) & (x["h"] == before)), x["at"])

        at = F.array_compact(F.transform(pairs, twice))
        covered = F.transform(at, lambda a: F.array(*[a + k for k in range(WINDOW)]))
        return F.size(F.array_distinct(F.flatten(covered)))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    counted = F.get(F.transform(F.array(pairs), places), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(F.lit(0))


def text_counts(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and the ``COUNTS`` of its whole ``text``.

    Words are runs of characters other than ``WHITE``. ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts the
    words in three-word windows that the text has twice or more, the first
    included (windows are compared by 64-bit hashes). ``n_lines`` counts lines
    with a word, ``n_upper`` capital letters and ``n_marks`` punctuation marks.
    A null text counts as empty: all counts are 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *keep,
        whole.alias("__text"),
        F.array_remove(F.split(whole, WHITE + "+"), "").alias("__words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(NOT_WHITE)).alias("__lines"),
    )
    with_windows = split.select("*", _windows(F.col("__words")).alias("__windows"))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length("__text") - F.regexp_count("__text", F.lit(WHITE)),
        "n_symbols": F.regexp_count("__text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": _repeated(F.col("__windows")),
        "n_lines": F.size("__lines"),
        "n_upper": F.regexp_count("__text", F.lit("\\p{Lu}")),
        "n_marks": F.regexp_count("__text", F.lit("\\p{P}")),
        "n_distinct_words": F.size(F.array_distinct("__words")),
    }
    return with_windows.select(*keep, *[counts[c].cast("long").alias(c) for c in COUNTS])
