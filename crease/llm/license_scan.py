"""Licence notices in texts, found by their wording.

Templates mark which regions of a licence may be left out or replaced; all other
wording is mandatory. Each is compiled into an automaton over words, which accepts
exactly the texts that the template allows. Besides, plain names of licences are
looked up as phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import text_slices
from .license_templates import TEMPLATES

#: Phrases that name a licence, and its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Words are runs of letters, digits and all characters beyond ASCII; A-Z become lower case.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(128)
) + bytes(range(128, 256))


def split_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.encode().translate(_WORD_BYTES).split()


class Automaton:
    """A template, ready to be looked for in a list of words.

    States are numbers; ``moves`` has the next ones for a word, under None those for
    any word, and ``skips`` those reached without one. Sets of states that were seen
    are remembered with their successors, so reading a word is one look-up.
    """

    def __init__(self, label: str, template: str):
        self.label = label
        self.moves: list[dict[bytes | None, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        run: list[bytes] = []
        runs = [run]
        end = 0
        for region in re.split(r"([\[\]]|\{[^}]*\})", template):
            if region == "[":
                opened.append(end)
            elif region == "]":
                if not opened:
                    raise ValueError(f"{label}: a region ends that has not begun")
                self.skips[opened.pop()].add(end)
            elif region.startswith("{"):
                end = self._replaceable(end, region[1:-1])
            else:
                words = split_words(region)
                for word in words:
                    end = self._move(end, word)
                if not opened:
                    run += words
                continue
            run = []
            runs.append(run)
        if opened:
            raise ValueError(f"{label}: a region does not end")
        self.end = end
        self.start = self._closure({0})
        self.first = {w for s in self.start for w in self.moves[s]}
        if None in self.first or self.end in self.start:
            raise ValueError(f"{label}: a template starts with a word of its own")
        #: The longest wording that every accepted text has.
        self.needed = b" ".join(max(runs, key=len))
        self.words = {w for m in self.moves for w in m}
        self.seen: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}

    def _state(self) -> int:
        self.moves.append({})
        self.skips.append(set())
        return len(self.moves) - 1

    def _move(self, start: int, word: bytes | None, end: int | None = None) -> int:
        end = self._state() if end is None else end
        self.moves[start].setdefault(word, set()).add(end)
        return end

    def _replaceable(self, start: int, choice: str) -> int:
        end = self._state()
        if limits := re.fullmatch(r"(\d+)-(\d+)", choice):
            least, most = map(int, limits.groups())
            for n in range(most + 1):
                if n >= least:
                    self.skips[start].add(end)
                if n < most:
                    start = self._move(start, None)
            return end
        for wording in choice.split("|"):
            at = start
            for word in split_words(wording):
                at = self._move(at, word)
            self.skips[at].add(end)
        return end

    def _closure(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            new = self.skips[left.pop()] - found
            found |= new
            left += new
        return frozenset(found)

    def _next(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        key = (states, word if word in self.words else None)
        if key not in self.seen:
            self.seen[key] = self._closure({t for s in states for w in {key[1], None} for t in self.moves[s].get(w, ())})
        return self.seen[key]

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """First and last word of every accepted place, each as long as possible and after the one before."""
        after = 0
        for i, word in enumerate(words):
            if i < after or word not in self.first:
                continue
            states = self.start
            for j in range(i, len(words)):
                states = self._next(states, words[j])
                if not states:
                    break
                if self.end in states:
                    after = j + 1
            if after > i:
                yield i, after - 1


def find_phrase(line: bytes, phrase: bytes) -> Iterator[int]:
    """The first words of all places of a phrase in a line of words, which starts and ends with a space."""
    looked, words = 0, 0
    while (at := line.find(b" %s " % phrase, looked)) >= 0:
        words += line.count(b" ", looked, at)
        yield words
        words, looked = words + 1, at + 1


@cache
def compiled(templates: tuple[tuple[str, str], ...]) -> list[Automaton]:
    """The automata of templates, made once in each Python worker."""
    return [Automaton(*t) for t in templates]


def scan_licenses(
    docs: DataFrame, names: dict[str, str] = NAMES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Find licences in the whole ``text`` of every row.

    Returns ``doc_id``, ``n_words`` and ``found``, an array of ``label``, ``named``
    (true for a name, false for the wording of a template), ``first`` and ``last``
    word, counted from 0 and sorted by place. Null texts count as empty and have no
    words. Rows are not merged, whatever their ids; other columns are not read.
    """
    phrases = [(b" ".join(split_words(p)), label) for p, label in names.items()]
    sources = tuple(templates)
    compiled(sources)  # a faulty template fails here
    match = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("named", pa.bool_())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("found", pa.list_(match))])

    def scan(text: str) -> tuple[int, list[tuple[int, int, str, bool]]]:
        words = split_words(text)
        line = b" %s " % b" ".join(words)
        found = [
            (at, at + phrase.count(b" "), label, True) for phrase, label in phrases for at in find_phrase(line, phrase)
        ]
        for automaton in compiled(sources):
            if b" %s " % automaton.needed in line:
                found += [(first, last, automaton.label, False) for first, last in automaton.find(words)]
        return len(words), sorted(found)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                counts, found = zip(*map(scan, texts))
                places = [[dict(zip(("first", "last", "label", "named"), f)) for f in fs] for fs in found]
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(match))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = "doc_id long, n_words long, found array<struct<first: long, last: long, label: string, named: boolean>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, ddl)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What licences the texts of the ``documents`` table name or state.

    ``score`` is the share of a text's words that lie in a name or wording found: near
    1 for a licence file, near 0 for prose that mentions one.
    """
    scanned = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    named = F.filter("found", lambda f: f["named"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    def cover(state, f):
        """Words covered so far, and the first word after them; places come sorted by their first word."""
        new = F.greatest(f["last"] + 1 - F.greatest(f["first"], state["after"]), F.lit(0))
        return F.struct((state["words"] + new).alias("words"), F.greatest(state["after"], f["last"] + 1).alias("after"))

    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("after"))
    covered = F.aggregate("found", start, cover, lambda s: s["words"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda f: f["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda f: f["first"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.try_divide(covered, F.col("n_words")), F.lit(0.0)).alias("score"),
    )
