"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers' tokens of a text, a byte-level BPE (A) and a piece model (B), join
to the same bytes. Two tokens are *linked* where their byte ranges overlap, and a
text is *cut* into groups wherever a token of both ends. Links and cuts are found
by a merge of the two token sequences. All documents of a batch are merged in
lockstep: one vector holds a pair of pointers for each, every step links what the
pointers show and moves those whose token ends first, and finished documents leave
the vector.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from . import byte_bpe
from .byte_bpe import _parts, _pieces
from .tables import materialize

#: File of the piece model in the tokenizer folder.
PIECES = "piece_bpe_32k.model"
#: Characters of text that a worker aligns at once, which bounds its memory.
BATCH = 2_000_000
#: Tokens after which a long document gets a further pair of pointers, at its next cut.
LANE = 256
#: Most id pairs that are broadcast with their counts: the most frequent ones, some ten megabytes.
BROADCAST_PAIRS = 250_000


class PieceBpe:
    """A piece model, ready to encode in a Python worker.

    No piece goes on over a space, so texts are encoded word by word, and the ids
    of words seen before are remembered.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces of several words, which can't be encoded word by word")
        self.bytes = [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)
        self.space = np.array([self.model.piece_to_id("▁")], dtype="<u4").tobytes()
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that start with a space, which the model itself puts before them."""
        return [np.array(i, dtype="<u4").tobytes() for i in self.model.encode([t[1:] for t in texts], num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, each starting with a space, as little-endian unsigned 32-bit integers."""
        cut = [_pieces(t) for t in texts]
        if len(self.known) > byte_bpe.REMEMBERED:
            self.known = {}
        new = list(set().union(*(pieces for pieces, words in cut if words)).difference(self.known))
        self.known.update(zip(new, self._ids(new)))
        self.known[" "] = self.space
        return [
            b"".join(map(self.known.__getitem__, pieces)) if words else self._ids(pieces)[0] for pieces, words in cut
        ]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the tokens, joined."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def start_pointers(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of A and B at which merging starts.

    That is the first token of every document (``firsts``, by A) and, in long ones,
    the token after the next common end every ``LANE`` tokens.
    """
    found, tried = [firsts], np.arange(LANE, len(ends_a), LANE)
    while len(tried):
        end = ends_a[tried - 1]
        common = ends_b[np.searchsorted(ends_b, end)] == end
        found.append(tried[common])
        tried = tried[~common] + 1
        tried = tried[tried < len(ends_a)]
    a = np.unique(np.concatenate(found))
    return a, np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the tokens of all documents of a batch at once.

    ``ends_a`` and ``ends_b`` are the last bytes of all tokens, counted through the
    whole batch. Returns the linked tokens of A and of B, in order, and whether both
    end there. Every step moves a pointer, so the sum of two pointers is a place of
    its own for each link.
    """
    linked = np.full(len(ends_a) + len(ends_b), -1, dtype=np.int64)
    cut = np.zeros(len(linked), dtype=bool)
    a, b = start_pointers(ends_a, ends_b, firsts)
    stop = np.append(a[1:], len(ends_a))[: len(a)]
    while len(a):
        end_a, end_b, place = ends_a[a], ends_b[b], a + b
        linked[place] = a
        cut[place] = end_a == end_b
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    places = np.flatnonzero(linked >= 0)
    return linked[places], places - linked[places], cut[places]


class Part(NamedTuple):
    """The alignment of a document or of a part of it."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: np.ndarray
    times: np.ndarray


#: Of a text without tokens.
NOTHING = Part(0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


@cache
def _digits(size: int) -> np.ndarray:
    """The decimal digits of the numbers below ``size`` as bytes, filled up with zeros."""
    return np.array([str(i).encode() for i in range(size)], dtype="S5").view(np.uint8).reshape(size, 5)


def _written(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Six characters for every token, group after group: its id and what follows it."""
    next_a, next_b = last_a + 1, last_b + 1
    group_a, group_b = np.diff(next_a, prepend=0), np.diff(next_b, prepend=0)
    at_a = np.arange(len(ids_a)) + np.repeat(next_b - group_b, group_a)
    at_b = np.arange(len(ids_b)) + np.repeat(next_a, group_b)
    out = np.empty((len(ids_a) + len(ids_b), 6), dtype=np.uint8)
    digits = _digits(100_000)
    out[at_a, :5], out[at_b, :5] = digits[ids_a], digits[ids_b]
    out[:, 5] = ord(",")
    out[at_a[last_a], 5], out[at_b[last_b], 5] = ord("|"), ord(";")
    return out


def align(texts: list[str], a: byte_bpe.ByteBpe, b: PieceBpe) -> list[Part | None]:
    """Align the tokens of texts that start with a space; None where the tokens don't join to the text."""
    ids = [a.encode(texts), b.encode(texts)]
    right = [t.encode() == a.table.decode(i) == b.decode(j) for t, i, j in zip(texts, *ids)]
    ids_a, ids_b = (np.frombuffer(b"".join(i for i, ok in zip(side, right) if ok), dtype="<u4").astype(np.int64) for side in ids)
    until_a, until_b = (np.cumsum([len(i) // 4 if ok else 0 for i, ok in zip(side, right)]) for side in ids)
    firsts = np.unique(np.append(0, until_a[:-1]))
    ends_a, ends_b = np.cumsum(a.table.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    link_a, link_b, cut = lockstep(ends_a, ends_b, firsts[firsts < len(ids_a)])
    written = _written(ids_a, ids_b, link_a[cut], link_b[cut])

    text = np.searchsorted(until_a, link_a, side="right")
    pairs, times = np.unique(text << 33 | ids_a[link_a] << 16 | ids_b[link_b], return_counts=True)
    ranges = [np.searchsorted(keys, np.arange(len(texts) + 1)) for keys in (text, text[cut], pairs >> 33)]
    out: list[Part | None] = []
    start_a = start_b = 0
    for i, (end_a, end_b) in enumerate(zip(until_a.tolist(), until_b.tolist())):
        n_links, n_groups, n_pairs = (slice(*r[i : i + 2].tolist()) for r in ranges)
        groups = written[start_a + start_b : end_a + end_b].tobytes().translate(None, b"\0")[:-1].decode()
        out.append(
            Part(
                end_a - start_a, end_b - start_b, n_groups.stop - n_groups.start, n_links.stop - n_links.start,
                groups, pairs[n_pairs] & (1 << 33) - 1, times[n_pairs],
            )
            if right[i]
            else None
        )
        start_a, start_b = end_a, end_b
    return out


def _joined(parts: list[Part | None]) -> Part:
    """The alignment of a document from those of its parts, which meet at cuts."""
    if not parts or None in parts:
        return NOTHING
    if len(parts) == 1:
        return parts[0]
    pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(place, np.concatenate([p.times for p in parts]), len(pairs)).astype(np.int64)
    totals = [sum(p[i] for p in parts) for i in range(4)]
    return Part(*totals, ";".join(p.groups for p in parts), pairs, times)


def _batches(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """The parts of all texts with the number of their text, about ``BATCH`` characters together."""
    batch, size = [], 0
    for row, text in enumerate(texts):
        for part in _parts(f" {text}") if text else ():
            batch.append((row, part))
            size += len(part)
            if size > BATCH:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of the whole ``text`` of every row, put after one space.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of links ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``)
    and ``links``, an array of the linked ids ``a`` and ``b`` with the ``times`` that
    they are linked. Special tokens are not used; their strings are ordinary text.
    A text that is null or empty, or whose tokens don't join to it (one that has the
    character which stands for a space in B), has no tokens. Rows are not merged,
    whatever their ids; other columns are not read.
    """
    kinds = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64()}
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
    schema = pa.schema([*kinds.items(), ("groups", pa.string()), ("links", pa.list_(link))])

    def aligned(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_bpe.load(path_a), load_pieces(path_b)
        for batch in rows:
            for piece, texts in byte_bpe.text_slices(batch):
                parts: list[list[Part | None]] = [[] for _ in texts]
                for numbered in _batches(texts):
                    for (row, _), part in zip(numbered, align([t for _, t in numbered], a, b)):
                        parts[row].append(part)
                whole = [_joined(p) for p in parts]
                pairs = np.concatenate([w.pairs for w in whole])
                fields = [pairs >> 16, pairs & 0xFFFF, np.concatenate([w.times for w in whole])]
                structs = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], fields=list(link))
                offsets = np.cumsum([0, *(len(w.pairs) for w in whole)]).astype(np.int32)
                numbers = [pa.array([w[i] for w in whole], pa.int64()) for i in range(4)]
                columns = [piece.column("doc_id"), *numbers, pa.array([w.groups for w in whole], pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, structs)], schema=schema)

    ddl = ", ".join(f"{k} long" for k in kinds) + ", groups string, links array<struct<a: int, b: int, times: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ddl)


@cache
def load_pieces(path: str) -> PieceBpe:
    """The piece model, read once in each Python worker."""
    return PieceBpe(path)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids the number of rows that have it, ``docs``, and whether its A id has no more frequent one."""
    counted = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("docs"))
    most = counted.groupBy("a").agg(F.max("docs").alias("most"))
    return counted.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, row: str) -> DataFrame:
    """How well the corpus supports the links of every row of ``aligned``, a written table with the unique id ``row``.

    Returns ``row``, ``n_best`` (links whose pair is the most frequent of its A id)
    and ``count_sum`` (the rows that have a link's pair, summed over the links).
    Rows without links are left out. The most frequent pairs, at most
    ``BROADCAST_PAIRS``, are joined where the rows lie; any others are shuffled, and
    each of those has few rows.
    """
    pairs = materialize(count_pairs(aligned), "pairs")
    power = F.floor(F.log2("docs")).cast("int")
    sizes = dict(pairs.groupBy(power.alias("power")).count().collect())
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= BROADCAST_PAIRS:
        least -= 1
        held += sizes.get(least, 0)
    frequent = F.broadcast(pairs.where(power >= least))
    links = aligned.select(row, F.explode("links").alias("l")).select(row, "l.a", "l.b", "l.times")
    joined = links.join(frequent, ["a", "b"])
    if least > 0:
        rare = links.join(frequent, ["a", "b"], "left_anti").join(pairs.where(power < least), ["a", "b"])
        joined = joined.unionByName(rare)
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
    return joined.groupBy(row).agg(best.alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align both tokenizers over the ``documents`` table and weigh every document's links by the corpus."""
    path_b = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = align_texts(docs, byte_bpe.vocabulary_path(tokenizers), path_b)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    table = materialize(found.withColumn("groups_sha256", digest).drop("groups"), "alignments", "__row")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return table.drop("links").join(weigh_links(table, "__row"), "__row", "left").select(
        *counts, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256"
    )
