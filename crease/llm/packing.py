"""Best-fit packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import load, text_slices, vocabulary_path
from .tables import materialize, number_rows

#: Tokens in a sequence, and the token that ends a document.
CAPACITY = 1024
END = 2

PLACEMENT = "length int, first long, last long, first_sequence long, offset long"


def document_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Encode every whole text, end it with ``end`` and cut what is longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and
    ``ids`` (little-endian unsigned 32-bit). All pieces of a document but the
    first have ``capacity`` tokens. A null text counts as empty.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for part, texts in text_slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), bpe.encode(texts)):
                    ids += last
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (i, j) in enumerate(zip(edges, edges[1:])):
                        piece = ids[4 * i : 4 * j]
                        rows.append((doc_id, k, i, j - i, zlib.crc32(piece), piece))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces, counted by length, in rounds.

    Pieces of a length are alike, and so are gaps, so both are held as runs. In a
    round every run of pieces, longest first, sweeps to its successor, the run of
    the smallest gaps that it fits; where more pieces want gaps than there are,
    those of lower rank get them and the others sweep on. A gap takes one piece a
    round and is then updated. When no gap takes a piece, as many sequences are
    opened as the rest fills. Returns runs of placements: length, rank of the
    first and last piece, sequence of the first, and the offset in all of them.
    """
    left = {length: [0, n] for length, n in sorted(counts.items(), reverse=True) if n}  # next rank, pieces left
    gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences
    placed, opened = [], 0
    while left:
        if not gaps or gaps[-1][0] < min(left):
            pieces = sum(n for _, n in left.values())
            new = min(pieces, -(-sum(length * n for length, (_, n) in left.items()) // capacity))
            gaps.append((capacity, opened, new))
            opened += new
        filled = []
        for length in list(left):
            rank, n = left[length]
            at = bisect_left(gaps, (length, -1, -1))
            end = at
            while n and end < len(gaps):
                free, sequence, room = gaps[end]
                used = min(n, room)
                placed.append((length, rank, rank + used - 1, sequence, capacity - free))
                if free > length:
                    filled.append((free - length, sequence, used))
                rank, n = rank + used, n - used
                if used < room:
                    gaps[end] = (free, sequence + used, room - used)
                    break
                end += 1
            del gaps[at:end]
            if n:
                left[length] = [rank, n]
            else:
                del left[length]
        gaps = sorted(gaps + filled)
    return placed


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled from 0 without gaps. Pieces of a length are ranked by
    all tasks; what is decided in one place are the numbers of pieces of each
    length, at most ``capacity`` of them for any number of documents.
    """
    spark = pieces.sparkSession
    table = materialize(pieces, "pieces", "__row")
    counts = {int(r["length"]): r["count"] for r in table.groupBy("length").count().collect()}
    placed = spark.createDataFrame(best_fit(counts, capacity), PLACEMENT).withColumnRenamed("length", "__length")
    ranked = number_rows(table, ["length"], "__row", "__rank")
    here = (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(placed), here).select(
        *pieces.columns, (F.col("first_sequence") + F.col("__rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row for each piece of :func:`document_pieces` with its ``sequence_id``
    and ``offset``; ``with_ids`` keeps the ids. Every row of ``docs`` is packed,
    repeated ones too; an empty table gives no rows.
    """
    pieces = document_pieces(docs, path, capacity)
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), capacity)


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(tokenizers))
