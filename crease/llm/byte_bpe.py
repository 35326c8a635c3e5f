"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a ``tokenizers`` file. Its tokens are written in characters
that stand for bytes, one for each of the 256 bytes; :func:`byte_characters`
gives that table, and decoding applies it backwards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: File of the vocabulary in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.json"
#: Pieces of text whose ids a Python worker remembers, and as many that it used before.
REMEMBERED = 300_000
#: New pieces that are encoded as one text.
JOINED = 500
#: Characters after which a text is encoded in parts, and rows encoded at once; both bound a worker's memory.
PART = 1_000_000
ROWS = 500


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> dict[str, int]:
    """The byte for which each character of a token stands.

    Printable characters of Latin-1 stand for their own byte; the other bytes,
    in order, have the characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTable:
    """The bytes of every token of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parsed = json.load(file)
        table = byte_characters()
        tokens = parsed["model"]["vocab"]
        added = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        self.bytes = [b""] * (max([*tokens.values(), *added]) + 1)
        for token, i in tokens.items():
            self.bytes[i] = added[i] if i in added else bytes(table[c] for c in token)
        for i, content in added.items():
            self.bytes[i] = content
        self.lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the tokens, joined; a character split between tokens comes out whole."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> np.ndarray:
        """First character and the one after the last of every token, as rows.

        Characters count as touched if any of their bytes is in the token, so
        the tokens of a split character all have its place.
        """
        if not ids:
            return np.empty((0, 2), dtype=np.int64)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])
        starts = ends - self.lengths[np.frombuffer(ids, dtype="<u4")]
        return np.stack([character[starts], character[ends - 1] + 1], axis=1)


class ByteBpe:
    """One vocabulary, ready to encode in a Python worker.

    The split pattern always cuts before a space that stands before a non-space,
    so texts are encoded in such pieces. Ids of common pieces are remembered and
    new pieces are encoded together.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a special token's string in a text is ordinary text
        self.table = table(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of all ``pieces``; what was not asked for lately is forgotten."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = pieces.difference(self.known)
        back = new.intersection(self.older)
        self.known.update(zip(back, map(self.older.__getitem__, back)))
        new -= back
        first = [p for p in new if not p.startswith(" ")]
        self.known.update(zip(first, (i.tobytes() for i in self._ids(first))))
        later = list(new.difference(first))
        groups = [later[i : i + JOINED] for i in range(0, len(later), JOINED)]
        for group, ids in zip(groups, self._ids(["".join(g) for g in groups])):
            ends = np.cumsum([len(p.encode()) for p in group])
            cuts = np.searchsorted(np.cumsum(self.table.lengths[ids]), ends, side="left") + 1
            data, at = ids.tobytes(), 0
            for piece, cut in zip(group, (4 * cuts).tolist()):
                self.known[piece] = data[at:cut]
                at = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        parts = [[_pieces(part) for part in _parts(text)] for text in texts]
        self._learn(set().union(*(pieces for text in parts for pieces, cut in text if cut)))
        return [
            b"".join(
                b"".join(map(self.known.__getitem__, pieces)) if cut else self._ids(pieces)[0].tobytes()
                for pieces, cut in text
            )
            for text in parts
        ]


def _parts(text: str) -> Iterator[str]:
    """A long text in parts of about ``PART`` characters, cut where pieces are."""
    start = 0
    while len(text) - start > PART and (cut := re.compile(r"(?<=\S) (?=\S)").search(text, start + PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _pieces(part: str) -> tuple[list[str], bool]:
    """The pieces of a part and True; the part alone and False if white space follows a space in it."""
    if "\0" in part or re.search(r" \s", part):
        return [part], False
    return part.replace(" ", "\0 ").split("\0"), True


@cache
def table(path: str) -> ByteTable:
    """The bytes of a vocabulary's tokens, read once in each Python worker."""
    return ByteTable(path)


@cache
def load(path: str) -> ByteBpe:
    """The encoder of a vocabulary, read once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpe(path)


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A batch in slices of ``ROWS`` rows, each with its texts; null counts as empty."""
    for start in range(0, batch.num_rows, ROWS):
        part = batch.slice(start, ROWS)
        yield part, [t or "" for t in part.column("text").to_pylist()]


def encode_texts(docs: DataFrame, path: str, with_offsets: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every row, without special tokens.

    Returns ``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit), and
    with ``with_offsets`` also ``starts`` and ``ends``, the characters of each
    token in the text. A null text counts as empty and has no ids. Rows are not
    merged, whatever their ids; other columns are not read.
    """
    fields = [pa.field("doc_id", pa.int64()), pa.field("ids", pa.binary())]
    if with_offsets:
        fields += [pa.field("starts", pa.list_(pa.int64())), pa.field("ends", pa.list_(pa.int64()))]
    schema = pa.schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for part, texts in text_slices(batch):
                ids = bpe.encode(texts)
                columns = [part.column("doc_id"), pa.array(ids, pa.binary())]
                if with_offsets:
                    places = [bpe.table.offsets(t, i) for t, i in zip(texts, ids)]
                    columns += [pa.array([p[:, side] for p in places], pa.list_(pa.int64())) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = "doc_id long, ids binary" + ", starts array<long>, ends array<long>" * with_offsets
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ddl)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``, to every row; null ids give no bytes.

    Bytes, not a string: ids need not end at a character's end. A column
    ``decoded`` that is there already is replaced.
    """

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([table(path).decode(i.as_py() or b"") for i in ids], pa.binary())

    return encoded.drop("decoded").withColumn("decoded", decoded("ids"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of the whole ``documents`` table."""
    path = vocabulary_path(tokenizers)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
