"""Word shingles of whole texts, as 64-bit hashes computed a batch at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
WORDS = 5
#: Bytes of text that are hashed at once; longer texts are hashed in parts.
CHUNK = 1 << 20

_BYTES = np.arange(256, dtype=np.uint64)
#: Every byte's value in a word: capital A to Z count as small letters.
_VALUE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1
_WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(WORDS)], dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every number over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word: a polynomial of its bytes, from running sums."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_WHITE[codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[codes] * _UP[: len(codes)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _DOWN[starts])


def _groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that fit in a chunk together; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) + 1 > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def _long_word(word: bytes) -> np.ndarray:
    """Hash of a word longer than a chunk, from the sums of its parts."""
    total, up = 0, 1
    for start in range(0, len(word), CHUNK):
        codes = np.frombuffer(word[start : start + CHUNK], dtype=np.uint8)
        total += up * int((_VALUE[codes] * _UP[: len(codes)]).sum(dtype=np.uint64))
        up = up * pow(_BASE, len(codes), 1 << 64) % (1 << 64)
    return mix(np.array([total % (1 << 64)], dtype=np.uint64))


def _long_text(text: bytes) -> np.ndarray:
    """Word hashes of a text longer than a chunk, cut at white space."""
    found, start = [], 0
    while start < len(text):
        end = min(start + CHUNK, len(text))
        if end < len(text):
            tail = text[start:end]
            cut = max(tail.rfind(bytes([b])) for b in (9, 10, 11, 12, 13, 32))
            if cut < 0:
                white = re.compile(rb"[\t-\r ]").search(text, end)
                end = white.start() if white else len(text)
                found.append(_long_word(text[start:end]))
                start = end
                continue
            end = start + cut + 1
        found.append(_word_hashes(text[start:end])[1])
        start = end
    return np.concatenate(found)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hash of every run of ``WORDS`` words."""
    n = len(words) - WORDS + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(WORDS if n > 0 else 0):
        total += words[k : k + n] * _PLACES[k]
    return mix(total)


def _set(words: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    if 0 < len(words) < WORDS:
        whole = (words * _PLACES[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        return mix(np.array([whole], dtype=np.uint64))
    return np.unique(shingles)


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of every text, sorted.

    Words are runs of characters other than ASCII white space, A to Z in lower
    case. A text with fewer than ``WORDS`` words has its whole sequence as the
    one shingle; a null text or one without words has none.
    """
    data = [t or b"" for t in texts]
    for a, b in _groups(data):
        if b - a == 1 and len(data[a]) >= CHUNK:
            words = _long_text(data[a])
            yield _set(words, _shingles(words))
            continue
        starts, words = _word_hashes(b"\n".join(data[a:b]))
        shingles = _shingles(words)
        ends = np.cumsum([len(t) + 1 for t in data[a:b]])
        cuts = [0, *np.searchsorted(starts, ends).tolist()]
        for i, j in zip(cuts, cuts[1:]):
            yield _set(words[i:j], shingles[i : max(i, j - WORDS + 1)])


def set_id(shingles: np.ndarray) -> int:
    """One signed number for a set of shingles, equal for equal sets."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def batch_sets(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """A batch in slices of ``rows`` rows, each with the shingle sets of its ``text``."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        yield part, list(shingle_sets(part.column("text").cast(pa.binary()).to_pylist()))
