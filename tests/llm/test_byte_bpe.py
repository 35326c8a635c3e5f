from __future__ import annotations

import base64
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crease.llm.byte_bpe import decode_ids, encode_texts, load, vocabulary_path

from .rows import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranked():
    """The same vocabulary in the library whose ids count as right."""
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


PARTS = st.sampled_from(
    [" ", "  ", "\n", "\t", " ", "\x1c", "\x85", "a", "Word", "'s", "'", "12", "é", "🙂", "漢字", "<|endoftext|>", "!", "​"]
)


@given(st.lists(PARTS, max_size=14).map("".join) | st.text(max_size=30).filter(lambda t: t.isascii() or t.encode("utf-8", "ignore").decode() == t))
@settings(max_examples=600, deadline=None)
def test_pieces_give_the_ids_of_the_whole_text(ranked, text):
    bpe = load(vocabulary_path())
    ids, twice = bpe.encode([text, f"{text} {text}"])
    assert np.frombuffer(twice, "<u4").tolist() == ranked.encode_ordinary(f"{text} {text}")
    assert np.frombuffer(ids, "<u4").tolist() == ranked.encode_ordinary(text)
    assert bpe.table.decode(ids).decode() == text


def test_round_trip_over_odd_rows(spark):
    texts = [(1, "Plain text."), (2, None), (3, ""), (3, ""), (None, "🙂 split 漢"), (4, "word " * 60_000)]
    rows = decode_ids(encode_texts(documents(spark, texts), vocabulary_path()), vocabulary_path()).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in rows) == sorted((i or 0, t or "") for i, t in texts)
    assert encode_texts(documents(spark, []), vocabulary_path()).count() == 0


def test_offsets_cover_the_characters_of_each_token(spark):
    text = "Ça va 🙂 ok"
    row = encode_texts(documents(spark, [(1, text)]), vocabulary_path(), with_offsets=True).first()
    bpe = load(vocabulary_path())
    for i, a, b in zip(np.frombuffer(row.ids, "<u4").tolist(), row.starts, row.ends):
        assert bpe.table.bytes[i] in text[a:b].encode()
    assert (row.starts[0], row.ends[-1]) == (0, len(text))


def test_long_texts_are_encoded_in_parts(ranked, monkeypatch):
    monkeypatch.setattr("crease.llm.byte_bpe.PART", 10)
    text = "Some words,  two spaces \n and a-very-long-piece of text.\n\n The end " * 3
    assert np.frombuffer(load(vocabulary_path()).encode([text])[0], "<u4").tolist() == ranked.encode_ordinary(text)
