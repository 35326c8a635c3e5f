from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crease.llm import byte_bpe, token_alignment
from crease.llm.tables import materialize

from .rows import documents

PATH_A = byte_bpe.vocabulary_path()
PATH_B = os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECES)
WORDS = ["the", "Étion", "schaft", "123", "don't", "漢字", "🙂", "<s>", "<|endoftext|>", "x" * 40, "a,b", "ﬁ", "é"]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(PATH_A)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PATH_B), byte_bpe.load(PATH_A).table, token_alignment.load_pieces(PATH_B)


def plain(text: str | None, libraries) -> tuple[int, int, str, Counter]:
    """Numbers of tokens, groups and linked pairs, by comparing all byte ranges of a text."""
    a, b, bytes_a, bytes_b = libraries
    if not text:
        return 0, 0, "", Counter()
    sides = [(a.encode(f" {text}", add_special_tokens=False).ids, bytes_a.bytes), (b.encode(text), bytes_b.bytes)]
    if any(b"".join(table[i] for i in ids) != f" {text}".encode() for ids, table in sides):
        return 0, 0, "", Counter()
    ranges = []
    for ids, table in sides:
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        ranges.append(list(zip(ids, [0, *ends], ends)))
    links = Counter((i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e)
    groups, start = [], 0
    for end in sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in ranges))
        start = end
    return len(ranges[0]), len(ranges[1]), ";".join(groups), links


@given(st.lists(st.lists(st.sampled_from([*WORDS, " ", "\n", "  ", "▁", "\0"]), max_size=12).map("".join) | st.text(max_size=20).filter(lambda t: t.encode("utf-8", "ignore").decode() == t), min_size=1, max_size=5))
@settings(max_examples=300, deadline=None)
def test_lockstep_links_what_overlaps(libraries, texts):
    texts = [t for t in texts if t] or ["a"]
    found = token_alignment.align([f" {t}" for t in texts], byte_bpe.load(PATH_A), token_alignment.load_pieces(PATH_B))
    for text, part in zip(texts, found):
        part = part or token_alignment.NOTHING
        n_a, n_b, groups, links = plain(text, libraries)
        assert (part.n_a, part.n_b, part.groups, part.n_links) == (n_a, n_b, groups, links.total())
        assert part.n_groups == (groups.count(";") + 1 if groups else 0)
        assert dict(zip(part.pairs.tolist(), part.times.tolist())) == {a << 16 | b: n for (a, b), n in links.items()}


def rows(libraries) -> list[tuple[int | None, str | None]]:
    """Odd rows: null, empty, equal and repeated ones, one of white space, one with B's space character, a long one."""
    long = " ".join(WORDS[i * i % len(WORDS)] for i in range(3000))
    return [(1, "the the schaft"), (2, None), (3, ""), (4, "the the schaft"), (4, "the 漢字"), (None, "don't"), (6, " \n "), (7, "a▁b"), (8, long)]


@pytest.mark.parametrize("broadcast", [250_000, 30, 0])
def test_links_are_weighed_by_the_corpus(spark, libraries, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    given_ = rows(libraries)
    docs = documents(spark, given_).selectExpr("*", "1 as a", "2 as links", "3 as docs")
    table = materialize(token_alignment.align_texts(docs, PATH_A, PATH_B), "test", "row")
    weights = {r.row: (r.n_best, r.count_sum) for r in token_alignment.weigh_links(table, "row").collect()}
    found = Counter((r.doc_id, r.n_links, r.groups, *weights.get(r.row, (0, 0))) for r in table.collect())
    aligned = [(i, *plain(t, libraries)) for i, t in given_]
    held = Counter(pair for *_, links in aligned for pair in links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = Counter(
        (i, links.total(), groups, sum(n for (a, b), n in links.items() if held[a, b] == most[a]), sum(n * held[p] for p, n in links.items()))
        for i, _, _, groups, links in aligned
    )
    assert found == expected


def test_long_texts_are_aligned_in_parts(spark, libraries, monkeypatch):
    text = " ".join(WORDS * 20)
    whole = token_alignment.align([f" {text}"], byte_bpe.load(PATH_A), token_alignment.load_pieces(PATH_B))[0]
    monkeypatch.setattr(byte_bpe, "PART", 100)
    monkeypatch.setattr(token_alignment, "BATCH", 250)
    parts = [p for batch in token_alignment._batches([text]) for p in token_alignment.align([t for _, t in batch], byte_bpe.load(PATH_A), token_alignment.load_pieces(PATH_B))]
    joined = token_alignment._joined(parts)
    assert len(parts) > 5 and joined[:5] == whole[:5]
    assert joined.pairs.tolist() == whole.pairs.tolist() and joined.times.tolist() == whole.times.tolist()


def test_the_documents_table(spark, libraries, tmp_path):
    given_ = rows(libraries)
    documents(spark, given_).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignments(spark, str(tmp_path)).collect()
    expected = Counter((i, hashlib.sha256(g.encode()).hexdigest() if g else "") for i, (_, _, g, _) in ((i, plain(t, libraries)) for i, t in given_))
    assert Counter((r.doc_id, r.groups_sha256) for r in found) == expected
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_alignment.document_alignments(spark, f"{tmp_path}/none").collect() == []
