from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crease.llm.byte_bpe import load, vocabulary_path
from crease.llm.packing import best_fit, pack_documents

from .rows import documents


@given(st.lists(st.integers(1, 40), max_size=200))
@settings(max_examples=200, deadline=None)
def test_every_piece_has_its_own_place(lengths):
    counts = Counter(lengths)
    places = defaultdict(list)
    seen = Counter()
    for length, first, last, sequence, offset in best_fit(counts, 40):
        for k in range(last - first + 1):
            places[sequence + k].append((offset, length))
            seen[length] += 1
    assert seen == counts
    assert sorted(places) == list(range(len(places)))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 40


def test_few_sequences_are_used():
    rng = random.Random(1)
    lengths = [min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000)]
    used = sum(last - first + 1 for _, first, last, _, offset in best_fit(Counter(lengths), 1024) if not offset)
    assert used <= 1.002 * sum(lengths) / 1024 + 1


def test_packed_ids_give_the_texts_back(spark):
    texts = [(1, "word " * 90), (2, None), (3, ""), (4, "a"), (4, "a"), (None, "b c"), (5, "Some more words. " * 30)]
    rows = pack_documents(documents(spark, texts), vocabulary_path(), capacity=32, with_ids=True).collect()
    read = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 128
        assert not r.piece or r.length == 32
        read[r.doc_id].append((r.start, r.piece, bytes(r.ids)))
    for doc_id, text in texts:
        if doc_id != 4:
            ids = b"".join(p[2] for p in sorted(read[doc_id]))
            assert np.frombuffer(ids, "<u4")[-1] == 2
            assert load(vocabulary_path()).table.decode(ids[:-4]).decode() == (text or "")
    assert len(read[4]) == 2
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack_documents(documents(spark, []), vocabulary_path()).count() == 0
