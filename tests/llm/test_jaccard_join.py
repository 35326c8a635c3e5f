from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import jaccard_join, shingles
from crease.llm.components import connected_components
from crease.llm.jaccard_join import drop_near_duplicates, near_duplicates

from .rows import documents


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every document, from all pairs."""
    sets = {i: shingle_set(t) for i, t in texts}
    part = {i: i for i in sets}

    def root(i: int) -> int:
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                part[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"w{rng.randrange(400)}"] * rng.randrange(2)
        words = words or ["w"]
    return " ".join(words)


@pytest.mark.parametrize("frequent", [2, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng = random.Random(frequent)
    line = [f"common{i}" for i in range(12)]  # a passage that many texts share
    texts: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "One  TWO"), (5, "two one")]
    for size in (4, 7, 9, 16, 30, 60, 150):
        for _ in range(4):
            base = [f"w{rng.randrange(400)}" for _ in range(size)] + (line if rng.random() < 0.5 else [])
            texts += [(len(texts) + k, edited(rng, base, rng.randrange(5))) for k in range(9)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == brute_force(texts)
    assert len({c for _, c in found.values()}) < len(texts) - 50


def test_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join([*base[: i % 190], f"new{i}", *base[i % 190 + 1 :]])) for i in range(10, 400)]
    texts += [(i, " ".join(base)) for i in range(400, 600)]
    found = near_duplicates(documents(spark, texts)).select("component_id").distinct().collect()
    assert [r.component_id for r in found] == [10]


def test_one_row_of_each_group_is_kept_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text), (7, text), (None, text + " end"), (3, None), (3, None), (4, "other words")]
    docs = documents(spark, rows).withColumn("set_id", F.lit("mine"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "")[:5] for r in kept.collect()) == ["", "", "other", "w0 w1"]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_least_id_of_a_group_stays(spark):
    texts = [" ".join(f"w{k}x{i}" for i in range(50)) for k in range(6)]
    docs = documents(spark, [(10 * k + j, texts[k] + " end" * (j + 1)) for k in range(6) for j in range(3)])
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 10, 20, 30, 40, 50]


def test_texts_hashed_in_parts_have_the_same_shingles(monkeypatch):
    text = (" ".join(f"Word{i}" for i in range(300))).encode()
    whole = next(shingles.shingle_sets([text]))
    monkeypatch.setattr(shingles, "CHUNK", 200)
    parts = list(shingles.shingle_sets([b"a b", text, None, b"x" * 900]))
    assert np.array_equal(parts[1], whole)
    assert [len(p) for p in parts][:3] == [1, 296, 0]


def test_words_longer_than_a_chunk_are_one_word(monkeypatch):
    texts = [b"a b c " + b"Xyz" * 300 + b" d e f", b"w" * 900, b"a\n" + b"q" * 400 + b"\t" + b"r" * 201]
    whole = [s.tolist() for s in shingles.shingle_sets(texts)]
    monkeypatch.setattr(shingles, "CHUNK", 200)
    assert [s.tolist() for s in shingles.shingle_sets(texts)] == whole


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, 140), (1, 2), (5, 5)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.vertex: r.component for r in found} == {v: 7 for v in [7, *range(100, 141)]} | {1: 1, 2: 1}


def test_texts_of_repeated_and_missing_ids_keep_their_links(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(5, a), (3, a), (5, b), (9, b + " more"), (None, c), (8, c + " more")]
    found = near_duplicates(documents(spark, rows)).select("doc_id", "component_id").collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 8), (3, 3), (5, 3), (5, 5), (8, 8), (9, 5)]
