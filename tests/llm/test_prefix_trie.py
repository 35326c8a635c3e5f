from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from crease.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, said int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, from every prefix of every conversation."""
    members = defaultdict(list)
    for i in sorted(conversations):
        for d in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:d])].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, ids in members.items():
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    return {
        (
            ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(path)).encode()).hexdigest(),
        )
        for path, ids in members.items()
    }


def rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(i, n, role, text, "x", 7) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def test_the_trie_of_random_conversations(spark):
    # Made-up turns: few different ones, so that most starts are shared.
    rng = random.Random(3)
    said = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", ""), ("userx", "é🙂")]
    conversations = {rng.randrange(10**6): rng.choices(said, [9, 2, 1, 1, 1], k=rng.choice([0, 1, 2, 4, 5, 8, 9])) for _ in range(400)}
    conversations |= {2_000_000 + i: [said[0]] * 6 for i in range(3000)} | {7: said * 9, 8: said * 9, 9: said * 8}
    ids = spark.createDataFrame([(i,) for i in [*conversations, 7]], "conv_id long")
    found = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows(conversations), SCHEMA), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(conversations)


def test_odd_rows(spark):
    # Made-up turns with nulls, equal numbers and a conversation without an id.
    given = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (2, 6, "", ""), (2, 6, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*g, "x", 1) for g in given], SCHEMA)
    expected = plain({1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", ""), ("", "")]})
    assert {tuple(r) for r in trie.prefix_trie(turns).collect()} == expected


@pytest.mark.parametrize("ids, expected", [([], 0), ([4, 5], 1)])
def test_no_turns(spark, ids, expected):
    turns = spark.createDataFrame([], SCHEMA)
    found = trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert {tuple(r) for r in found} == (plain({i: [] for i in ids}) if expected else set())
