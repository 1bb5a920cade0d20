"""The prefix trie against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from casaflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for own, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(own)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, nodes = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + (len(members[prefix]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        nodes.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                      len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


def _compare(spark, conversations, **limits):
    turns = [(own, place, *turn, "x") for own, said in conversations.items() for place, turn in enumerate(said)]
    ids = spark.createDataFrame([(own,) for own in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, **limits)
    assert sorted(map(tuple, got.collect()), key=str) == _trie(conversations)


@pytest.mark.parametrize("limits", [{}, {"section": 3}, {"too_large": 5}, {"section": 4, "too_large": 8}])
def test_trie_equals_brute_force_with_any_section_and_container(spark, limits):
    rng = random.Random(3)
    said = [(role, text) for role in ("user", "") for text in ("hello there", "", "a b\tc", "wörd\n")]
    conversations = {own: [rng.choice(said[:3]) for _ in range(rng.randrange(9))] for own in range(60)}
    conversations |= {own: [said[0]] * 4 + [said[own % 8]] for own in range(60, 90)}  # a hot beginning
    conversations |= {own: said for own in range(90, 110)} | {-1: []}  # equal ones, and one without turns
    _compare(spark, conversations, **limits)


def test_nulls_ties_and_no_conversations(spark):
    rows = [(1, None, None, "b"), (1, 2, "user", None), (2, None, "", "b"), (2, 2, "user", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = {r.depth: r for r in prefix_trie(turns).collect()}
    assert {depth: (r.n_convs, r.conv_id, r.saved_tokens) for depth, r in got.items()} == {0: (2, 1, 1), 1: (2, 1, 1), 2: (2, 1, 0)}
    tied = spark.createDataFrame([(own, 1, "user", text, "x") for own, texts in ((1, "ab"), (2, "ba")) for text in texts], SCHEMA)
    assert prefix_trie(tied).count() == 3
    assert prefix_trie(turns.where("false")).count() == 0
