"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from casaflow.llm import near_copies
from casaflow.llm.components import connected_components
from tests.llm.conftest import as_documents


def _groups(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        own = [bytes(w) for w in (text or "").encode().lower().split()]
        sets[doc_id] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for place, a in enumerate(ids):
        for b in ids[:place]:
            union = len(sets[a] | sets[b])
            if union and 100 * len(sets[a] & sets[b]) >= percent * union and find(a) != find(b):
                top[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def _made_up(rng):
    """Families of a text with more and more words changed, copies, and odd rows."""
    words = [a + b for a in "bcdfgh" for b in ("an", "el", "OR", "ié")]
    rows = [None, "", " \n", "one", "ONE", "one two three", "one two  three"]
    shared = " ".join(rng.choices(words, k=25))
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(8, 200))
        for _ in range(6):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = rng.choice(words)
        rows += [rows[-1], rows[-1].upper(), shared + " " + " ".join(rng.choices(words, k=30))]
    return [(3 * i - 4, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize(("words", "block"), [(4, 500_000), (5, 300)])
def test_groups_equal_brute_force(spark, monkeypatch, words, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = _made_up(random.Random(words))
    docs = as_documents(spark, [(i, t, None) for i, t in rows]).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs, words, 80).collect()}
    assert got == _groups(rows, words, 80)


def test_a_copy_without_an_id_does_not_stand_for_the_others(spark):
    text = " ".join(f"w{n}" for n in range(100))
    docs = as_documents(spark, [(None, text, None), (5, text, None), (3, text, None), (2, text + " more", None), (9, "other words", None)])
    got = {r.doc_id: (r.component_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert got == {None: (2, False), 5: (2, False), 3: (2, False), 2: (2, True), 9: (9, True)}


def test_families_are_compared_as_by_brute_force():
    rng = np.random.default_rng(8)
    pool = rng.integers(0, 2**63, 60).astype("uint64")
    template = rng.integers(0, 2**63, 30).astype("uint64")  # what all sets of a family have in common
    for trial in range(60):
        bases = [rng.choice(pool, rng.integers(1, 40)) for _ in range(4)]
        sets = [np.unique(np.concatenate([b[rng.random(len(b)) > 0.06], rng.choice(pool, 1), template[: trial % 31]])) for b in bases for _ in range(8)]
        sides = rng.integers(0, 2, len(sets)) if trial % 2 else np.zeros(len(sets), int)
        want = list(range(len(sets)))
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                shared = len(np.intersect1d(one, other))
                if 100 * shared >= 80 * (len(one) + len(other) - shared) and (trial % 2 == 0 or sides[a] != sides[b]):
                    low, high = sorted((want[a], want[b]))
                    want = [low if group == high else group for group in want]
        assert near_copies.local_groups(sets, sides, 80).tolist() == want


def test_no_documents(no_docs):
    assert near_copies.near_copies(no_docs).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 2**63, 3000).astype("uint64")
    for shared in (100, 500, 900):
        pairs = [(pool[:1000], pool[1000 - shared : 2000 - shared])]
        a, b = near_copies.signatures(pairs[0])
        assert abs((a == b).mean() - shared / (2000 - shared)) < 0.13
    small = near_copies.signatures([pool[:1], pool[:0], pool[:1], pool[:2]])
    assert (small[0] == small[2]).all() and not small[1].any() and 0.2 < (small[0] == small[3]).mean() < 0.8


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}
