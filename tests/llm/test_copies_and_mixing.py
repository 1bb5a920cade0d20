"""Exact copies and source mixing against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from casaflow.llm import exact_copies, mixing
from tests.llm.conftest import as_documents


def test_exact_copies(odd_docs, odd_rows, no_docs):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in odd_rows}
    groups = {}
    for doc_id, text in plain.items():
        groups.setdefault(text, []).append(doc_id)
    rows = exact_copies.exact_copies(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        group = groups[plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
    assert exact_copies.exact_copies(no_docs).count() == 0


@pytest.mark.parametrize("bits", [0, 3])
def test_merged_filters_equal_the_filter_of_all(bits):
    values = np.random.default_rng(1).integers(0, 2**63, 500).astype("uint64") * np.uint64(2)
    values = np.concatenate([values, values[:200], values[:10]])
    merged = {}
    for part in np.array_split(values, 4):
        for quotient, remainders, counts in exact_copies.build_filter(part, bits):
            merged.setdefault(quotient, []).append((remainders, counts))
    got = {q: exact_copies.merge_blocks(blocks) for q, blocks in merged.items()}
    for quotient, remainders, counts in exact_copies.build_filter(values, bits):
        assert got[quotient][0].tolist() == remainders.tolist() and got[quotient][1].tolist() == counts.tolist()


def _targets(sizes, weights, most):
    """Share, cut what is above its limit, share that excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while rest > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_mixing_plan(spark, odd_docs, odd_rows, no_docs):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in odd_rows}
    sources = {}
    for i, _, s in odd_rows:
        sources.setdefault(s, []).append(i)
    sizes = {s: sum(size[i] for i in ids) for s, ids in sources.items()}
    target = _targets(sizes, (5, 2, 1), 3)
    rows = {r.doc_id: r for r in mixing.mixing_plan(odd_docs).collect()}
    assert len(rows) == len(odd_rows)
    for source, ids in sources.items():
        assert sum(rows[i].taken for i in ids) == round(target[source])
        for i in ids:
            assert rows[i].size == size[i] and rows[i].source_size == sizes[source]
            assert rows[i].target == pytest.approx(target[source]) and 0 <= rows[i].taken <= 3 * size[i]
    again = {r.doc_id: r for r in mixing.mixing_plan(odd_docs.repartition(3)).collect()}
    assert again == rows
    assert mixing.mixing_plan(no_docs).count() == 0
    assert mixing.mixing_plan(as_documents(spark, [(1, None, "a"), (2, "", None)])).count() == 2


def test_mixed_documents_hold_the_planned_words(odd_docs):
    plan = mixing.mixing_plan(odd_docs)
    mixed = mixing.mixed_documents(odd_docs, plan)
    assert mixed.columns == odd_docs.columns
    words = {}
    for row in mixed.collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
    assert words == {r.doc_id: r.taken for r in plan.collect() if r.taken}
