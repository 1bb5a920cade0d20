"""Hard negatives against all inner products, computed one by one."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from casaflow.llm import hard_negatives
from casaflow.llm.hard_negatives import mine_hard_negatives, pack, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _mine(rows, every, best, percent):
    used = [(i, [math.floor(4 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, v, label in used:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), other, own) for other, w, own in used if other != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:best]:
            near = [s for s in scores if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p][:best]
            found += [(anchor, positive, rank, other, -p, -s) for rank, (s, other, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [16384, 40])
def test_negatives_equal_brute_force_in_blocks_of_any_size(spark, monkeypatch, block):
    for name in ("CANDIDATES", "ANCHORS", "AT_ONCE"):
        monkeypatch.setattr(hard_negatives, name, block // 4 if name == "AT_ONCE" else block)
    rng = random.Random(1)
    rows = [(i, [rng.choice((-1.0, -0.3, 0.3, 0.8, 1.0)) for _ in range(5)], rng.randrange(3)) for i in range(300)]
    rows += [(i, rows[0][1], i % 3) for i in range(300, 330)]  # many equal vectors, so that ids decide
    rows += [(330, None, 1), (331, [1.0] * 5, None), (340, [1.0, None, 1.0, 1.0, 1.0], 1), (350, [float("nan")] * 5, 1),
             (360, [float("inf")] * 5, 1), (370, [1.0, 1.0], 1), (380, [], 2), (None, [1.0] * 5, 1)]
    got = mine_hard_negatives(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA), scale=4, every=10, positives=3, negatives=3, percent=70)
    assert sorted(map(tuple, got.collect())) == _mine(rows, 10, 3, 70)


def test_no_vectors_and_no_anchors_give_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0], 0, "x")], SCHEMA)
    assert mine_hard_negatives(vectors).count() == mine_hard_negatives(vectors.where("false")).count() == 0


@pytest.mark.parametrize("largest", [1, 100, 5000, 10**6, 10**8])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(0)
    anchors, candidates = (rng.integers(-largest, largest + 1, (n, 7)) for n in (4, 11))
    assert (packed_scores(anchors, pack(candidates, largest), candidates, largest) == anchors @ candidates.T).all()
