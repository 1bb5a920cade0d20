"""Comparable regions against a plain loop over all pairs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casaflow import jobs
from casaflow.plans.layers import Layers


def _pairs(changes):
    """Correlation and shared dates of all pairs that have one; ``changes`` maps region to {date: change}."""
    found = defaultdict(dict)
    for a, b in permutations(changes, 2):
        dates = changes[a].keys() & changes[b].keys()
        u, v = ([changes[region][d] for d in dates] for region in (a, b))
        if len(dates) >= 36 and len(set(u)) > 1 and len(set(v)) > 1:
            found[a][b] = (np.corrcoef(u, v)[0, 1], len(dates))
    return found


def _check(rows, changes):
    want, got = _pairs(changes), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r.region_id].append(r)
    assert got.keys() == want.keys()
    for region, listed in got.items():
        best = sorted((r for r, _ in want[region].values()), reverse=True)[:10]
        assert [r["rank"] for r in listed] == list(range(1, len(best) + 1)) and len({r.similar_region_id for r in listed}) == len(best)
        assert np.allclose([r.correlation for r in listed], best, atol=1e-6)
        assert all(np.allclose((r.correlation, r.months), want[region][r.similar_region_id], atol=1e-6) for r in listed)


def test_on_the_feed(spark, sf0001):
    rows = jobs.month_over_month_change(spark, sf0001).where("mom_change is not null").collect()
    last = Layers(spark, sf0001).stg_home.agg(F.max("date")).first()[0]
    changes = defaultdict(dict)
    for r in rows:
        if (last.year - r.date.year) * 12 + last.month - r.date.month < 60:
            changes[r.region_id][r.date] = r.mom_change
    _check(jobs.comparable_markets(spark, sf0001).collect(), changes)
