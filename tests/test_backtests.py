"""Holdings by brute force, forecasts against SQL."""

from __future__ import annotations

import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from casaflow import jobs
from casaflow.plans.layers import Layers


def test_holdings(spark, odd):
    series, held = defaultdict(list), defaultdict(list)
    for r in Layers(spark, odd).stg_home.where("home_value > 0").collect():
        series[r.region_id].append((r.date, Fraction(r.home_value)))
    for region, own in series.items():
        for start, paid in own:
            for end, got in own:
                if end.year > start.year and end.month == start.month:
                    held[region, end.year - start.year].append((got / paid, start))
    rows = {(r.region_id, r.years): r for r in jobs.holding_period_returns(spark, odd).collect()}
    assert rows.keys() == held.keys() and rows
    for (region, years), own in held.items():
        row, gains = rows[region, years], [float(ratio) ** (1 / years) - 1 for ratio, _ in own]
        assert (row.holdings, row.worst_start) == (len(own), min(own)[1])
        want = (sum(ratio < 1 for ratio, _ in own) / len(own), min(gains), statistics.median(gains), max(gains))
        assert (row.losing_share, row.worst_return, row.median_return, row.best_return) == pytest.approx(want, abs=1e-12)
