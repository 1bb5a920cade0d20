"""Jobs without a SQL statement against plain loops over the same layers."""

from __future__ import annotations

import math
from collections import defaultdict

from casaflow import jobs
from casaflow.plans.layers import Layers


def _longest(rows, sign):
    """Length, first and last date of the longest run of rows that rise (1) or fall (-1), the earliest on ties."""
    best, run = (0, None, None), []
    for (_, before), (date, value) in zip(rows, rows[1:]):
        run = [*run, date] if (value - before) * sign > 0 else []
        if len(run) > best[0]:
            best = (len(run), run[0], run[-1])
    return best


def test_sustained_growth_runs(spark, sf0001):
    series = defaultdict(list)
    for r in Layers(spark, sf0001).stg_home.orderBy("date").collect():
        series[r.region_id].append((r.date, r.home_value))
    got = {r.region_id: tuple(r)[1:] for r in jobs.sustained_growth_runs(spark, sf0001).collect()}
    assert got == {region: _longest(rows, 1) + _longest(rows, -1) for region, rows in series.items()}


def test_median_growth_is_within_its_rank_bound(spark, sf001):
    groups = defaultdict(list)
    for r in Layers(spark, sf001).mart_growth.where("home_value_yoy is not null").collect():
        groups[r.state, r.date].append(r.home_value_yoy)
    rows = jobs.approx_state_median_growth(spark, sf001).collect()
    assert {(r.state, r.date): r.regions for r in rows} == {group: len(values) for group, values in groups.items()}
    for r in rows:
        values = sorted(groups[r.state, r.date])
        ranks = [place for place, value in enumerate(values, 1) if value == r.approx_median_yoy]
        assert ranks and min(abs(rank - math.ceil(len(values) / 2)) for rank in ranks) <= 0.01 * len(values) + 1


def test_text_columns_read_back_as_their_values(spark, odd):
    mart = Layers(spark, odd).mart_time_series
    text = jobs.stringify_columns(spark, odd)
    assert {kind for _, kind in text.dtypes} == {"string"} and text.columns == mart.columns
    typed = text.select(*[text[c].cast(kind).alias(c) for c, kind in mart.dtypes])
    assert typed.exceptAll(mart).isEmpty() and mart.exceptAll(typed).isEmpty()
    assert text.where("home_value not rlike '^-?[0-9]+[.][0-9]{2}$' or region_name in ('nan', 'None', 'null')").isEmpty()


def test_wide_mart_holds_every_value_of_each_region_once(spark, odd):
    mart = Layers(spark, odd).mart_time_series.collect()
    wide = [row.asDict() for row in jobs.pivot_mart_wide(spark, odd).collect()]
    assert len(wide) == len({r.region_id for r in mart})
    cells = {(row["region_id"], name): value for row in wide for name, value in row.items() if name.startswith("m_") and value is not None}
    assert cells == {(r.region_id, r.date.strftime("m_%Y_%m_%d")): r.home_value for r in mart}
    latest = {r.region_id: (r.region_name, r.state) for r in sorted(mart, key=lambda r: r.date)}
    assert all((row["region_name"], row["state"]) == latest[row["region_id"]] for row in wide)
