"""Marts brought up to date with deliveries, at once and release by release, against a rebuild."""

from __future__ import annotations

import datetime as dt

import pytest

from casaflow import jobs
from casaflow.operators import releases
from casaflow.operators.marts import build_mart_growth, build_mart_time_series
from casaflow.operators.staging import build_staging
from casaflow.plans.layers import Layers
from casaflow.sinks.store import TableStore

MARTS = ("mart_time_series", "mart_growth")


@pytest.fixture
def store(spark, tmp_path):
    """A table store of its own for the jobs of one test."""
    before = spark.conf.get("spark.casaflow.warehouse")
    spark.conf.set("spark.casaflow.warehouse", str(tmp_path))
    yield lambda: TableStore(spark, str(tmp_path))
    spark.conf.set("spark.casaflow.warehouse", before)


def _rebuilt(store):
    home, rent = build_staging(store.read("raw_home"), "home_value"), build_staging(store.read("raw_rent"), "rent_value")
    return {"mart_time_series": build_mart_time_series(home, rent), "mart_growth": build_mart_growth(home)}


def _rows(df):
    return sorted(df.collect(), key=str)


def test_refreshed_marts_equal_a_rebuild(spark, odd, store):
    parts = []
    for _ in range(2):
        jobs.incremental_mart_refresh(spark, odd)
        assert {table: _rows(store().read(table)) for table in MARTS} == {table: _rows(mart) for table, mart in _rebuilt(store()).items()}
        parts.append([store().parts(table) for table in MARTS])
    assert parts[0] == parts[1]  # nothing changed, so nothing was rewritten


def test_releases_merged_at_once_equal_one_merge(spark, odd, store):
    at_once = _rows(jobs.concurrent_release_merges(spark, odd))
    tables = [_rows(store().read(table)) for table in ("raw_home", "raw_rent", "quarantine_deliveries")]
    assert at_once == _rows(jobs.merge_releases_into_raw(spark, odd))
    assert tables == [_rows(store().read(table)) for table in ("raw_home", "raw_rent", "quarantine_deliveries")]
