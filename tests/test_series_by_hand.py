"""Small made-up series with results computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casaflow.operators import growth
from casaflow.operators.ingest import ingest_feed, offered_rows


def _staged(spark, values):
    """Staged rows of one region: month ends of 2020 with their values."""
    ends = {m: (dt.date(2020 + m // 12, m % 12 + 1, 1) - dt.timedelta(1)) for m in values}
    rows = [(1, "A", "KV", ends[m], Decimal(v)) for m, v in values.items()]
    return spark.createDataFrame(rows, "region_id long, region_name string, state string, date date, home_value decimal(12,2)")


@pytest.mark.parametrize(
    ("first", "last", "middle"),
    [("1.01", "1.00", "1.01"), ("1.00", "1.01", "1.01"), ("-1.01", "-1.00", "-1.01"), ("-1.00", "-1.01", "-1.01"), ("-0.01", "0.02", "0.01"), ("1.00", "3.00", "2.00")],
)
def test_interpolation_rounds_the_whole_value(spark, first, last, middle):
    rows = growth.interpolate_missing_months(_staged(spark, {1: first, 3: last})).orderBy("date").collect()
    assert [(str(r.home_value), r.interpolated) for r in rows] == [(first, False), (middle, True), (last, False)]


def test_a_load_reads_the_months_once_and_shuffles_no_long_row(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/home_value_feed.parquet")
    plan = offered_rows(feed, "home_value")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema") == 2 and plan.count("m_2000_01_31") > 0 and "Window" not in plan
    above, below = plan.split("+- Generate stack")  # the only shuffle is that of the count over region_id
    assert "Exchange" not in above and below.count("Exchange hashpartitioning(region_id") == below.count("Exchange hash") == 1
    assert plan.count("FileScan parquet [region_id#") == 2 and plan.count("ReadSchema: struct<region_id:bigint>") == 1


def test_a_month_header_that_is_no_date_fails(spark):
    feed = spark.createDataFrame([(1, "a", "5")], "region_id long, region_name string, m_2020_13_31 string")
    with pytest.raises(ValueError):
        ingest_feed(feed, "home_value", "home")
