"""Jobs on a cluster whose warehouse is a folder on a disk that all machines share."""

from __future__ import annotations

import datetime as dt

import pytest

from casaflow import jobs
from casaflow.sinks import store

#: Jobs and the number of rows that they return for the feeds below.
JOBS = {
    "affordability_pressure": 3,
    "anomaly_flags": 71,
    "append_home_feed": 432,
    "approx_reporting_regions": 144,
    "approx_state_median_growth": 60,
    "approx_state_quantiles": 72,
    "build_mart_growth": 216,
    "build_stg_home": 216,
    "backtest_trend_forecast": 174,
    "build_mart_time_series": 216,
    "build_stg_rent": 216,
    "cagr_by_region": 3,
    "calendar_yoy_home": 216,
    "correlation_with_state": 3,
    "drawdown_from_peak": 216,
    "event_window_change": 3,
    "forecast_next_month_trend": 3,
    "forecast_seasonal_model": 72,
    "holding_period_returns": 15,
    "growth_deciles": 180,
    "cluster_region_trajectories": 3,
    "concurrent_release_merges": 434,
    "comparable_markets": 6,
    "backfill_releases": 2,
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Three regions over six years, and two releases of one new month each, made up for these tests."""
    folder = tmp_path_factory.mktemp("feeds")
    months = [dt.date(2019 + m // 12, m % 12 + 1, 1) - dt.timedelta(1) for m in range(1, 73)]
    ids = "region_id long, size_rank int, region_name string, region_type string, state_name string"
    schema = ", ".join([ids, *(f"m_{d:%Y_%m_%d} string" for d in months)])
    for feed, first in (("home_value_feed", 100_000), ("rent_feed", 900)):
        rows = [(r, r, f"R{r}", "city", "KV", *(f"{first * (1 + r / 1000) ** m * (1 + m * r % 5 / 100):.2f}" for m in range(72))) for r in (1, 2, 3)]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{feed}.parquet")
    rows = [(k, "home_value", 1, 1, "R1", "city", "KV", dt.date(2025, k, 28 + 3 * (k % 2)), "120000", dt.date(2025, k + 1, 12), dt.datetime(2025, k + 1, 13)) for k in (1, 2)]
    schema = f"delivery_id long, metric string, {ids}, date date, value string, release_date date, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/value_releases.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def on_a_cluster(spark, tmp_path_factory):
    """The session as on a standalone cluster, where Spark reports a warehouse given as a plain path as ``file:``."""
    settings = {store.WAREHOUSE_CONF: None, "spark.sql.warehouse.dir": f"file:{tmp_path_factory.mktemp('tables')}"}
    read = type(spark.conf).get
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.conf), "get", lambda self, key, *default: settings[key] if key in settings else read(self, key, *default))
        patch.setattr(spark.sparkContext, "master", "spark://host:7077")
        yield settings["spark.sql.warehouse.dir"]


@pytest.mark.parametrize(("job", "rows"), JOBS.items())
def test_a_job_runs_on_a_shared_local_path(spark, feeds, on_a_cluster, job, rows):
    assert getattr(jobs, job)(spark, feeds).count() == rows
    assert store.TableStore(spark, on_a_cluster).exists("loaded_raw_home")


def test_a_path_that_loses_files_is_refused(spark, on_a_cluster, tmp_path, monkeypatch):
    reader = type(spark.read)
    monkeypatch.setattr(reader, "parquet", lambda self, path: spark.range(1))  # as if only one machine's file were there
    with pytest.raises(ValueError, match="not shared by all"):
        store._require_shared(spark, f"file:{tmp_path}")
    assert not list(tmp_path.iterdir())
