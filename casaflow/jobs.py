"""Runnable jobs over one data folder.

Every job takes a session and the folder holding the source tables
(``home_value_feed``, ``rent_feed``, ``tier_value_feed``, ``value_releases``
as Parquet) and returns a DataFrame. Jobs that publish layers write them to
the session's table store (see :func:`casaflow.sinks.store.warehouse_root`)
and return what was written, read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.ratios import growth_rate
from casaflow.layer_sql import MISSING_CELL_SQL, layer_sql
from casaflow.operators import backtests, comparables, growth, markets, models, quality, releases, reshape, series, summaries, tiers
from casaflow.plans import backfill, incremental, merge, refresh
from casaflow.plans.layers import Layers
from casaflow.schemas import (
    HOME_FEED,
    HOME_VALUE,
    MART_GROWTH,
    MART_TIME_SERIES,
    QUARANTINE,
    RAW_HOME,
    RELEASES,
    RAW_RENT,
    RAW_TIER,
    RENT_FEED,
    RENT_VALUE,
    STG_HOME,
    STG_RENT,
    TIER_FEED,
)
from casaflow.sinks.store import TableStore
from casaflow.sources import archive
from casaflow.streaming import deliveries

#: Table that notes what each feed load read, loaded and kept out.
LOAD_REPORTS = "load_reports"
MARKET_SCORECARD = "market_scorecard"
VALUE_HISTORY = "value_history"


# -- reshaping and ingest -----------------------------------------------------

def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-value feed as long rows with untyped cell text, one per non-missing cell."""
    return reshape.wide_to_long(Layers(spark, data_dir).home_feed, HOME_VALUE)


def classify_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role (identifier or month) and date of every header of the three feeds."""
    layers = Layers(spark, data_dir)
    return reshape.classify_feed_columns(
        spark, {HOME_FEED: layers.home_feed, RENT_FEED: layers.rent_feed, TIER_FEED: layers.tier_feed}
    )


def _publish_ingest(spark: SparkSession, data_dir: str, feed: str, table: str) -> DataFrame:
    """Load the feed into ``table`` and its quarantine, and note in ``load_reports`` the rows read, loaded and kept out."""
    layers, store = Layers(spark, data_dir), TableStore.from_session(spark)

    def load() -> DataFrame:
        for source, target in zip(layers.load(feed, store, anew=True), (table, f"{QUARANTINE}_{table}")):
            store.share(source, target)
        report = [(table, layers.source(feed).count(), store.rows(table), store.rows(f"{QUARANTINE}_{table}"))]
        store.append(spark.createDataFrame(report, "table STRING, rows_read BIGINT, rows_loaded BIGINT, rows_quarantined BIGINT"), LOAD_REPORTS)
        return store.read(table)

    return store.together(load)


def ingest_home_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw_home with the typed long home values; bad cells and conflicts go to quarantine."""
    return _publish_ingest(spark, data_dir, HOME_FEED, RAW_HOME)


def ingest_rent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw_rent with the typed long rents; bad cells and conflicts go to quarantine."""
    return _publish_ingest(spark, data_dir, RENT_FEED, RAW_RENT)


def ingest_tier_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw_tier with the typed long tier values, identifiers named explicitly."""
    return _publish_ingest(spark, data_dir, TIER_FEED, RAW_TIER)


def build_stg_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stg_home: raw home rows with a state, five columns."""
    store = TableStore.from_session(spark)
    store.replace(Layers(spark, data_dir).stg_home, STG_HOME)
    return store.read(STG_HOME)


def build_stg_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stg_rent: raw rent rows with a state, five columns."""
    store = TableStore.from_session(spark)
    store.replace(Layers(spark, data_dir).stg_rent, STG_RENT)
    return store.read(STG_RENT)


def build_mart_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace mart_time_series, clustered by state and date for lookups."""
    store = TableStore.from_session(spark)
    store.replace(Layers(spark, data_dir).mart_time_series, MART_TIME_SERIES, cluster_by=["state", "date"])
    return store.read(MART_TIME_SERIES)


def build_mart_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace mart_growth, clustered by state and date for lookups."""
    store = TableStore.from_session(spark)
    store.replace(Layers(spark, data_dir).mart_growth, MART_GROWTH, cluster_by=["state", "date"])
    return store.read(MART_GROWTH)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-row quality report over the six layers, each built once, stored and read once."""
    return full_refresh(spark, data_dir)


def mart_time_series_flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's price-to-rent ratio in each month (no tables written)."""
    return Layers(spark, data_dir).mart_time_series


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and length violations in the rows each feed offers for loading."""
    layers = Layers(spark, data_dir)
    home = reshape.wide_to_long(layers.home_feed, HOME_VALUE)
    rent = reshape.wide_to_long(layers.rent_feed, RENT_VALUE)
    return quality.constraint_violations(home, RAW_HOME).unionByName(quality.constraint_violations(rent, RAW_RENT))


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-series mart with every column as text, nulls kept as nulls."""
    mart = Layers(spark, data_dir).mart_time_series
    return mart.select(*[F.col(c).cast("string").alias(c) for c in mart.columns])


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad cells and conflicting keys kept out of raw_home and raw_rent, with a reason."""
    layers = Layers(spark, data_dir)
    q = layers.home_ingest.quarantine.unionByName(layers.rent_ingest.quarantine, allowMissingColumns=True)
    return q.select("feed", "region_id", "date", "cell", "reason").distinct()


# -- growth and per-region series ----------------------------------------------

def rent_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent growth against the row twelve places earlier, per region and month."""
    return growth.rent_growth_yoy(Layers(spark, data_dir).stg_rent)


def calendar_yoy_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-value growth against the same calendar month a year earlier."""
    return growth.calendar_yoy(Layers(spark, data_dir).stg_home)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-value change against the previous calendar month."""
    return growth.month_over_month(Layers(spark, data_dir).stg_home)


def _price_vs_rent(layers: Layers) -> DataFrame:
    return growth.price_vs_rent_growth(layers.mart_growth, growth.rent_growth_yoy(layers.stg_rent))


def price_vs_rent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-value growth beside rent growth and their spread."""
    return _price_vs_rent(Layers(spark, data_dir))


def affordability_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often prices outgrew rents over each region's latest twelve comparable months."""
    return growth.affordability_pressure(_price_vs_rent(Layers(spark, data_dir)))


def cagr_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth rate from each region's first to last month."""
    return growth.cagr(Layers(spark, data_dir).stg_home)


def index_rebased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home values rebased to 100 at January 2015."""
    return growth.index_rebased(Layers(spark, data_dir).stg_home)


def event_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in the year before and after the 2008 and 2020 shocks, per region."""
    return growth.event_window_change(Layers(spark, data_dir).stg_home)


def sustained_growth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest rising and falling streaks per region."""
    return growth.sustained_growth_runs(Layers(spark, data_dir).stg_home)


def rolling_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-over-row change with trailing 3- and 12-row means."""
    return growth.rolling_momentum(Layers(spark, data_dir).stg_home)


def drawdown_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each value below the region's running peak."""
    return growth.drawdown_from_peak(Layers(spark, data_dir).stg_home)


def recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months each region took to regain its pre-2008 peak."""
    return growth.recovery_time(Layers(spark, data_dir).stg_home)


def interpolate_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of each region's span, gaps filled by linear interpolation."""
    return growth.interpolate_missing_months(Layers(spark, data_dir).stg_home)


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month-over-month change by state and calendar month."""
    return summaries.seasonality_profile(growth.monthly_changes(Layers(spark, data_dir).stg_home))


def volatility_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard deviation of monthly changes over the last five years of data."""
    stg = Layers(spark, data_dir).stg_home
    return models.volatility(growth.monthly_changes(stg), stg.agg(F.max("date")).scalar())


def _mom_with_state(stg: DataFrame) -> DataFrame:
    mom = growth._calendar_prior(stg, "home_value", 1, "prior_value")
    return mom.select("region_id", "state", "date", growth_rate("home_value", "prior_value").alias("mom_change"))


def correlation_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each region's monthly changes with its state's mean change."""
    return models.correlation_with_state(_mom_with_state(Layers(spark, data_dir).stg_home))


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose change is extreme against the region's own history."""
    return models.anomaly_flags(growth.month_over_month(Layers(spark, data_dir).stg_home))


def forecast_next_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month home value from a log-linear trend over the latest two years."""
    return models.forecast_next_month_trend(Layers(spark, data_dir).stg_home)


def holding_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How buyers fared in each region, by the number of years they held."""
    return backtests.holding_period_returns(Layers(spark, data_dir).stg_home)


def backtest_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the trend forecast over all of history, beside those of forecasting no change."""
    return backtests.backtest_trend_forecast(Layers(spark, data_dir).stg_home)


# -- summaries and rankings across regions -------------------------------------

def state_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, minimum and maximum home value per state and month."""
    return summaries.state_monthly_summary(Layers(spark, data_dir).stg_home)


def state_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median and mean rent per state and month."""
    return summaries.state_rent_summary(Layers(spark, data_dir).stg_rent)


def metro_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median and mean home value per metro and month."""
    return summaries.metro_monthly_summary(Layers(spark, data_dir).raw_home)


def price_to_rent_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean price-to-rent ratio per state and month."""
    return summaries.price_to_rent_by_state(Layers(spark, data_dir).mart_time_series)


def local_vs_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each local value against its metro's mean in the same month."""
    return summaries.local_vs_metro(Layers(spark, data_dir).raw_home)


def local_vs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value against its state's median in the same month."""
    return summaries.local_vs_state(Layers(spark, data_dir).stg_home)


def rank_regions_by_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each region's growth within its state, month by month."""
    return summaries.rank_regions_by_growth(Layers(spark, data_dir).mart_growth)


def top_growth_regions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest-growing regions of each state in its latest month."""
    return summaries.top_growth_regions_by_state(Layers(spark, data_dir).mart_growth)


def state_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median growth per state and month, states ranked each month."""
    return summaries.state_growth_ranking(Layers(spark, data_dir).mart_growth)


def growth_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth decile of every region each month."""
    return summaries.growth_deciles(Layers(spark, data_dir).mart_growth)


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate home-value quartiles per state and month."""
    return summaries.approx_state_quantiles(Layers(spark, data_dir).stg_home)


def approx_reporting_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct regions reporting per metric and month."""
    layers = Layers(spark, data_dir)
    return summaries.approx_reporting_regions(layers.raw_home, layers.raw_rent)


def approx_state_median_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median growth per state and month."""
    return summaries.approx_state_median_growth(Layers(spark, data_dir).mart_growth)


# -- feed and series profiles ---------------------------------------------------

def coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells present, missing and bad per feed and month column."""
    layers = Layers(spark, data_dir)
    return series.coverage_by_month({HOME_FEED: layers.home_feed, RENT_FEED: layers.rent_feed})


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months missing inside each region's series."""
    layers = Layers(spark, data_dir)
    return series.series_gaps(layers.raw_home, layers.raw_rent)


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month and completeness of every series."""
    layers = Layers(spark, data_dir)
    return series.series_span(layers.raw_home, layers.raw_rent)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions repeated in a feed and whether the copies agree."""
    layers = Layers(spark, data_dir)
    return series.duplicate_key_report({HOME_FEED: layers.home_feed, RENT_FEED: layers.rent_feed})


def negative_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw home values and rents below zero."""
    layers = Layers(spark, data_dir)
    return series.negative_value_report(layers.raw_home, layers.raw_rent)


def rent_only_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with staged rents but no staged home values."""
    layers = Layers(spark, data_dir)
    return series.rent_only_regions(layers.stg_rent, layers.stg_home)


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per region of either feed."""
    layers = Layers(spark, data_dir)
    return series.region_dimension(layers.home_feed, layers.rent_feed)


def sample_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole home-value series of a seeded one-percent sample of regions."""
    return series.sample_regions(Layers(spark, data_dir).stg_home)


def tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-tier minus bottom-tier home values per region and month."""
    return tiers.tier_gap(Layers(spark, data_dir).raw_tier)


def tier_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of both tiers and its difference."""
    return tiers.tier_divergence(Layers(spark, data_dir).raw_tier)


# -- deliveries -------------------------------------------------------------------

def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery once."""
    return releases.dedupe_deliveries(Layers(spark, data_dir).releases)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived more than a week after their release."""
    return releases.late_deliveries(Layers(spark, data_dir).releases)


def release_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, bad, negative and stateless values per release and metric."""
    return releases.release_validation(Layers(spark, data_dir).releases)


def unknown_region_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries for regions neither feed knows."""
    layers = Layers(spark, data_dir)
    known = layers.home_feed.select("region_id").unionByName(layers.rent_feed.select("region_id"))
    return releases.unknown_region_deliveries(layers.releases, known)


def _merged(layers: Layers, as_of=None) -> DataFrame:
    raw = releases.raw_long(layers.raw_home, layers.raw_rent)
    won = releases.winners(releases.valid_deliveries(layers.releases, as_of))
    return releases.merge_values(raw, won)


def _load_raw_tables(store: TableStore, layers: Layers) -> None:
    """Replace raw_home and raw_rent with what the feeds hold."""
    for feed, table in ((HOME_FEED, RAW_HOME), (RENT_FEED, RAW_RENT)):
        for source, target in zip(layers.load(feed, store), (table, f"{QUARANTINE}_{table}")):
            store.share(source, target)


def merge_releases_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_home and raw_rent, upsert every delivery into them and return the merged values."""
    layers, store = Layers(spark, data_dir), TableStore.from_session(spark)

    def load_and_merge() -> DataFrame:
        _load_raw_tables(store, layers)
        merge.upsert_deliveries(store, layers.releases, anew=True)
        return merge.merged_values(store)

    return store.together(load_and_merge)


def concurrent_release_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_home and raw_rent, then merge every release in a run of its own, all at the same time; returns the merged values."""
    layers, store = Layers(spark, data_dir), TableStore.from_session(spark)

    def load() -> None:
        _load_raw_tables(store, layers)
        merge.upsert_deliveries(store, layers.releases.limit(0), anew=True)

    store.together(load)
    dates = [date for (date,) in layers.releases.select("release_date").distinct().collect()]  # one a month

    def run(date: dt.date) -> None:
        own = layers.releases.where(F.col("release_date").eqNullSafe(F.lit(date)))
        merge.upsert_deliveries(TableStore(spark, store.root), own)

    with ThreadPoolExecutor(max(len(dates), 1)) as runs:
        list(runs.map(run, dates))
    store.refresh()
    return merge.merged_values(store)


def withdraw_release(spark: SparkSession, data_dir: str, release: dt.date = dt.date(2025, 2, 12)) -> DataFrame:
    """Merge all deliveries, take one release back (default February 2025) and bring every layer in line; returns the values that changed hands."""
    layers, store = Layers(spark, data_dir), TableStore.from_session(spark)

    def merge_and_withdraw() -> DataFrame:
        _load_raw_tables(store, layers)
        merge.upsert_deliveries(store, layers.releases, anew=True)
        incremental.refresh_marts(store)
        changed = merge.withdraw_release(store, layers.releases, release, lambda: _load_raw_tables(store, layers))
        incremental.refresh_layers(store)
        return changed

    return store.together(merge_and_withdraw)


def backfill_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all releases on the feeds, report on every layer after each, and store the layers as the last one leaves them.

    A failed check does not stop the replay.
    """
    layers, store = Layers(spark, data_dir), TableStore.from_session(spark)
    report = backfill.release_report(layers.raw_home, layers.raw_rent, layers.releases)

    def load_and_merge() -> None:  # repeated if another job writes the same tables meanwhile, so the report is made before
        _load_raw_tables(store, layers)
        backfill.store_last_state(store, layers.releases)

    store.together(load_and_merge)
    return report


def publish_checked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts, each region as of the last release at which none of its values was negative."""
    layers = Layers(spark, data_dir)
    return backfill.publish_checked_regions(TableStore.from_session(spark), layers.raw_home, layers.raw_rent, layers.releases)


def values_as_of_release(spark: SparkSession, data_dir: str, release: dt.date = dt.date(2025, 6, 12)) -> DataFrame:
    """Raw values as they stood once a given release (default June 2025) was applied."""
    return _merged(Layers(spark, data_dir), release)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered value was revised across releases."""
    layers = Layers(spark, data_dir)
    raw = releases.raw_long(layers.raw_home, layers.raw_rent)
    return releases.revision_history(releases.valid_deliveries(layers.releases), raw)


def release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, keys, new-month keys, revisions and late arrivals per release and metric."""
    return releases.release_counts(releases.dedupe_deliveries(Layers(spark, data_dir).releases))


# -- markets ---------------------------------------------------------------------------

def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace market_scorecard: latest value, rent, growth, drawdown and valuation of every region."""
    layers = Layers(spark, data_dir)
    card = markets.scorecard(layers.mart_time_series, layers.mart_growth, growth.rent_growth_yoy(layers.stg_rent),
                             growth.drawdown_from_peak(layers.stg_home), summaries.state_growth_ranking(layers.mart_growth))
    store = TableStore.from_session(spark)
    store.replace(card, MARKET_SCORECARD)
    return store.read(MARKET_SCORECARD)


def market_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's phases of growth, recovery, stagnation and decline."""
    return markets.phases(Layers(spark, data_dir).stg_home)


def state_home_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A home-value index per state and month that new or vanished regions do not distort."""
    return markets.state_index(Layers(spark, data_dir).stg_home)


def _staged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return releases.raw_long(layers.stg_home, layers.stg_rent)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home values and rents without their seasonal pattern."""
    return markets.seasonal_adjustment(_staged_series(spark, data_dir))


def forecast_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home values and rents of the next twelve months from trend and season."""
    return markets.seasonal_forecast(_staged_series(spark, data_dir))


def cluster_region_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions grouped by the course of their home values over five years."""
    return markets.cluster_trajectories(Layers(spark, data_dir).stg_home)


def comparable_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten regions whose monthly changes over five years are most like each region's."""
    stg = Layers(spark, data_dir).stg_home
    return comparables.comparable_regions(growth.month_over_month(stg), stg.agg(F.max("date")).scalar())


# -- refreshes, appends and streams ---------------------------------------------------

def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into the raw layer; rows read, loaded and quarantined per feed."""
    layers = Layers(spark, data_dir)
    return refresh.ingest_feeds(spark, layers.home_feed, layers.rent_feed, TableStore.from_session(spark))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six layer tables and return the quality report written for them.

    Failed checks are in the report; the command line (``python -m casaflow
    refresh``) ends the run in failure on them.
    """
    layers = Layers(spark, data_dir)
    return refresh.full_refresh(spark, layers.home_feed, layers.rent_feed, TableStore.from_session(spark),
                                fail_on_check=False)


def resume_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, or finish, the refresh identified by the feeds' contents, reusing finished layers."""
    layers = Layers(spark, data_dir)
    run_id = refresh.input_fingerprint(layers.home_feed, layers.rent_feed)
    return refresh.full_refresh(spark, layers.home_feed, layers.rent_feed, TableStore.from_session(spark),
                                run_id=run_id, fail_on_check=False)


def refresh_from_csv(spark: SparkSession, home_csv: str, rent_csv: str) -> DataFrame:
    """Rebuild all layers from the two published CSV files, check them and return mart_time_series."""
    layers = Layers.from_csv(spark, home_csv, rent_csv)
    store = TableStore.from_session(spark)
    refresh.full_refresh(spark, layers.home_feed, layers.rent_feed, store, fail_on_check=False)
    return store.read(MART_TIME_SERIES)


def load_file_archive(spark: SparkSession, files: list[archive.ArchivedFile]) -> DataFrame:
    """Replace value_history with the history of an archive of published CSV files: when each value was current."""
    store = TableStore.from_session(spark)
    store.replace(archive.load_archive(spark, files), VALUE_HISTORY)
    return store.read(VALUE_HISTORY)


def append_home_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_home after two appending loads of the home feed into an emptied table."""
    layers = Layers(spark, data_dir)
    store = TableStore.from_session(spark)
    table = layers.raw_home
    refresh.create_typed_table(spark, table.schema, RAW_HOME, store)
    for _ in range(2):
        refresh.append_feed(spark, layers.home_feed, HOME_VALUE, HOME_FEED, RAW_HOME, store)
    return store.read(RAW_HOME)


def write_clustered_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all layers clustered by state and date; returns mart_time_series read back."""
    layers = Layers(spark, data_dir)
    store = TableStore.from_session(spark)
    refresh.write_clustered({
        RAW_HOME: layers.raw_home, RAW_RENT: layers.raw_rent, STG_HOME: layers.stg_home,
        STG_RENT: layers.stg_rent, MART_TIME_SERIES: layers.mart_time_series, MART_GROWTH: layers.mart_growth,
    }, store)
    return store.read(MART_TIME_SERIES)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the raw tables and bring both marts up to date, rebuilding only regions whose values changed.

    Only the slices of the marts with such regions are rewritten.
    """
    layers, store = Layers(spark, data_dir), TableStore.from_session(spark)

    def merge_and_refresh() -> DataFrame:
        _load_raw_tables(store, layers)
        merge.upsert_deliveries(store, layers.releases, anew=True)
        incremental.refresh_marts(store)
        return store.read(MART_TIME_SERIES)

    return store.together(merge_and_refresh)


def _delivery_stream(spark: SparkSession, data_dir: str, layers: Layers) -> DataFrame:
    return deliveries.read_delivery_stream(spark, data_dir, layers.releases.schema, file_glob=f"{RELEASES}.parquet")


def stream_merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into raw_home and raw_rent batch by batch, resuming where an earlier run stopped.

    The raw tables start from the feeds and the deliveries that were applied before.
    """
    layers = Layers(spark, data_dir)
    name = f"merge_{refresh.input_fingerprint(layers.home_feed, layers.rent_feed, layers.releases)}"
    store = TableStore.from_session(spark)
    applied = f"{merge.APPLIED}_{name}"

    def start() -> None:
        _load_raw_tables(store, layers)
        if store.exists(applied):
            merge.update_raw_tables(store, applied)

    store.together(start)
    deliveries.run_delivery_stream(_delivery_stream(spark, data_dir, layers),
                                   lambda batch: merge.upsert_deliveries(store, batch, applied), name)
    return merge.merged_values(store, applied)


def stream_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per release and metric, kept up to date from the delivery stream."""
    layers = Layers(spark, data_dir)
    store = TableStore.from_session(spark)
    name = f"counts_{refresh.input_fingerprint(layers.releases)}"
    deliveries.run_delivery_stream(_delivery_stream(spark, data_dir, layers),
                                   lambda batch: deliveries.count_batch(store, batch, f"log_{name}", name), name)
    return store.read(name)


def pivot_mart_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-series mart back in wide form: one row per region with its latest name and state, one home-value column per
    month of the home feed (named as in the feed), for spreadsheet and BI exports."""
    layers = Layers(spark, data_dir)
    months = [c for c in reshape.classify_columns(layers.home_feed.columns) if c.role == reshape.MONTH]
    mart = layers.mart_time_series
    latest = mart.groupBy("region_id").agg(F.max(F.struct("date", "region_name", "state")).alias("_l"))
    month = F.concat(F.lit("m_"), F.date_format("date", "yyyy_MM_dd"))
    values = mart.withColumn("_col", month).groupBy("region_id").pivot(
        "_col", [f"m_{c.month.strftime('%Y_%m_%d')}" for c in months]
    ).agg(F.first("home_value"))
    named = latest.select("region_id", "_l.region_name", "_l.state")
    return named.join(values, "region_id")


__all__ = [name for name, value in globals().items()
           if callable(value) and getattr(value, "__module__", "") == __name__ and not name.startswith("_")]


# DuckDB SQL stating what the jobs above return, for tests.
WIDE_TO_LONG_SQL = layer_sql(f"""
SELECT region_id, size_rank, region_name, region_type, state_name, metro, county_name, date, cell AS home_value
FROM home_long WHERE NOT {MISSING_CELL_SQL}""")

QUARANTINE_BAD_CELLS_SQL = layer_sql("""
SELECT 'home_value_feed' AS feed, region_id, date, cell, 'bad_value' AS reason FROM home_offered WHERE value IS NULL
UNION
SELECT 'home_value_feed', region_id, date, cell, 'duplicate_key' FROM home_good
WHERE (region_id, date) NOT IN (SELECT (region_id, date) FROM home_single)
UNION
SELECT 'rent_feed', region_id, date, cell, 'bad_value' FROM rent_offered WHERE value IS NULL
UNION
SELECT 'rent_feed', region_id, date, cell, 'duplicate_key' FROM rent_good
WHERE (region_id, date) NOT IN (SELECT (region_id, date) FROM rent_single)""")

CHECK_CONSTRAINTS_SQL = layer_sql(f"""
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'raw_home' AS table_name, 'duplicate_key' AS rule,
         (SELECT count(*) FROM (SELECT region_id, date FROM offered_home GROUP BY ALL HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'raw_home', 'null_key', (SELECT count_if(region_id IS NULL OR date IS NULL) FROM offered_home)
  UNION ALL SELECT 'raw_home', 'region_name_length', (SELECT count_if(length(region_name) > 255) FROM offered_home)
  UNION ALL SELECT 'raw_home', 'region_type_length', (SELECT count_if(length(region_type) > 50) FROM offered_home)
  UNION ALL SELECT 'raw_home', 'state_name_length', (SELECT count_if(length(state_name) > 2) FROM offered_home)
  UNION ALL SELECT 'raw_rent', 'duplicate_key',
         (SELECT count(*) FROM (SELECT region_id, date FROM offered_rent GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'raw_rent', 'null_key', (SELECT count_if(region_id IS NULL OR date IS NULL) FROM offered_rent)
  UNION ALL SELECT 'raw_rent', 'region_name_length', (SELECT count_if(length(region_name) > 255) FROM offered_rent)
  UNION ALL SELECT 'raw_rent', 'region_type_length', (SELECT count_if(length(region_type) > 50) FROM offered_rent)
  UNION ALL SELECT 'raw_rent', 'state_name_length', (SELECT count_if(length(state_name) > 2) FROM offered_rent)
)""", f"""offered_home AS (SELECT * FROM home_long WHERE NOT {MISSING_CELL_SQL}),
offered_rent AS (SELECT * FROM rent_long WHERE NOT {MISSING_CELL_SQL})""")

APPEND_HOME_FEED_SQL = layer_sql("SELECT * FROM raw_home UNION ALL SELECT * FROM raw_home")

INGEST_FEEDS_SQL = layer_sql("""
SELECT 'home_value_feed' AS feed, (SELECT count(*) FROM home_value_feed) AS wide_rows,
       CAST((SELECT count(*) FROM (DESCRIBE home_value_feed) WHERE column_name LIKE 'm\\_%' ESCAPE '\\') AS INTEGER) AS month_columns,
       (SELECT count(*) FROM raw_home) AS loaded_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (value) FROM home_offered WHERE value IS NULL
                              UNION SELECT * FROM home_good WHERE (region_id, date) NOT IN (SELECT (region_id, date) FROM home_single))) AS quarantined_rows
UNION ALL
SELECT 'rent_feed', (SELECT count(*) FROM rent_feed),
       CAST((SELECT count(*) FROM (DESCRIBE rent_feed) WHERE column_name LIKE 'm\\_%' ESCAPE '\\') AS INTEGER),
       (SELECT count(*) FROM raw_rent),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (value) FROM rent_offered WHERE value IS NULL
                              UNION SELECT * FROM rent_good WHERE (region_id, date) NOT IN (SELECT (region_id, date) FROM rent_single)))""")
