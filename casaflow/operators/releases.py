"""Monthly deliveries of new and revised values, merged into the raw tables.

A delivery row carries one value for one (metric, region, month). Redelivered
copies repeat the whole row, so copies collapse with a plain ``distinct`` (a
hash aggregate that combines them map-side). Values are read by the feed cell
rules. For each key the *winner* is the delivery with the latest release
date, then the latest arrival, then the largest delivery id, whatever order
the rows came in: a max over a struct ordered by those fields, a partial
aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions import cells
from casaflow.layer_sql import CELL_VALUE_SQL, MISSING_CELL_SQL, layer_sql

KEY = ["metric", "region_id", "date"]
IDENTIFIERS = ["size_rank", "region_name", "region_type", "state_name"]
WEEK_SECONDS = 7 * 24 * 3600


def dedupe_deliveries(releases: DataFrame) -> DataFrame:
    """Each delivery once (copies of a delivery are identical rows)."""
    return releases.distinct()


def _seconds_after_release(df: DataFrame):
    """Seconds from 00:00 UTC on the release date to arrival (time-zone independent)."""
    return (F.unix_micros("received_at") - F.unix_date("release_date").cast("bigint") * 86_400_000_000) / 1e6


def late_deliveries(releases: DataFrame, threshold_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Deliveries that arrived more than a week after their release date."""
    after = _seconds_after_release(releases)
    return (
        dedupe_deliveries(releases)
        .where(after > threshold_seconds)
        .select("delivery_id", "metric", "region_id", "date", "release_date", "received_at",
                (after / 86_400).alias("days_late"))
    )


def classify_deliveries(releases: DataFrame) -> DataFrame:
    """Deduplicated deliveries with ``status`` (missing, bad, present) and parsed ``parsed``."""
    return dedupe_deliveries(releases).withColumn("status", cells.cell_status("value")).withColumn(
        "parsed", cells.parse_value("value")
    )


def release_validation(releases: DataFrame) -> DataFrame:
    """Per release and metric: deliveries, missing, bad and negative values, null states."""
    d = classify_deliveries(releases)
    return d.groupBy("release_date", "metric").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("status") == cells.MISSING).alias("missing_values"),
        F.count_if(F.col("status") == cells.BAD).alias("bad_values"),
        F.count_if((F.col("status") == cells.PRESENT) & (F.col("parsed") < 0)).alias("negative_values"),
        F.count_if(F.col("state_name").isNull()).alias("null_states"),
    )


def release_counts(deliveries: DataFrame) -> DataFrame:
    """Per release and metric: deliveries, distinct keys, new-month and revised keys, late arrivals.

    ``deliveries`` must hold each delivery once.
    """
    prior_month_end = F.last_day(F.add_months("release_date", -1))
    late = _seconds_after_release(deliveries) > WEEK_SECONDS
    per_key = deliveries.groupBy("release_date", "metric", "region_id", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")
    )
    return per_key.groupBy("release_date", "metric").agg(
        F.sum("_n").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("date") == prior_month_end).alias("new_month_keys"),
        F.count_if(F.col("date") != prior_month_end).alias("revised_keys"),
        F.sum("_late").alias("late_deliveries"),
    )


def unknown_region_deliveries(releases: DataFrame, known_regions: DataFrame) -> DataFrame:
    """Deliveries for regions no feed knows, per metric and region."""
    unknown = dedupe_deliveries(releases).join(known_regions, "region_id", "left_anti")
    latest = F.max_by(F.struct("region_name", "state_name"), F.struct("received_at", "delivery_id"))
    return unknown.groupBy("metric", "region_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        latest.alias("_latest"),
    ).select("metric", "region_id", "deliveries", "first_date", "last_date", "_latest.region_name", "_latest.state_name")


def valid_deliveries(releases: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Deduplicated deliveries whose value is present and valid, parsed into ``value``."""
    d = classify_deliveries(releases)
    if as_of is not None:
        d = d.where(F.col("release_date") <= F.lit(as_of))
    return d.where(F.col("status") == cells.PRESENT).select(
        "delivery_id", *KEY, *IDENTIFIERS, F.col("parsed").alias("value"), "release_date", "received_at"
    )


def bad_deliveries(releases: DataFrame) -> DataFrame:
    """Deliveries whose value is neither missing nor a valid number: kept out, with a reason."""
    d = classify_deliveries(releases)
    return d.where(F.col("status") == cells.BAD).drop("status", "parsed").withColumn("reason", F.lit("bad_value"))


def winners(valid: DataFrame) -> DataFrame:
    """The winning delivery per key: latest release, then arrival, then delivery id."""
    ordered = F.struct(
        "release_date", "received_at", "delivery_id", "value", *IDENTIFIERS
    )
    return valid.groupBy(*KEY).agg(F.max(ordered).alias("_w")).select(
        *KEY, *[F.col(f"_w.{c}").alias(c) for c in ["value", "release_date", "received_at", "delivery_id", *IDENTIFIERS]]
    )


def raw_long(raw_home: DataFrame, raw_rent: DataFrame) -> DataFrame:
    """Both raw tables as ``metric, region_id, date, value``."""
    return raw_home.select(F.lit("home_value").alias("metric"), "region_id", "date", F.col("home_value").alias("value")).unionByName(
        raw_rent.select(F.lit("rent_value").alias("metric"), "region_id", "date", F.col("rent_value").alias("value"))
    )


def merge_values(raw: DataFrame, won: DataFrame) -> DataFrame:
    """Raw values with winning deliveries applied: replaced where a key has one, added where new."""
    w = won.select(*KEY, F.col("value").alias("_wv"), "release_date")
    merged = raw.join(w, KEY, "full")
    return merged.select(
        *KEY,
        F.coalesce(F.col("_wv"), F.col("value")).alias("value"),
        "release_date",
    )


def revision_history(valid: DataFrame, raw: DataFrame) -> DataFrame:
    """How each delivered key was revised across releases, against the feed value."""
    order = F.struct("release_date", "received_at", "delivery_id")
    per = valid.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("release_date").alias("releases"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
    )
    feed = raw.select(*KEY, F.col("value").alias("feed_value"))
    joined = per.join(feed, KEY, "left")
    return joined.select(
        *KEY,
        "deliveries",
        "releases",
        "feed_value",
        "first_value",
        "last_value",
        (F.col("last_value") - F.coalesce(F.col("feed_value"), F.col("first_value"))).cast("decimal(13,2)").alias("change"),
    )


def merge_into_raw(raw: DataFrame, won: DataFrame, measure: str, metric: str) -> DataFrame:
    """A raw table (wide identifiers) with the winning deliveries of ``metric`` applied.

    Keys from the feed keep their feed identifiers and take the winning value;
    keys added by a delivery take the winner's identifiers.
    """
    w = won.where(F.col("metric") == metric).select(
        "region_id", "date", F.col("value").alias("_wv"), *[F.col(c).alias(f"_w_{c}") for c in IDENTIFIERS]
    )
    merged = raw.withColumn("_in_raw", F.lit(True)).join(w, ["region_id", "date"], "full")
    from_raw = F.coalesce(F.col("_in_raw"), F.lit(False))
    cols = []
    for c in raw.columns:
        if c in ("region_id", "date"):
            cols.append(F.col(c))
        elif c == measure:
            cols.append(F.coalesce(F.col("_wv"), F.col(measure)).alias(measure))
        elif c in IDENTIFIERS:
            cols.append(F.when(from_raw, F.col(c)).otherwise(F.col(f"_w_{c}")).alias(c))
        else:
            cols.append(F.when(from_raw, F.col(c)).alias(c))
    return merged.select(*cols)


# DuckDB SQL stating the same results over the source tables, for tests.
DEDUPE_DELIVERIES_SQL = "SELECT DISTINCT * FROM value_releases"

LATE_DELIVERIES_SQL = """
SELECT DISTINCT delivery_id, metric, region_id, date, release_date, received_at,
       (epoch_us(received_at) - epoch_us(CAST(release_date AS TIMESTAMP))) / 86400e6 AS days_late
FROM value_releases
WHERE epoch_us(received_at) - epoch_us(CAST(release_date AS TIMESTAMP)) > 604800e6"""

_DELIVERIES = f"""d AS (
  SELECT DISTINCT * FROM value_releases
), classed AS (
  SELECT *, CASE WHEN {MISSING_CELL_SQL.replace('cell', 'value')} THEN 'missing'
                 WHEN {CELL_VALUE_SQL.replace('cell', 'value')} IS NULL THEN 'bad' ELSE 'present' END AS status,
         {CELL_VALUE_SQL.replace('cell', 'value')} AS parsed
  FROM d
), valid AS (
  SELECT delivery_id, metric, region_id, date, parsed AS value, release_date, received_at
  FROM classed WHERE status = 'present'
)"""

RELEASE_VALIDATION_SQL = layer_sql("""
SELECT release_date, metric, count(*) AS deliveries, count_if(status = 'missing') AS missing_values,
       count_if(status = 'bad') AS bad_values, count_if(status = 'present' AND parsed < 0) AS negative_values,
       count_if(state_name IS NULL) AS null_states
FROM classed GROUP BY release_date, metric""", _DELIVERIES)

STREAM_RELEASE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM value_releases)
SELECT release_date, metric, count(*) AS deliveries,
       count(DISTINCT (region_id, date)) AS distinct_keys,
       count(DISTINCT (region_id, date)) FILTER (WHERE date = last_day(release_date - INTERVAL 1 MONTH)) AS new_month_keys,
       count(DISTINCT (region_id, date)) FILTER (WHERE date <> last_day(release_date - INTERVAL 1 MONTH)) AS revised_keys,
       count_if(epoch_us(received_at) - epoch_us(CAST(release_date AS TIMESTAMP)) > 604800e6) AS late_deliveries
FROM d GROUP BY release_date, metric"""

UNKNOWN_REGION_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM value_releases
           WHERE region_id NOT IN (SELECT region_id FROM home_value_feed UNION SELECT region_id FROM rent_feed))
SELECT metric, region_id, count(*) AS deliveries, min(date) AS first_date, max(date) AS last_date,
       arg_max(region_name, (received_at, delivery_id)) AS region_name,
       arg_max(state_name, (received_at, delivery_id)) AS state_name
FROM d GROUP BY metric, region_id"""

_RAW_LONG = """raw_long AS (
  SELECT 'home_value' AS metric, region_id, date, home_value AS value FROM raw_home
  UNION ALL SELECT 'rent_value', region_id, date, rent_value FROM raw_rent
)"""


def _merge_sql(as_of: str | None) -> str:
    cond = f"WHERE release_date <= DATE '{as_of}'" if as_of else ""
    return layer_sql(f"""
SELECT coalesce(r.metric, w.metric) AS metric, coalesce(r.region_id, w.region_id) AS region_id,
       coalesce(r.date, w.date) AS date, coalesce(w.value, r.value) AS value, w.release_date
FROM raw_long r FULL JOIN (
  SELECT metric, region_id, date, arg_max(value, (release_date, received_at, delivery_id)) AS value,
         max(release_date) AS release_date
  FROM valid {cond} GROUP BY metric, region_id, date
) w ON r.metric = w.metric AND r.region_id = w.region_id AND r.date = w.date""", _DELIVERIES + ",\n" + _RAW_LONG)


MERGE_RELEASES_INTO_RAW_SQL = _merge_sql(None)
VALUES_AS_OF_RELEASE_SQL = _merge_sql("2025-06-12")

REVISION_HISTORY_SQL = layer_sql("""
SELECT v.metric, v.region_id, v.date, count(*) AS deliveries, count(DISTINCT v.release_date) AS releases,
       any_value(r.value) AS feed_value,
       arg_min(v.value, (v.release_date, v.received_at, v.delivery_id)) AS first_value,
       arg_max(v.value, (v.release_date, v.received_at, v.delivery_id)) AS last_value,
       CAST(arg_max(v.value, (v.release_date, v.received_at, v.delivery_id))
            - coalesce(any_value(r.value), arg_min(v.value, (v.release_date, v.received_at, v.delivery_id)))
            AS DECIMAL(13,2)) AS change
FROM valid v LEFT JOIN raw_long r ON r.metric = v.metric AND r.region_id = v.region_id AND r.date = v.date
GROUP BY v.metric, v.region_id, v.date""", _DELIVERIES + ",\n" + _RAW_LONG)
