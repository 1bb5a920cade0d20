"""Per-region series analyses: growth, momentum, runs, drawdowns, recovery.

Every window here is partitioned by region (or region and tier). A region has
at most one row per month, so a window partition is bounded by the length of
the series however many regions there are; the data is shuffled once by
region and every later step reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.functions.dates import month_end_of_index, month_index, months_between_ends
from casaflow.functions.ratios import growth_rate, positive_ratio, relative_change
from casaflow.layer_sql import layer_sql
from casaflow.operators.marts import add_row_lag



def _by_region():
    return Window.partitionBy("region_id")


def _in_order():
    return _by_region().orderBy("date")


def _by_month():
    # Calendar-month frames: order by month number so a range frame of -k..-k
    # reaches exactly k calendar months back.
    return _by_region().orderBy("_month")


def _calendar_prior(df: DataFrame, measure: str, months: int, out: str) -> DataFrame:
    frame = _by_month().rangeBetween(-months, -months)
    return (
        df.withColumn("_month", month_index("date"))
        .withColumn(out, F.max(measure).over(frame))
        .drop("_month")
    )


def rent_growth_yoy(stg_rent: DataFrame) -> DataFrame:
    """Each staged rent with the rent twelve rows earlier and the growth against it."""
    return add_row_lag(stg_rent, "rent_value").select(
        "region_id", "region_name", "state", "date", "rent_value", "rent_value_last_year", "rent_value_yoy"
    )


def calendar_yoy(stg_home: DataFrame) -> DataFrame:
    """Growth against the same calendar month a year earlier; null when that month is missing."""
    return _calendar_prior(stg_home, "home_value", 12, "home_value_last_year").select(
        "region_id",
        "date",
        "home_value",
        "home_value_last_year",
        growth_rate("home_value", "home_value_last_year").alias("home_value_yoy"),
    )


def month_over_month(stg_home: DataFrame) -> DataFrame:
    """Change against the previous calendar month; null when that month is missing."""
    return _calendar_prior(stg_home, "home_value", 1, "prior_value").select(
        "region_id",
        "date",
        "home_value",
        "prior_value",
        growth_rate("home_value", "prior_value").alias("mom_change"),
    )


def price_vs_rent_growth(mart_growth: DataFrame, rent_growth: DataFrame) -> DataFrame:
    """Home-value growth beside rent growth where both exist, and their spread."""
    home = mart_growth.where(F.col("home_value_yoy").isNotNull())
    rent = rent_growth.where(F.col("rent_value_yoy").isNotNull()).select("region_id", "date", "rent_value_yoy")
    return home.join(rent, ["region_id", "date"]).select(
        "region_id",
        "region_name",
        "state",
        "date",
        "home_value_yoy",
        "rent_value_yoy",
        (F.col("home_value_yoy") - F.col("rent_value_yoy")).alias("spread"),
    )


def affordability_pressure(spreads: DataFrame, window_rows: int = 12) -> DataFrame:
    """Per region, over its latest ``window_rows`` comparable months: how often prices outgrew rents."""
    latest_first = _by_region().orderBy(F.col("date").desc())
    recent = spreads.withColumn("_n", F.row_number().over(latest_first)).where(F.col("_n") <= window_rows)
    return recent.groupBy("region_id").agg(
        F.max("date").alias("latest_date"),
        F.max_by("spread", "date").alias("latest_spread"),
        F.count(F.lit(1)).cast("int").alias("months_compared"),
        F.count_if(F.col("spread") > 0).cast("int").alias("months_price_faster"),
    )


def cagr(stg_home: DataFrame) -> DataFrame:
    """Compound annual growth from each region's first to last month."""
    per_region = stg_home.groupBy("region_id").agg(
        F.min("date").alias("first_date"),
        F.min_by("home_value", "date").alias("first_value"),
        F.max("date").alias("last_date"),
        F.max_by("home_value", "date").alias("last_value"),
    )
    months = months_between_ends("first_date", "last_date")
    ok = (months >= 12) & (F.col("first_value") > 0) & (F.col("last_value") > 0)
    return per_region.select(
        "region_id",
        "first_date",
        "first_value",
        "last_date",
        "last_value",
        months.cast("int").alias("months"),
        F.when(
            ok,
            F.pow(F.col("last_value").cast("double") / F.col("first_value").cast("double"), F.lit(12.0) / months) - 1,
        ).alias("cagr"),
    )


def index_rebased(stg_home: DataFrame, base_month: dt.date = dt.date(2015, 1, 31)) -> DataFrame:
    """Home values as an index, 100 at ``base_month``, for regions with a positive base value."""
    base = F.max(F.when(F.col("date") == F.lit(base_month), F.col("home_value"))).over(_by_region())
    return (
        stg_home.withColumn("base_value", base)
        .where(F.col("base_value") > 0)
        .select(
            "region_id",
            "date",
            "home_value",
            "base_value",
            positive_ratio(F.col("home_value") * 100, "base_value").alias("index_value"),
        )
    )


# Major economic events compared before and after: the 2008 financial crisis
# and the 2020 pandemic shock (month ends).
EVENT_DATES = (dt.date(2008, 9, 30), dt.date(2020, 3, 31))


def event_window_change(stg_home: DataFrame, events=EVENT_DATES) -> DataFrame:
    """Value a year before, at and a year after each event, and the changes across them."""
    def shift(d: dt.date, months: int) -> dt.date:
        index = d.year * 12 + d.month - 1 + months
        y, m = divmod(index, 12)
        nxt = dt.date(y + (m + 1) // 12, (m + 1) % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)

    places = F.array(*[
        F.struct(F.lit(event).alias("event_date"), F.lit(shift(event, months)).alias("_at"), F.lit(name).alias("_name"))
        for event in events
        for months, name in ((-12, "value_before"), (0, "value_at_event"), (12, "value_after"))
    ])
    wanted = stg_home.where(F.col("date").isin([shift(event, months) for event in events for months in (-12, 0, 12)]))
    placed = wanted.select("region_id", "date", "home_value", F.inline(places)).where(F.col("date") == F.col("_at"))
    names = ("value_before", "value_at_event", "value_after")
    per_region = placed.groupBy("event_date", "region_id").agg(
        *[F.max(F.when(F.col("_name") == name, F.col("home_value"))).alias(name) for name in names]
    )
    return per_region.dropna(subset=list(names)).select(
        "event_date",
        "region_id",
        *names,
        relative_change("value_at_event", "value_before").alias("before_change"),
        relative_change("value_after", "value_at_event").alias("after_change"),
    )


def sustained_growth_runs(stg_home: DataFrame) -> DataFrame:
    """Longest run of rising and of falling rows per region, with its first and last date."""
    prev = F.lag("home_value").over(_in_order())
    direction = F.when(F.col("home_value") > prev, 1).when(F.col("home_value") < prev, -1).otherwise(0)
    steps = stg_home.select("region_id", "date", "home_value").withColumn("_dir", direction)
    # A new run starts wherever the direction changes; runs of 0 are not runs.
    starts = steps.withColumn(
        "_run", F.sum(F.when(F.col("_dir") != F.lag("_dir", 1, 99).over(_in_order()), 1).otherwise(0)).over(_in_order())
    )
    runs = (
        starts.where(F.col("_dir") != 0)
        .groupBy("region_id", "_run", "_dir")
        .agg(F.count(F.lit(1)).alias("len"), F.min("date").alias("start"), F.max("date").alias("end"))
    )
    # Longest first, then earliest: the least (-length, start) wins.
    run = F.struct((-F.col("len")).alias("neg_len"), F.col("start").alias("start"), F.col("end").alias("end"))
    best = runs.groupBy("region_id").agg(
        F.min(F.when(F.col("_dir") == 1, run)).alias("rise"),
        F.min(F.when(F.col("_dir") == -1, run)).alias("fall"),
    )
    regions = stg_home.select("region_id").distinct()
    joined = regions.join(best, "region_id", "left")
    return joined.select(
        "region_id",
        F.coalesce(-F.col("rise.neg_len"), F.lit(0)).cast("int").alias("longest_rise"),
        F.col("rise.start").alias("rise_start"),
        F.col("rise.end").alias("rise_end"),
        F.coalesce(-F.col("fall.neg_len"), F.lit(0)).cast("int").alias("longest_fall"),
        F.col("fall.start").alias("fall_start"),
        F.col("fall.end").alias("fall_end"),
    )


def rolling_momentum(stg_home: DataFrame) -> DataFrame:
    """Row-over-row change and its trailing 3- and 12-row means (nulls skipped)."""
    mom = growth_rate("home_value", F.lag("home_value").over(_in_order()))
    with_mom = stg_home.select("region_id", "date", mom.alias("mom"))
    return with_mom.select(
        "region_id",
        "date",
        "mom",
        F.avg("mom").over(_in_order().rowsBetween(-2, 0)).alias("avg_mom_3"),
        F.avg("mom").over(_in_order().rowsBetween(-11, 0)).alias("avg_mom_12"),
    )


def drawdown_from_peak(stg_home: DataFrame) -> DataFrame:
    """Running peak per region and how far each value stands below it."""
    peak = F.max("home_value").over(_in_order().rowsBetween(Window.unboundedPreceding, 0))
    return stg_home.select("region_id", "date", "home_value", peak.alias("running_peak")).withColumn(
        "drawdown", relative_change("home_value", "running_peak")
    )


def recovery_time(stg_home: DataFrame, peak_by: dt.date = dt.date(2007, 12, 31),
                  trough_by: dt.date = dt.date(2012, 12, 31)) -> DataFrame:
    """Pre-bust peak, post-peak trough and the months taken to regain the peak."""
    before = F.col("date") <= F.lit(peak_by)
    with_peak = stg_home.withColumn("peak_value", F.max(F.when(before, F.col("home_value"))).over(_by_region()))
    with_peak = with_peak.withColumn(
        "peak_date",
        F.min(F.when(before & (F.col("home_value") == F.col("peak_value")), F.col("date"))).over(_by_region()),
    ).where(F.col("peak_date").isNotNull())
    after_peak = F.col("date") > F.col("peak_date")
    per_region = with_peak.groupBy("region_id", "peak_date", "peak_value").agg(
        F.min(F.when(after_peak & (F.col("date") <= F.lit(trough_by)), F.col("home_value"))).alias("trough_value"),
        F.min(F.when(after_peak & (F.col("home_value") >= F.col("peak_value")), F.col("date"))).alias("recovery_date"),
    )
    return per_region.select(
        "region_id",
        "peak_date",
        "peak_value",
        "trough_value",
        "recovery_date",
        months_between_ends("peak_date", "recovery_date").cast("int").alias("months_to_recover"),
    )


def interpolate_missing_months(stg_home: DataFrame) -> DataFrame:
    """Every month end from each region's first to last date; missing months linearly
    interpolated between their neighbours, rounded half away from zero to cents."""
    rows = stg_home.select(
        "region_id",
        month_index("date").alias("_m"),
        (F.col("home_value") * 100).cast("bigint").alias("_c0"),
    )
    rows = rows.withColumn("_m1", F.lead("_m").over(_by_region().orderBy("_m"))).withColumn(
        "_c1", F.lead("_c0").over(_by_region().orderBy("_m"))
    )
    # Each row emits itself and the months up to (not including) the next row.
    last = F.coalesce(F.col("_m1") - 1, F.col("_m"))
    filled = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), last - F.col("_m"))))
    n = F.col("_m1") - F.col("_m")
    # The whole value as a fraction of n, so that a half cent rounds away from zero and not towards either neighbour.
    filled = filled.withColumn("_n", n).withColumn("_num", F.col("_c0") * n + (F.col("_c1") - F.col("_c0")) * F.col("_k"))
    away = F.signum("_num").cast("bigint") * F.expr("(abs(_num) * 2 + _n) div (_n * 2)")
    cents = F.when(F.col("_k") == 0, F.col("_c0")).otherwise(away)
    return filled.select(
        "region_id",
        month_end_of_index(F.col("_m") + F.col("_k")).alias("date"),
        (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("home_value"),
        (F.col("_k") > 0).alias("interpolated"),
    )


def monthly_changes(stg_home: DataFrame) -> DataFrame:
    """Pairs of consecutive calendar months per region with a positive earlier value:
    ``region_id, state, date`` (the later month) and ``change``."""
    mom = _calendar_prior(stg_home, "home_value", 1, "_prior")
    return mom.where(F.col("_prior") > 0).select(
        "region_id", "state", "date", growth_rate("home_value", "_prior").alias("change")
    )


# DuckDB SQL stating the same results over the source tables, for tests.

RENT_GROWTH_YOY_SQL = layer_sql("""
SELECT *, CASE WHEN rent_value_last_year > 0
               THEN CAST(rent_value - rent_value_last_year AS DOUBLE) / CAST(rent_value_last_year AS DOUBLE) END
          AS rent_value_yoy
FROM (SELECT region_id, region_name, state, date, rent_value,
             lag(rent_value, 12) OVER (PARTITION BY region_id ORDER BY date) AS rent_value_last_year
      FROM stg_rent)""")

CALENDAR_YOY_HOME_SQL = layer_sql("""
SELECT h.region_id, h.date, h.home_value, p.home_value AS home_value_last_year,
       CASE WHEN p.home_value > 0
            THEN CAST(h.home_value - p.home_value AS DOUBLE) / CAST(p.home_value AS DOUBLE) END AS home_value_yoy
FROM stg_home h LEFT JOIN stg_home p
  ON p.region_id = h.region_id AND p.date = last_day(h.date - INTERVAL 12 MONTH)""")

MONTH_OVER_MONTH_CHANGE_SQL = layer_sql("""
SELECT h.region_id, h.date, h.home_value, p.home_value AS prior_value,
       CASE WHEN p.home_value > 0
            THEN CAST(h.home_value - p.home_value AS DOUBLE) / CAST(p.home_value AS DOUBLE) END AS mom_change
FROM stg_home h LEFT JOIN stg_home p
  ON p.region_id = h.region_id AND p.date = last_day(h.date - INTERVAL 1 MONTH)""")

_SPREADS = """rent_yoy AS (
  SELECT region_id, date, CAST(rent_value - lag(rent_value, 12) OVER w AS DOUBLE)
         / CAST(lag(rent_value, 12) OVER w AS DOUBLE) AS rent_value_yoy,
         lag(rent_value, 12) OVER w AS prior
  FROM stg_rent WINDOW w AS (PARTITION BY region_id ORDER BY date)
),
spreads AS (
  SELECT g.region_id, g.region_name, g.state, g.date, g.home_value_yoy, r.rent_value_yoy,
         g.home_value_yoy - r.rent_value_yoy AS spread
  FROM mart_growth g JOIN rent_yoy r USING (region_id, date)
  WHERE g.home_value_yoy IS NOT NULL AND r.prior > 0
)"""

PRICE_VS_RENT_GROWTH_SQL = layer_sql("SELECT * FROM spreads", _SPREADS)

AFFORDABILITY_PRESSURE_SQL = layer_sql("""
SELECT region_id, max(date) AS latest_date, arg_max(spread, date) AS latest_spread,
       CAST(count(*) AS INTEGER) AS months_compared, CAST(count_if(spread > 0) AS INTEGER) AS months_price_faster
FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY date DESC) AS n FROM spreads)
WHERE n <= 12 GROUP BY region_id""", _SPREADS)

CAGR_BY_REGION_SQL = layer_sql("""
SELECT region_id, first_date, first_value, last_date, last_value, months,
       CASE WHEN months >= 12 AND first_value > 0 AND last_value > 0
            THEN pow(CAST(last_value AS DOUBLE) / CAST(first_value AS DOUBLE), 12.0 / months) - 1 END AS cagr
FROM (SELECT region_id, min(date) AS first_date, arg_min(home_value, date) AS first_value,
             max(date) AS last_date, arg_max(home_value, date) AS last_value,
             CAST((year(max(date)) * 12 + month(max(date))) - (year(min(date)) * 12 + month(min(date))) AS INTEGER) AS months
      FROM stg_home GROUP BY region_id)""")

INDEX_REBASED_SQL = layer_sql("""
SELECT h.region_id, h.date, h.home_value, b.home_value AS base_value,
       CAST(h.home_value * 100 AS DOUBLE) / CAST(b.home_value AS DOUBLE) AS index_value
FROM stg_home h JOIN stg_home b ON b.region_id = h.region_id AND b.date = DATE '2015-01-31'
WHERE b.home_value > 0""")

EVENT_WINDOW_CHANGE_SQL = layer_sql("""
SELECT e AS event_date, region_id, value_before, value_at_event, value_after,
       CASE WHEN value_before > 0 THEN CAST(value_at_event AS DOUBLE) / CAST(value_before AS DOUBLE) - 1 END AS before_change,
       CASE WHEN value_at_event > 0 THEN CAST(value_after AS DOUBLE) / CAST(value_at_event AS DOUBLE) - 1 END AS after_change
FROM (SELECT e, region_id, max(v) FILTER (WHERE k = 'b') AS value_before, max(v) FILTER (WHERE k = 'e') AS value_at_event,
             max(v) FILTER (WHERE k = 'f') AS value_after
      FROM (SELECT ev.e, 'b' AS k, h.region_id, h.home_value AS v FROM ev JOIN stg_home h ON h.date = ev.b
            UNION ALL SELECT ev.e, 'e', h.region_id, h.home_value FROM ev JOIN stg_home h ON h.date = ev.e
            UNION ALL SELECT ev.e, 'f', h.region_id, h.home_value FROM ev JOIN stg_home h ON h.date = ev.f)
      GROUP BY e, region_id)
WHERE value_before IS NOT NULL AND value_at_event IS NOT NULL AND value_after IS NOT NULL""", """ev AS (
  SELECT e, last_day(e - INTERVAL 12 MONTH) AS b, last_day(e + INTERVAL 12 MONTH) AS f
  FROM (VALUES (DATE '2008-09-30'), (DATE '2020-03-31')) t(e)
)""")

ROLLING_MOMENTUM_SQL = layer_sql("""
SELECT region_id, date, mom,
       avg(mom) OVER (PARTITION BY region_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_mom_3,
       avg(mom) OVER (PARTITION BY region_id ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_mom_12
FROM (SELECT region_id, date,
             CASE WHEN lag(home_value) OVER w > 0
                  THEN CAST(home_value - lag(home_value) OVER w AS DOUBLE) / CAST(lag(home_value) OVER w AS DOUBLE) END AS mom
      FROM stg_home WINDOW w AS (PARTITION BY region_id ORDER BY date))""")

DRAWDOWN_FROM_PEAK_SQL = layer_sql("""
SELECT region_id, date, home_value, running_peak,
       CASE WHEN running_peak > 0 THEN CAST(home_value AS DOUBLE) / CAST(running_peak AS DOUBLE) - 1 END AS drawdown
FROM (SELECT region_id, date, home_value,
             max(home_value) OVER (PARTITION BY region_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS running_peak
      FROM stg_home)""")

_RECOVERY_CTES = """peaks AS (
  SELECT region_id, max(home_value) AS peak_value FROM stg_home WHERE date <= DATE '2007-12-31' GROUP BY region_id
), peak_dates AS (
  SELECT p.region_id, p.peak_value, min(h.date) AS peak_date
  FROM peaks p JOIN stg_home h ON h.region_id = p.region_id AND h.home_value = p.peak_value AND h.date <= DATE '2007-12-31'
  GROUP BY ALL
)"""

RECOVERY_TIME_SQL = layer_sql("""
SELECT p.region_id, p.peak_date, p.peak_value,
       min(h.home_value) FILTER (WHERE h.date <= DATE '2012-12-31') AS trough_value,
       min(h.date) FILTER (WHERE h.home_value >= p.peak_value) AS recovery_date,
       CAST((year(min(h.date) FILTER (WHERE h.home_value >= p.peak_value)) * 12
             + month(min(h.date) FILTER (WHERE h.home_value >= p.peak_value)))
            - (year(p.peak_date) * 12 + month(p.peak_date)) AS INTEGER) AS months_to_recover
FROM peak_dates p LEFT JOIN stg_home h ON h.region_id = p.region_id AND h.date > p.peak_date
GROUP BY p.region_id, p.peak_date, p.peak_value""", _RECOVERY_CTES)

SEASONALITY_PROFILE_SQL = layer_sql("""
SELECT h.state, CAST(month(h.date) AS INTEGER) AS month, count(*) AS changes,
       avg(CAST(h.home_value - p.home_value AS DOUBLE) / CAST(p.home_value AS DOUBLE)) AS mean_change
FROM stg_home h JOIN stg_home p ON p.region_id = h.region_id AND p.date = last_day(h.date - INTERVAL 1 MONTH)
WHERE p.home_value > 0 GROUP BY ALL""")
