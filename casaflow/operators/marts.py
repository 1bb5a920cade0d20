"""Mart layer: home values beside rents, and year-over-year growth.

``mart_time_series`` is one left equi-join on (region_id, date); the planner
chooses broadcast or sort-merge at run time from the measured sizes, since
both sides grow together. ``mart_growth`` is one window per region with a
single ``lag``: a region has at most one row per month, so every window
partition is bounded by the length of the series however large the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.functions.ratios import growth_rate, price_to_rent

KEY = ["region_id", "date"]


def build_mart_time_series(stg_home: DataFrame, stg_rent: DataFrame) -> DataFrame:
    """Every staged home row with the same-key rent and ``home / (rent * 12)``."""
    rents = stg_rent.select(*KEY, "rent_value")
    return stg_home.join(rents, KEY, "left").select(
        "region_id",
        "region_name",
        "state",
        "date",
        "home_value",
        "rent_value",
        price_to_rent("home_value", "rent_value").alias("price_to_rent_ratio"),
    )


def add_row_lag(df: DataFrame, measure: str, rows: int = 12, partition: tuple[str, ...] = ("region_id",)) -> DataFrame:
    """Add ``<measure>_last_year``: the value ``rows`` rows earlier in date order, and
    ``<measure>_yoy``, the growth against it. Rows, not calendar months."""
    w = Window.partitionBy(*partition).orderBy("date")
    prior = f"{measure}_last_year"
    return df.withColumn(prior, F.lag(measure, rows).over(w)).withColumn(
        f"{measure}_yoy", growth_rate(measure, prior)
    )


def build_mart_growth(stg_home: DataFrame) -> DataFrame:
    """Every staged home row with the value twelve rows earlier and the growth against it."""
    return add_row_lag(stg_home, "home_value").select(
        "region_id", "region_name", "state", "date", "home_value", "home_value_last_year", "home_value_yoy"
    )
