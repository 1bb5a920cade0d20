"""Top-tier against bottom-tier home values per region and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions.ratios import positive_ratio
from casaflow.layer_sql import layer_sql
from casaflow.operators.marts import add_row_lag

TOP, BOTTOM = "top", "bottom"


def _pair(df: DataFrame, value: str, names: tuple[str, str]) -> DataFrame:
    """One row per (region_id, date) holding both a top and a bottom tier row."""
    per = df.groupBy("region_id", "date").agg(
        F.max(F.when(F.col("tier") == TOP, F.col(value))).alias(names[0]),
        F.max(F.when(F.col("tier") == BOTTOM, F.col(value))).alias(names[1]),
        F.count_if(F.col("tier") == TOP).alias("_top"),
        F.count_if(F.col("tier") == BOTTOM).alias("_bottom"),
    )
    return per.where((F.col("_top") > 0) & (F.col("_bottom") > 0))


def tier_gap(raw_tier: DataFrame) -> DataFrame:
    """Top minus bottom tier value, and their ratio, per region and month."""
    return _pair(raw_tier, "tier_value", ("top_value", "bottom_value")).select(
        "region_id",
        "date",
        "top_value",
        "bottom_value",
        (F.col("top_value") - F.col("bottom_value")).cast("decimal(13,2)").alias("gap"),
        positive_ratio("top_value", "bottom_value").alias("tier_ratio"),
    )


def tier_divergence(raw_tier: DataFrame) -> DataFrame:
    """Year-over-year growth (twelve rows back) of both tiers and its difference."""
    growth = add_row_lag(raw_tier, "tier_value", partition=("region_id", "tier")).where(
        F.col("tier_value_yoy").isNotNull()
    )
    return _pair(growth, "tier_value_yoy", ("top_yoy", "bottom_yoy")).select(
        "region_id", "date", "top_yoy", "bottom_yoy", (F.col("top_yoy") - F.col("bottom_yoy")).alias("divergence")
    )


# DuckDB SQL stating the same results over the source tables, for tests.
TIER_GAP_SQL = layer_sql("""
SELECT t.region_id, t.date, t.tier_value AS top_value, b.tier_value AS bottom_value,
       CAST(t.tier_value - b.tier_value AS DECIMAL(13,2)) AS gap,
       CASE WHEN b.tier_value > 0 THEN CAST(t.tier_value AS DOUBLE) / CAST(b.tier_value AS DOUBLE) END AS tier_ratio
FROM raw_tier t JOIN raw_tier b ON b.region_id = t.region_id AND b.date = t.date
WHERE t.tier = 'top' AND b.tier = 'bottom'""")

TIER_DIVERGENCE_SQL = layer_sql("""
SELECT t.region_id, t.date, t.y AS top_yoy, b.y AS bottom_yoy, t.y - b.y AS divergence
FROM yoy t JOIN yoy b ON b.region_id = t.region_id AND b.date = t.date
WHERE t.tier = 'top' AND b.tier = 'bottom' AND t.y IS NOT NULL AND b.y IS NOT NULL""", """yoy AS (
  SELECT region_id, tier, date,
         CASE WHEN lag(tier_value, 12) OVER w > 0
              THEN CAST(tier_value - lag(tier_value, 12) OVER w AS DOUBLE) / CAST(lag(tier_value, 12) OVER w AS DOUBLE) END AS y
  FROM raw_tier WINDOW w AS (PARTITION BY region_id, tier ORDER BY date)
)""")
