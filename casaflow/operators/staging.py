"""Staging layer: raw rows that have a state, five columns.

A state that is empty, lower case, too long or padded still counts as present
and is kept as stored; nothing is trimmed or deduplicated. This is a narrow
filter and projection, fused into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_staging(raw: DataFrame, measure: str, *further: str) -> DataFrame:
    """``region_id, region_name, state, date, <measure>`` and ``further`` columns for raw rows with a non-null state."""
    return raw.where(
        F.col("state_name").isNotNull() & F.col(measure).isNotNull() & F.col("date").isNotNull()
    ).select(
        "region_id",
        "region_name",
        F.col("state_name").alias("state"),
        "date",
        measure,
        *further,
    )
