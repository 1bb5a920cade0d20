"""Table names, column names and types shared by every layer.

The data is a set of regional monthly series at one row per region, month and
metric. Feeds arrive wide (one column per month); every stored layer is long.
"""

from __future__ import annotations

# Stored layer tables.
RAW_HOME = "raw_home"
RAW_RENT = "raw_rent"
RAW_TIER = "raw_tier"
STG_HOME = "stg_home"
STG_RENT = "stg_rent"
MART_TIME_SERIES = "mart_time_series"
MART_GROWTH = "mart_growth"
QUARANTINE = "quarantine"
QUALITY_REPORT = "quality_report"

# Source tables.
HOME_FEED = "home_value_feed"
RENT_FEED = "rent_feed"
TIER_FEED = "tier_value_feed"
RELEASES = "value_releases"

HOME_VALUE = "home_value"
RENT_VALUE = "rent_value"
TIER_VALUE = "tier_value"

KEY = ("region_id", "date")

# Identifier columns that are integers; every other identifier is text.
INTEGER_IDS = ("region_id", "size_rank")

# Mixed-case feed headers (as published in CSV feeds) and their snake-case names.
HEADER_RENAMES = {
    "RegionID": "region_id",
    "SizeRank": "size_rank",
    "RegionName": "region_name",
    "RegionType": "region_type",
    "StateName": "state_name",
}

# Declared widths of the raw tables' text columns.
MAX_LENGTHS = {"region_name": 255, "region_type": 50, "state_name": 2}

STAGING_COLUMNS = ("region_id", "region_name", "state", "date")

QUALITY_REPORT_DDL = (
    "seq INT, check STRING, table_name STRING, column_name STRING, observed BIGINT, "
    "min_date DATE, max_date DATE, status STRING"
)
