"""DuckDB SQL for the raw, staging and mart layers, which tests compare the DataFrame code with.

Named common table expressions over the source tables, to which a query
appends its SELECT.
"""

from __future__ import annotations

_CELL_RULES = """
    CASE WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(cell) AS DECIMAL(12,2)) END"""
_MISSING = """(cell IS NULL OR trim(cell) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A', '<NA>'))"""

MISSING_CELL_SQL = _MISSING
CELL_VALUE_SQL = _CELL_RULES

LAYER_CTES_SQL = f"""
home_long AS (
    SELECT region_id, size_rank, region_name, region_type, state_name, metro, county_name,
           CAST(strptime(substr(header, 3), '%Y_%m_%d') AS DATE) AS date, cell
    FROM (UNPIVOT home_value_feed ON COLUMNS('^m_') INTO NAME header VALUE cell)
),
home_offered AS (SELECT *, {_CELL_RULES} AS value FROM home_long WHERE NOT {_MISSING}),
home_good AS (SELECT DISTINCT * EXCLUDE (value) FROM home_offered WHERE value IS NOT NULL),
home_single AS (SELECT region_id, date FROM home_good GROUP BY ALL HAVING count(*) = 1),
raw_home AS (
    SELECT region_id, size_rank, region_name, region_type, state_name, metro, county_name, date,
           TRY_CAST(trim(cell) AS DECIMAL(12,2)) AS home_value
    FROM home_good SEMI JOIN home_single USING (region_id, date)
),
rent_long AS (
    SELECT region_id, size_rank, region_name, region_type, state_name, metro,
           CAST(strptime(substr(header, 3), '%Y_%m_%d') AS DATE) AS date, cell
    FROM (UNPIVOT rent_feed ON COLUMNS('^m_') INTO NAME header VALUE cell)
),
rent_offered AS (SELECT *, {_CELL_RULES} AS value FROM rent_long WHERE NOT {_MISSING}),
rent_good AS (SELECT DISTINCT * EXCLUDE (value) FROM rent_offered WHERE value IS NOT NULL),
rent_single AS (SELECT region_id, date FROM rent_good GROUP BY ALL HAVING count(*) = 1),
raw_rent AS (
    SELECT region_id, size_rank, region_name, region_type, state_name, metro, date,
           TRY_CAST(trim(cell) AS DECIMAL(12,2)) AS rent_value
    FROM rent_good SEMI JOIN rent_single USING (region_id, date)
),
tier_long AS (
    SELECT region_id, size_rank, region_name, region_type, state_name, tier,
           CAST(strptime(substr(header, 3), '%Y_%m_%d') AS DATE) AS date, cell
    FROM (UNPIVOT tier_value_feed ON COLUMNS('^m_') INTO NAME header VALUE cell)
),
raw_tier AS (
    SELECT DISTINCT region_id, size_rank, region_name, region_type, state_name, tier, date,
           {_CELL_RULES} AS tier_value
    FROM tier_long WHERE NOT {_MISSING} AND {_CELL_RULES} IS NOT NULL
),
stg_home AS (
    SELECT region_id, region_name, state_name AS state, date, home_value FROM raw_home
    WHERE state_name IS NOT NULL
),
stg_rent AS (
    SELECT region_id, region_name, state_name AS state, date, rent_value FROM raw_rent
    WHERE state_name IS NOT NULL
),
mart_time_series AS (
    SELECT h.region_id, h.region_name, h.state, h.date, h.home_value, r.rent_value,
           CASE WHEN r.rent_value > 0
                THEN CAST(h.home_value AS DOUBLE) / CAST(r.rent_value * 12 AS DOUBLE) END AS price_to_rent_ratio
    FROM stg_home h LEFT JOIN stg_rent r USING (region_id, date)
),
mart_growth AS (
    SELECT *, CASE WHEN home_value_last_year > 0
                   THEN CAST(home_value - home_value_last_year AS DOUBLE) / CAST(home_value_last_year AS DOUBLE)
              END AS home_value_yoy
    FROM (SELECT region_id, region_name, state, date, home_value,
                 lag(home_value, 12) OVER (PARTITION BY region_id ORDER BY date) AS home_value_last_year
          FROM stg_home)
)"""


def layer_sql(select: str, ctes: str = "") -> str:
    """A DuckDB query over the source tables: the layer CTEs, any further ``ctes``
    (``name AS (...)``, comma-separated), then ``select``."""
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {LAYER_CTES_SQL}{more}\n{select}"
