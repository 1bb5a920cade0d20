"""The layer tables against DuckDB SQL written from the same rules."""

from __future__ import annotations

import pytest

from casaflow.plans import layers as L
from tests.oracle import assert_matches

CASES = [
    ("raw_home", L.RAW_HOME_SQL),
    ("raw_rent", L.RAW_RENT_SQL),
    ("raw_tier", L.RAW_TIER_SQL),
    ("stg_home", L.STG_HOME_SQL),
    ("stg_rent", L.STG_RENT_SQL),
    ("mart_time_series", L.MART_TIME_SERIES_SQL),
    ("mart_growth", L.MART_GROWTH_SQL),
]


@pytest.mark.parametrize("table,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layer_matches_sql(spark, request, folder, table, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(L.Layers(spark, data_dir), table)
    assert assert_matches(df, sql, data_dir) > 0
