"""Two small made-up feeds with every layer worked out by hand, and one small change to them at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from casaflow.operators.reshape import MONTH, classify_columns, wide_to_long
from casaflow.plans.layers import Layers

# A whole series, a gap in June, a zero and a decline, a null state with a comma in the name, an empty series.
HOME = """RegionID,SizeRank,RegionName,RegionType,StateName,2020-01-31,2020-02-29,2020-03-31,2020-04-30,2020-05-31,2020-06-30,2020-07-31,2020-08-31,2020-09-30,2020-10-31,2020-11-30,2020-12-31,2021-01-31,2021-02-28
1,0,Alpha,state,AA,100000,101000,102000,103000,104000,105000,106000,107000,108000,109000,110000,111000,112000,113000
2,1,Beta,state,BB,200000,202000,204000,206000,208000,,212000,214000,216000,218000,220000,222000,224000,226000
3,2,Gamma,state,CC,0,50000,50000,50000,50000,50000,50000,50000,50000,50000,50000,50000,50000,45000
4,3,"Delta, North",state,,70000,70000,70000,70000,70000,70000,70000,70000,70000,70000,70000,70000,70000,70000
5,4,Epsilon,state,EE,,,,,,,,,,,,,,
"""
# Other months, a missing-value token, a zero rent, a half cent, a region without home values.
RENT = """RegionID,SizeRank,RegionName,RegionType,StateName,2020-12-31,2021-01-31,2021-02-28,2021-03-31
1,0,Alpha,state,AA,925,1000,NA,1100
2,1,Beta,state,BB,0,1250.005,2000,
9,5,Omega,state,ZZ,800,800,800,800
"""
TABLES = ("raw_home", "raw_rent", "stg_home", "stg_rent", "mart_time_series", "mart_growth")


@pytest.fixture
def layers(spark, tmp_path):
    def build(home=HOME, rent=RENT):
        (tmp_path / "home.csv").write_text(home)
        (tmp_path / "rent.csv").write_text(rent)
        return Layers.from_csv(spark, str(tmp_path / "home.csv"), str(tmp_path / "rent.csv"))

    return build


def test_headers_in_every_date_format():
    columns = classify_columns(["2020", "2020-01", "20200131", "1/31/2020", "2020/01/31", "m_2020_01_31", "Metro"])
    assert [c.month for c in columns] == [dt.date(2020, 1, 1)] * 2 + [dt.date(2020, 1, 31)] * 4 + [None]


def test_headers_that_only_look_like_months(spark):
    for header in ("Home-Type", "2020-02-30"):
        with pytest.raises(ValueError):
            classify_columns([header])
    assert [c.role == MONTH for c in classify_columns(["Home-Type", "2020-01"], ["Home-Type"])] == [False, True]
    assert wide_to_long(spark.createDataFrame([(1, "a")], "region_id long, region_name string"), "home_value").count() == 0


def test_an_extra_column_stays_in_the_raw_table_only(layers):
    own = layers(rent=RENT.replace("StateName", "StateName,Metro").replace(",AA,", ",AA,M,").replace(",BB,", ",BB,M,").replace(",ZZ,", ",ZZ,M,"))
    assert "Metro" in own.raw_rent.columns and "Metro" not in own.stg_rent.columns and own.raw_rent.count() == 10


def test_a_value_that_does_not_fit_is_kept_out(layers):
    own = layers(home=HOME.replace("113000", "10000000000"))
    assert own.raw_home.count() == 54 and [r.reason for r in own.home_ingest.quarantine.collect()] == ["bad_value"]
