"""Market jobs on made-up series with a known season, trend, course or phase."""

from __future__ import annotations

import csv
import datetime as dt
import math
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from casaflow.plans.layers import Layers


def _ends(n, first=2010 * 12):
    return [dt.date((m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(1) for m in range(first, first + n)]


def _staged(spark, series, state="KV"):
    rows = [(r, f"R{r}", state, d, Decimal(f"{v:.2f}")) for r, values in series.items() for d, v in zip(_ends(len(values)), values) if v is not None]
    return spark.createDataFrame(rows, "region_id long, region_name string, state string, date date, home_value decimal(12,2)")


def _season(month):
    return 1 + 0.1 * math.sin(2 * math.pi * month / 12)


def _metric(staged):
    return staged.select(F.lit("home_value").alias("metric"), "region_id", "date", F.col("home_value").alias("value"))


def test_layers_from_csv(spark):
    """Made-up files with odd text: quotes, commas, a line break, spaces and missing-value tokens."""
    folder = tempfile.mkdtemp(prefix="csv-")
    head = ["SizeRank", "RegionID", "RegionName", "RegionType", "StateName", "2020-01-31", "2020-02-29"]
    rows = [["1", "7", ' St. "A", \n Bé ', "city", "KV", "1200.005", "NA"], ["2", "8", "B", "city", "None", "5", "6"], ["", "9", "C", "city", "XY", "", "-1"]]
    for name, lines in (("home", rows), ("rent", [["1", "7", "A", "city", "KV", "10", ""]])):
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([head, *lines])
    layers = Layers.from_csv(spark, f"{folder}/home.csv", f"{folder}/rent.csv")
    got = [tuple(r) for r in layers.mart_time_series.orderBy("region_id").collect()]
    assert got == [
        (7, ' St. "A", \n Bé ', "KV", dt.date(2020, 1, 31), Decimal("1200.01"), Decimal("10.00"), 1200.01 / 120),
        (9, "C", "XY", dt.date(2020, 2, 29), Decimal("-1.00"), None, None),
    ]
    assert layers.raw_home.where("region_id = 8 and state_name is null").count() == 2
