"""Large CSV files read in pieces: records with line breaks in quoted cells stay whole, wherever a piece ends."""

from __future__ import annotations

import csv
import random
import shutil
import tempfile

import pytest

from casaflow.sources.feeds import read_wide_csv


@pytest.fixture
def small_pieces(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "211")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(scratch, rows, end="\n", header=("RegionID", "Region, Name", "2020-01-31")):
    path = f"{tempfile.mkdtemp(dir=scratch)}/feed.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([header, *rows])
    return path


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_stay_whole_across_pieces(spark, scratch, small_pieces, end):
    made_up = random.Random(3)  # cells made up for the test from what is hard to split
    bits = ["a", "Ñ", ",", '"', '""', "\n", "\n\n", '",', ',"', " ", "long text " * 12]
    rows = [(str(n), "x" + "".join(made_up.choices(bits, k=made_up.randint(0, 6))), str(n / 4)) for n in range(120)]
    got = read_wide_csv(spark, _write(scratch, rows, end))
    assert got.columns == ["RegionID", "Region, Name", "2020-01-31"]
    assert sorted(map(tuple, got.collect()), key=lambda row: int(row[0])) == rows
    assert got.where("cast(RegionID as long) > 9 and `2020-01-31` is not null").count() == 110


def test_a_quote_within_a_cell_opens_nothing(spark, scratch, small_pieces):
    path = f"{tempfile.mkdtemp(dir=scratch)}/feed.csv"
    with open(path, "w") as file:
        file.write('RegionID,Name,2020-01-31\n' + "".join(f'{n},Lot 5" wide,{n}\n\n' for n in range(50)))
    assert sorted(int(r.RegionID) for r in read_wide_csv(spark, path).where("Name = 'Lot 5\" wide'").collect()) == list(range(50))


def test_an_unclosed_quote_and_a_different_header_are_errors(spark, scratch):
    path = _write(scratch, [("1", "a", "2")])
    with open(path, "a") as file:
        file.write('2,"never closed,3\n4,b,5\n')
    with pytest.raises(Exception, match="never closed"):
        read_wide_csv(spark, path).collect()
    folder = tempfile.mkdtemp(dir=scratch)
    for month in ("2020-01-31", "2020-02-29"):
        shutil.copy(_write(scratch, [("1", "a", "2")], header=("RegionID", "Name", month)), f"{folder}/{month}.csv")
    with pytest.raises(ValueError, match="different headers"):
        read_wide_csv(spark, folder)
