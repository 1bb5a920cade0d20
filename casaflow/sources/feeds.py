"""Reading feeds and stored tables.

Parquet feeds are read as they are; Catalyst prunes columns and pushes
filters into the scan. CSV feeds (as published) are read with every column
as text: type inference would turn an all-blank month into a string beside
numeric months, and values are parsed by the cell rules after unpivoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.cells import MISSING_TOKENS
from casaflow.operators.reshape import IDENTIFIER, classify_columns
from casaflow.sources.csv_records import csv_records


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: How published files are written. A blank around a cell is part of it.
CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_wide_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """One wide feed file (or a directory of files with the same header), all columns text.

    Large files are split over many tasks. Without ``line_breaks`` inside
    quoted cells this takes one pass less. Files with different headers are an
    error, as months would shift silently; read them separately and union them
    after unpivoting.
    """
    reader = spark.read.options(**CSV_OPTIONS, header=True, inferSchema=False, enforceSchema=False)
    if not line_breaks:
        return reader.csv(path)
    columns = reader.option("multiLine", True).csv(path).columns  # reads the first record only
    records = csv_records(spark, path)
    if len(records.where("is_first").select("record").distinct().take(2)) > 1:
        raise ValueError(f"the files at {path} have different headers")
    schema = ", ".join("`{}` string".format(name.replace("`", "``")) for name in columns)
    cells = F.from_csv(F.when(~F.col("is_first"), F.col("record")), schema, CSV_OPTIONS)
    return records.where("not is_first").select(cells.alias("cells")).select("cells.*")


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """A published CSV feed whose missing identifiers are null: empty cells and the missing-value tokens."""
    feed = read_wide_csv(spark, path)
    ids = {c.name for c in classify_columns(feed.columns) if c.role == IDENTIFIER}
    missing = [F.when(~F.col(f"`{c}`").isin("", *MISSING_TOKENS), F.col(f"`{c}`")).alias(c) if c in ids else F.col(f"`{c}`") for c in feed.columns]
    return feed.select(*missing)
