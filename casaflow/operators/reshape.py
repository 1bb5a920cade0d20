"""Wide feed to long rows.

A wide feed has identifier columns and one text column per month. Headers are
classified on the driver (they are schema, bounded by the table width); rows
are unpivoted by Spark with one ``stack`` generator whose month dates are
literals, so no row ever parses a header and no shuffle is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions import cells
from casaflow.functions.dates import HeaderDateError, looks_like_month, parse_header_date, read_header
from casaflow.schemas import HEADER_RENAMES, INTEGER_IDS

IDENTIFIER = "identifier"
MONTH = "month"


@dataclass(frozen=True)
class FeedColumn:
    position: int
    name: str
    role: str
    month: dt.date | None


def classify_columns(columns: list[str], id_columns: list[str] | None = None) -> list[FeedColumn]:
    """Role and date of every header.

    With ``id_columns`` given, those are identifiers and every other header is
    a month; otherwise months are detected from the header text. A month
    header that cannot be dated raises :class:`HeaderDateError`.
    """
    out = []
    for position, name in enumerate(columns, start=1):
        text = read_header(name)
        is_month = name not in id_columns if id_columns is not None else looks_like_month(text)
        month = None
        if is_month:
            month = parse_header_date(text)
            if month is None:
                raise HeaderDateError(f"month header {name!r} is not a valid date")
        out.append(FeedColumn(position, name, MONTH if is_month else IDENTIFIER, month))
    return out


def classify_feed_columns(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each feed: feed, position, column_name, role, month."""
    rows = [
        (feed, c.position, c.name, c.role, c.month)
        for feed, df in feeds.items()
        for c in classify_columns(df.columns)
    ]
    return spark.createDataFrame(
        rows, "feed STRING, position INT, column_name STRING, role STRING, month DATE"
    )


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename the mixed-case feed headers to snake case; other columns are kept."""
    present = {k: v for k, v in HEADER_RENAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _typed_id_sql(name: str) -> str:
    target = "BIGINT" if name in INTEGER_IDS else "STRING"
    return f"CAST({_quote(name)} AS {target}) AS {_quote(name)}"


def unpivot_cells(df: DataFrame, id_columns: list[str] | None = None, cell_name: str = "cell") -> DataFrame:
    """Every (feed row, month column) pair: identifiers, ``date`` and the raw cell text.

    One ``stack`` generator emits a (date, cell) pair per month column, with
    the dates as literals; it is planned in milliseconds however wide the
    feed is. Nothing is filtered: missing cells are kept so callers can
    profile them.
    """
    columns = classify_columns(df.columns, id_columns)
    ids = [_typed_id_sql(c.name) for c in columns if c.role == IDENTIFIER]
    months = [c for c in columns if c.role == MONTH]
    if not months:
        return df.selectExpr(*ids, "CAST(NULL AS DATE) AS date", f"CAST(NULL AS STRING) AS {_quote(cell_name)}").where(F.lit(False))
    pairs = ", ".join(f"DATE'{c.month.isoformat()}', CAST({_quote(c.name)} AS STRING)" for c in months)
    return df.selectExpr(*ids, f"stack({len(months)}, {pairs}) AS (date, {_quote(cell_name)})")


def wide_to_long(df: DataFrame, value_name: str, id_columns: list[str] | None = None) -> DataFrame:
    """Long rows with a non-missing cell; the cell text is kept untyped under ``value_name``.

    Repeated feed rows each give their own rows; bad cells stay.
    """
    long = unpivot_cells(standardize_columns(df), id_columns)
    return long.where(~cells.is_missing("cell")).withColumnRenamed("cell", value_name)
