"""Month headers and calendar-month arithmetic.

Feed headers are schema, not data: they are classified and dated once on the
driver, before any rows are read. Month arithmetic on rows is expressed as
Column expressions so that it stays inside generated code.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header date formats, tried in this order: yyyy-M-d, yyyy/M/d, M/d/yyyy,
# yyyyMMdd, yyyy-M and yyyy. A missing day or month is 1.
_HEADER_FORMATS = (
    (re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$"), ("y", "m", "d")),
    (re.compile(r"^(\d{4})/(\d{1,2})/(\d{1,2})$"), ("y", "m", "d")),
    (re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$"), ("m", "d", "y")),
    (re.compile(r"^(\d{4})(\d{2})(\d{2})$"), ("y", "m", "d")),
    (re.compile(r"^(\d{4})-(\d{1,2})$"), ("y", "m")),
    (re.compile(r"^(\d{4})$"), ("y",)),
)


class HeaderDateError(ValueError):
    """A header classified as a month could not be read as a date."""


def read_header(name: str) -> str:
    """Header text as dated: an ``m_`` prefix is dropped and ``_`` read as ``-``."""
    if name.startswith("m_"):
        return name[2:].replace("_", "-")
    return name


def looks_like_month(text: str) -> bool:
    """A header is a month if it is all digits once ``-`` and ``/`` are removed,
    or if it has at least 7 characters and its 5th is ``-``."""
    stripped = text.replace("-", "").replace("/", "")
    if stripped != "" and stripped.isascii() and stripped.isdigit():
        return True
    return len(text) >= 7 and text[4] == "-"


def parse_header_date(text: str) -> dt.date | None:
    """The date a month header names, or None when no format fits."""
    for pattern, parts in _HEADER_FORMATS:
        match = pattern.match(text)
        if not match:
            continue
        fields = dict(zip(parts, (int(g) for g in match.groups())))
        try:
            return dt.date(fields["y"], fields.get("m", 1), fields.get("d", 1))
        except ValueError:
            continue
    return None


def month_index(date: Column | str) -> Column:
    """Months since year 0: ``12 * year + month - 1``, so consecutive months differ by 1."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 12 + F.month(d) - 1


def month_end_of_index(index: Column) -> Column:
    """The last day of the month with the given :func:`month_index`."""
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))


def months_between_ends(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start`` to ``end`` (month ends); 0 for the same month."""
    return month_index(end) - month_index(start)
