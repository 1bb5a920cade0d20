"""Rules for reading one text cell of a feed.

A feed cell is text. It is *missing* when it is null or, once trimmed of
spaces, empty or one of the usual missing-value tokens. Any other cell must
be a plain decimal number (sign, point and exponent allowed, ASCII digits
only); it is read from its text and rounded half away from zero to cents.
A number with more than 10 integer digits after rounding does not fit
``DECIMAL(12,2)`` and, like any non-number, is *bad*.

Everything here is a Column expression, so the rules run inside
whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens, compared after trimming (pandas' usual NA spellings).
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

VALUE_TYPE = "decimal(12,2)"

MISSING = "missing"
BAD = "bad"
PRESENT = "present"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(cell: Column | str) -> Column:
    """The cell without leading and trailing spaces."""
    return F.trim(_col(cell))


def is_missing(cell: Column | str) -> Column:
    """True when the cell is null, blank or a missing-value token."""
    t = trimmed(cell)
    return _col(cell).isNull() | (t == F.lit("")) | t.isin(*MISSING_TOKENS)


def parse_value(cell: Column | str) -> Column:
    """The cell as DECIMAL(12,2), rounded half away from zero; null if missing or bad."""
    t = trimmed(cell)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(VALUE_TYPE))


def cell_status(cell: Column | str) -> Column:
    """One of ``missing``, ``bad`` or ``present`` for every cell."""
    return (
        F.when(is_missing(cell), F.lit(MISSING))
        .when(parse_value(cell).isNull(), F.lit(BAD))
        .otherwise(F.lit(PRESENT))
    )
