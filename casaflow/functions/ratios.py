"""Guarded ratios used by the marts and the analyses.

Division by zero raises under ANSI mode and ``try_divide`` would still divide
by a negative base, so every ratio is written as an explicit ``when`` on a
positive denominator. Numerators and denominators are formed exactly in
decimal, then each is cast to double before dividing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double when the denominator is above 0, else null."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def price_to_rent(home: Column | str, rent: Column | str) -> Column:
    """``home / (rent * 12)`` when rent is above 0, else null."""
    return positive_ratio(home, _col(rent) * 12)


def growth_rate(value: Column | str, prior: Column | str) -> Column:
    """``(value - prior) / prior`` as a fraction when prior is above 0, else null."""
    return positive_ratio(_col(value) - _col(prior), prior)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """``value / base - 1`` when base is above 0, else null."""
    return F.when(_col(base) > 0, _col(value).cast("double") / _col(base).cast("double") - 1)
