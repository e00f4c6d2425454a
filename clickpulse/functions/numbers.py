"""Numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """``part / whole`` as a percentage rounded half up to one decimal, NULL when ``whole`` is 0.

    Computed in integers, ``floor((2000 * part + whole) / (2 * whole)) / 10``,
    so the value is exact and identical on every engine (201 of 400 gives 50.3).
    """
    part = part.cast("long")
    whole = whole.cast("long")
    numerator = F.lit(2000) * part + whole
    denominator = F.when(whole != 0, F.lit(2) * whole)
    # Exact integer floor division: subtract the (non-negative) remainder first.
    tenths = (numerator - F.pmod(numerator, denominator)) / denominator
    return (tenths / F.lit(10.0)).cast("double")


def growth_percent(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` as a double, NULL when ``previous`` is 0."""
    current = current.cast("double")
    previous = previous.cast("double")
    return F.try_divide(current - previous, previous) * F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ascii_long(text: Column) -> Column:
    """A string of ASCII digits (no sign, no blanks) as a bigint; NULL if not such a string or too large."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
