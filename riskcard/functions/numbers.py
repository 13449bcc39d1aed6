"""Helpers for parsing numbers and dates from loosely typed columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point and exponent: 7, +2, .5, 52., 1E2.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Fast path: nearly all numbers match this simpler pattern, and trying it first is a third faster.
_PLAIN_NUMBER_PATTERN = r"\d++\.?+\d*+"

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, ignoring surrounding spaces; return null if invalid.

    Stricter than a cast, which would also accept ``NaN``, ``inf``, ``1d`` and ``0x1p3``.
    """
    number = F.when(
        text.rlike(rf"\A(?:{_PLAIN_NUMBER_PATTERN}\z| *{NUMBER_PATTERN} *\z)"), text
    ).cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow like 1e999 into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null, so a ratio with a zero denominator is missing."""
    number = number.cast("double")
    # 0 * x is 0 for finite x and NaN for infinite x, so finite values are unchanged.
    return F.nanvl(number + 0.0 * number, F.lit(None))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def clip(number: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip ``number`` to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(number > high, high).when(number < low, low).otherwise(number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def month_start(timestamp: str) -> Column:
    """Truncate to the first day of the month. Naive timestamps ignore the session time zone."""
    return F.trunc(F.to_date(timestamp), "month")


def parse_month(text: Column) -> Column:
    """Parse the exact format ``Jan-2016`` (case-insensitive) to the month's first day, or null."""
    month = F.array_position(F.lit(list(MONTHS)), F.lower(text.substr(1, 3)))
    return F.when(
        text.rlike(rf"(?i)\A(?:{'|'.join(MONTHS)})-[0-9]{{4}}\z"),
        F.make_date(text.substr(5, 4).cast("int"), month.cast("int"), F.lit(1)),
    )
