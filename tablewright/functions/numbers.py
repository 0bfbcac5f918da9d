"""Numeric parsing for dirty text, and arithmetic that avoids overflow and double rounding."""

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    signum,
    try_divide,
    when,
)

from tablewright.functions.text import WHITESPACE_PATTERN, empty_to_null

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def lenient_int(text: Column | str) -> Column:
    """Parse text such as ``' 5000.75'`` as a 32-bit integer, truncating the fraction. Return null if invalid."""
    return _extract_full_match(text, r" *([+-]?[0-9]+)(?:\.[0-9]+)? *").try_cast("int")


def strict_int(text: Column | str) -> Column:
    """Parse text containing only an optional sign and digits as a 32-bit integer. Return null if invalid."""
    return _extract_full_match(text, "([+-]?[0-9]+)").try_cast("int")


def parse_count(text: Column | str) -> Column:
    """Parse text consisting of one to nine ASCII digits as an integer. Return null for any other input."""
    return _extract_full_match(text, "([0-9]{1,9})").cast("int")


def parse_figure(text: Column | str) -> Column:
    """Parse a formatted number such as ``6,874.04`` or ``(-0.75%)`` as a double. Parentheses do not negate it."""
    stripped = regexp_replace(text, f"[{WHITESPACE_PATTERN},()%]", "")
    return _extract_full_match(
        stripped, r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
    ).cast("double")


def rounded_quotient(dividend: Column, divisor: Column | int, scale: int = 0) -> Column:
    """Return the exact quotient of two integers as a decimal, rounded half away from zero to ``scale`` places.

    A negative ``scale`` rounds to tens, hundreds and so on. A zero divisor returns null. Floating-point division is
    inexact, so very large quotients and those near a rounding tie fall back to slower decimal arithmetic.
    """
    estimate = try_divide(dividend.cast("double") * 10.0**scale, lit(divisor))
    is_safe_to_round = (F.abs(estimate) < 1e9) & (
        F.abs(estimate - rint(estimate)) < 0.49999
    )

    numerator = dividend.cast("decimal(24,0)") * 10 ** max(scale, 0)
    denominator = nullif(lit(divisor).cast("decimal(20,0)"), lit(0)) * 10 ** max(
        -scale, 0
    )
    adjusted_numerator = 2 * numerator + signum(numerator).cast("int") * F.abs(
        denominator
    )
    exact = (
        (adjusted_numerator - adjusted_numerator % (2 * denominator))
        / (2 * denominator)
    ).cast("decimal(30,0)")
    return when(is_safe_to_round, rint(estimate).cast("bigint")).otherwise(exact) * lit(
        Decimal(10) ** -scale
    )


def equal_width_bin(
    value: Column, low: float | None, high: float | None, n_bins: int
) -> Column:
    """Return the value's zero-based bin index among ``n_bins`` equal-width bins over ``[low, high]``.

    ``high`` falls in the last bin and a zero-width range has only bin 0. The result is exact for 32-bit integers.
    """
    if low == high:
        return when(value.isNotNull(), 0)
    return when(value >= high, n_bins - 1).otherwise(
        ((value - float(low)) * n_bins / (high - low)).cast("int")
    )


def sum_of_squares(*values: Column) -> Column:
    """Return the sum of the squared values (the squared L2 norm), or null if any value is null."""
    return reduce(add, (value.cast("double") * value for value in values))


def utc_days_between(start: Column, end: Column) -> Column:
    """Return the UTC calendar days between two timestamps in epoch seconds, regardless of the session time zone."""
    return (floor(end / SECONDS_PER_DAY) - floor(start / SECONDS_PER_DAY)).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two timestamps in epoch seconds."""
    return (end.cast("bigint") - start) / SECONDS_PER_HOUR


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of ``pattern`` if the entire text matches, otherwise null."""
    return empty_to_null(regexp_extract(text, rf"^{pattern}\z", 1))
