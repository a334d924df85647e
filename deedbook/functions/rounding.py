"""Double-precision arithmetic for the report, with half-even rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, try_divide


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even, detecting ties on the scaled value.

    `bround` detects ties on the shortest decimal representation instead, so it rounds 1.015 to 1.02 even though
    that double is below the midpoint.
    """
    scale = float(10**places)
    return rint(value * scale) / scale


def mean(total: str = "price_sum", count: str = "priced") -> Column:
    """Compute the unrounded mean from an exact total and a count; null if the count is zero."""
    return expr(f"try_divide(CAST({total} AS DOUBLE), {count})")


def rounded_mean(total: str = "price_sum", count: str = "priced") -> Column:
    """Compute the mean rounded to two decimal places (pounds and pence)."""
    return round_half_even(mean(total, count), 2)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Compute `part` as an unrounded percentage of `total`; null if `total` is 0."""
    return try_divide(part, total) * 100


def percent_change(value: Column, base: Column) -> Column:
    """Compute the unrounded percentage change from `base` to `value`; null if `base` is 0."""
    return percentage(value - base, base)
