"""Exact integer arithmetic for the dashboard, with ratios rounded half away from zero.

These functions return SQL strings so that stored views and DataFrame code can share one definition.
"""

_LOW_BITS = 24


def exact_sum(value: str, times: str | None = None) -> str:
    """Build SQL that sums 64-bit integers, optionally weighted by `times`, into a decimal to avoid overflow.

    High and low bits are summed separately. This keeps per-row work on primitive longs, whereas summing
    decimals would allocate an object for each row.
    """
    weight = "" if times is None else f" * {times}"
    high_bits_sum = (
        f"CAST(sum(shiftright({value}, {_LOW_BITS}){weight}) AS DECIMAL(20, 0))"
    )
    return f"({high_bits_sum} * {1 << _LOW_BITS} + sum(({value} & {(1 << _LOW_BITS) - 1}){weight}))"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Build SQL for integer division rounded half away from zero; null if the denominator is zero."""
    dividend = f"CAST({numerator} AS DECIMAL(38, 0))"
    divisor = f"CAST({denominator} AS DECIMAL(38, 0))"
    biased_dividend = f"(2 * abs({dividend}) + abs({divisor}))"
    doubled_divisor = f"(2 * abs({divisor}))"
    magnitude = f"try_divide({biased_dividend} - try_mod({biased_dividend}, {doubled_divisor}), {doubled_divisor})"
    return f"(CAST(sign({dividend}) * sign({divisor}) AS INT) * {magnitude})"


def whole_pound_mean(total: str = "price_sum", count: str = "priced") -> str:
    """Build SQL for the mean rounded to whole pounds; null if the count is zero."""
    return f"CAST({rounded_quotient(total, count)} AS BIGINT)"


def exact_percentage(part: str, total: str) -> str:
    """Build SQL for `part` as a percentage of `total`, rounded to one decimal place."""
    tenths = rounded_quotient(f"1000 * CAST({part} AS DECIMAL(38, 0))", total)
    return f"(CAST({tenths} AS DOUBLE) / 10)"


def exact_premium() -> str:
    """Build SQL for the percentage premium of new builds over existing homes, using unrounded mean prices."""
    scaled_existing_sum = "existing_sum * new_priced"
    return exact_percentage(
        f"new_sum * existing_priced - {scaled_existing_sum}", scaled_existing_sum
    )
