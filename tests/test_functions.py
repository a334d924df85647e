"""Tests for rounding, exact arithmetic, labels and derived columns."""

import math
from datetime import datetime
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import col, lit

from deedbook.functions.exact import exact_sum, rounded_quotient
from deedbook.functions.rounding import percent_change, round_half_even
from deedbook.functions.sales import (
    year_month_from_index,
    month_index,
    postcode_area,
    property_type_label,
)
from tests.building import make_df
from tests.comparing import collect_rows


def assert_maps(spark, column_ddl: str, expression, expected: dict):
    column_name = column_ddl.split()[0]
    input_df = make_df(spark, [{column_name: value} for value in expected], column_ddl)
    assert dict(collect_rows(input_df.select(column_name, expression))) == expected


def test_round_half_even_applies_to_scaled_double(spark):
    expected = {
        0.125: 0.12,
        0.375: 0.38,
        -0.125: -0.12,
        1.015: 1.01,
        2.675: 2.68,
        None: None,
    }
    assert_maps(spark, "x DOUBLE", round_half_even(col("x"), 2), expected)


def test_percent_change_from_zero_is_null(spark):
    assert_maps(
        spark,
        "x DOUBLE",
        percent_change(lit(3.0), col("x")),
        {0.0: None, 2.0: 50.0, None: None},
    )


def test_quotients_are_rounded_exactly_with_ties_away_from_zero(spark):
    numerators = [0, 1, -1, 5, -5, 2**63 - 1, -(2**63), 14_999_999_999]
    denominators = [0, 1, 2, -2, 3, 10**10, 2**63 - 1]
    pairs = make_df(
        spark,
        [{"a": a, "b": b} for a, b in product(numerators, denominators)],
        "a BIGINT, b BIGINT",
    )
    for a, b, rounded in pairs.selectExpr(
        "a", "b", rounded_quotient("a", "b")
    ).collect():
        if b == 0:
            assert rounded is None
        else:
            magnitude = math.floor(abs(Fraction(a, b)) + Fraction(1, 2))
            assert rounded == (magnitude if a * b >= 0 else -magnitude)


def test_sums_beyond_64_bits_are_exact(spark):
    values = [2**63 - 1, 2**63 - 2, 2**63 - 3, -12_345_678_901, 7]
    prices = make_df(spark, [{"x": value} for value in [*values, None]], "x BIGINT")
    assert prices.selectExpr(exact_sum("x")).first()[0] == sum(values)
    assert prices.selectExpr(exact_sum("x", times="1000L")).first()[0] == 1000 * sum(
        values
    )


def test_postcode_area_ends_at_any_unicode_space_and_is_never_trimmed(spark):
    expected = {
        "SW1A 1AA": "SW1A",
        "BB104DD": "BB104DD",
        " CC3 5EE": None,
        "": None,
        None: None,
        "a1 2b": "a1",
    }
    expected |= {
        f"A1{space}2B": "A1" for space in "\t\n\v\f\r\x85\xa0\u2003\u2028\u3000"
    }
    assert_maps(
        spark,
        "postcode STRING",
        postcode_area(),
        expected | {"A1\u200b2B": "A1\u200b2B"},
    )


def test_unknown_property_types_keep_their_code(spark):
    expected = {"F": "Flat/Maisonette", "O": "Other", "o": "o", "": "", None: None}
    assert_maps(spark, "property_type STRING", property_type_label(), expected)


def test_month_index_round_trip(spark):
    transfer_dates = [datetime(1999, 12, 31), datetime(2000, 1, 1)]
    indexed_df = make_df(
        spark, [{"date_of_transfer": date} for date in transfer_dates]
    ).select(month_index())
    assert collect_rows(indexed_df.select("month_index", *year_month_from_index())) == [
        (23999, 1999, 12),
        (24000, 2000, 1),
    ]
