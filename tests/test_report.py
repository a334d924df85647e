"""Tests for the report and dashboard, using a small synthetic dataset with hand-calculated results."""

from datetime import datetime

import numpy as np
import pytest
from deedbook.report import analyses
from deedbook.report.analyses import COUNTY_RANKING
from tests.building import record, make_sales_df
from tests.comparing import collect_rows

FIELDS = (
    "price",
    "date_of_transfer",
    "property_type",
    "new_build",
    "duration",
    "district",
    "county",
)
TWELVE_SALES = [
    (100_000, datetime(2026, 1, 5), "T", "N", "F", "NORTH", "UPSHIRE"),
    (200_000, datetime(2026, 1, 20), "T", "N", "F", "NORTH", "UPSHIRE"),
    (300_000, datetime(2026, 2, 3), "T", "Y", "F", "NORTH", "UPSHIRE"),
    (900_000, datetime(2026, 2, 17), "T", "N", "L", "NORTH", "UPSHIRE"),
    (1_000, datetime(2026, 1, 9), "F", "N", "L", "MID", "UPSHIRE"),
    (1_001, datetime(2026, 2, 10), "F", "N", "L", "MID", "UPSHIRE"),
    (240_000, datetime(2026, 4, 1), "F", "Y", "L", "MID", "UPSHIRE"),
    (1_200_000, datetime(2026, 4, 15), "D", "N", "F", "SOUTH", "DOWNSHIRE"),
    (1_200_001, datetime(2025, 1, 31), "D", "N", "F", "SOUTH", "DOWNSHIRE"),
    (5_000_000, datetime(2026, 4, 30), "O", "N", "U", "SOUTH", "DOWNSHIRE"),
    (19_999, datetime(2026, 2, 28), "S", "Y", "F", "SOUTH", "DOWNSHIRE"),
    (20_000, datetime(2026, 4, 2), "X", "N", "F", "SOUTH", "DOWNSHIRE"),
]


@pytest.fixture(scope="module")
def sales(spark):
    return make_sales_df(
        spark, [record(**dict(zip(FIELDS, sale))) for sale in TWELVE_SALES]
    )


def make_sales_with_prices(spark, *prices):
    return make_sales_df(spark, [record(price=price) for price in prices])


def test_core_stats(sales):
    date_range = (datetime(2025, 1, 31), datetime(2026, 4, 30))
    assert collect_rows(analyses.core_stats(sales)) == [
        (12, *date_range, 1000, 5_000_000, 765_166.75, 220_000, 1_409_791.81)
    ]


def test_stddev_is_null_for_single_price(spark):
    stats = analyses.core_stats(make_sales_with_prices(spark, 5, None)).first()
    assert (stats.total_transactions, stats.price_median, stats.price_std) == (
        2,
        5,
        None,
    )


def test_property_types_are_sorted_by_count_descending(sales):
    assert collect_rows(analyses.by_property_type(sales)) == [
        ("T", "Terraced", 4, 375_000, 250_000),
        ("F", "Flat/Maisonette", 3, 80_667, 1_001),
        ("D", "Detached", 2, 1_200_000.5, 1_200_000.5),
        ("O", "Other", 1, 5_000_000, 5_000_000),
        ("S", "Semi-detached", 1, 19_999, 19_999),
        ("X", "X", 1, 20_000, 20_000),
    ]


def test_monthly_trend_aggregates_across_years_without_filling_gaps(sales):
    assert collect_rows(analyses.monthly_trend(sales)) == [
        (1, 4, 375_250.25, 150_000, None, None),
        (2, 4, 305_250, 159_999.5, -18.65, 6.67),
        (4, 4, 1_615_000, 720_000, 429.07, 350),
    ]
    by_year_df = analyses.monthly_trend(sales, by_year=True).select(
        "year", "month", "count"
    )
    assert collect_rows(by_year_df) == [
        (2025, 1, 1),
        (2026, 1, 3),
        (2026, 2, 4),
        (2026, 4, 4),
    ]


def test_ranking_excludes_places_below_min_sales(sales):
    assert analyses.rank_places(sales, COUNTY_RANKING, dearest=True).isEmpty()
    ranked_df = analyses.rank_places(
        sales, COUNTY_RANKING._replace(min_sales=5), dearest=True
    )
    assert collect_rows(ranked_df) == [
        (1, "DOWNSHIRE", 5, 1_488_000),
        (2, "UPSHIRE", 7, 248_857.29),
    ]


def test_price_at_upper_bound_is_not_an_outlier(spark):
    assert collect_rows(
        analyses.outlier_rates(make_sales_with_prices(spark, 10, 20, 30, 45))
    ) == [("Terraced", 4, 0, 0)]
    flagged_df = analyses.flag_outliers(
        make_sales_with_prices(spark, 10, 20, 30, 46, None)
    ).orderBy("price")
    assert collect_rows(flagged_df.select("upper", "is_outlier")) == [
        (45, None),
        *[(45, False)] * 3,
        (45, True),
    ]


def test_most_expensive_sorts_nulls_first_and_cheapest_excludes_nominal_prices(spark):
    sales_df = make_sales_with_prices(spark, 1000, None, 1001, 5000)
    assert [
        row.price for row in analyses.most_expensive_sales(sales_df, 2).collect()
    ] == [None, 5000]
    assert [row.price for row in analyses.cheapest_sales(sales_df).collect()] == [
        1001,
        5000,
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    sales_df = make_sales_df(
        spark,
        [record(transaction_id=f"T{i:02}", town=f"TOWN {99 - i}") for i in range(25)],
    )
    for num_partitions in (1, 7):
        towns = [
            row.town
            for row in analyses.most_expensive_sales(
                sales_df.repartition(num_partitions)
            ).collect()
        ]
        assert towns == [f"TOWN {99 - i}" for i in range(20)]
