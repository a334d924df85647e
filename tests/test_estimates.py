"""Tests that approximate results stay within their documented error bounds."""

import math
from itertools import groupby

import pytest

from deedbook.market import estimates, queries
from tests.building import record, make_sales_df
from tests.comparing import query_duckdb


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    sql = "SELECT year(date_of_transfer), property_type, list(price) FROM transfers WHERE price NOT NULL GROUP BY ALL"
    prices_by_group = {
        (year, property_type): sorted(prices)
        for year, property_type, prices in query_duckdb(sql, data_dir)
    }
    rows = (
        queries.approx_price_quantiles(spark, data_dir)
        .orderBy("year", "property_type", "percentile")
        .collect()
    )

    assert len(rows) == 4 * len(prices_by_group)
    for group, group_rows in groupby(
        rows, key=lambda row: (row.year, row.property_type)
    ):
        prices, previous_price = prices_by_group[group], -math.inf
        for row in group_rows:
            last_index = len(prices) - 1
            min_rank = max(0, math.floor((row.percentile - 1) / 100 * last_index) - 1)
            max_rank = min(
                last_index, math.ceil((row.percentile + 1) / 100 * last_index) + 1
            )
            assert row.priced_count == len(prices)
            assert (
                row.approx_price in prices[min_rank : max_rank + 1]
                and row.approx_price >= previous_price
            )
            previous_price = row.approx_price


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    sales = spark.range(500_000, numPartitions=8).selectExpr(
        f"id + {2**60} AS price",
        "'T' AS property_type",
        "TIMESTAMP_NTZ '2024-01-01' AS date_of_transfer",
    )
    for row in estimates.estimate_quantiles(sales).collect():
        assert row.approx_price - 2**60 == pytest.approx(
            5000 * row.percentile, abs=5000
        )


def test_address_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT county, year(date_of_transfer) AS year, count(*),
            count(DISTINCT (postcode, paon, coalesce(saon, ''), coalesce(street, '')))
        FROM transfers
        WHERE date_of_transfer IS NOT NULL AND postcode <> '' AND paon <> ''
        GROUP BY GROUPING SETS ((county, year), (county))"""
    exact_counts = {
        (county, year): counts for county, year, *counts in query_duckdb(sql, data_dir)
    }
    rows = queries.approx_distinct_properties(spark, data_dir).collect()

    assert len(rows) == len(exact_counts)
    for county, year, sale_count, estimate in rows:
        expected_sales, expected_addresses = exact_counts[county, year]
        assert sale_count == expected_sales and abs(
            estimate - expected_addresses
        ) <= max(3, 0.05 * expected_addresses)


def test_addresses_are_deduplicated_across_years_when_cardinality_exceeds_sketch_size(
    spark,
):
    sales = spark.range(600_000, numPartitions=8).selectExpr(
        *(f"'X' AS {name}" for name in ("county", "postcode", "saon", "street")),
        "string(id DIV 2) AS paon",
        "make_timestamp_ntz(2020 + (id & 1), 1, 1, 0, 0, 0) AS date_of_transfer",
    )
    approx_counts = [
        row.approx_addresses
        for row in estimates.estimate_distinct_addresses(sales).collect()
    ]
    assert approx_counts == pytest.approx([300_000] * 3, rel=0.05)


def test_rollup_medians_are_within_half_a_percent_at_every_level(spark, data_dir):
    sql = """
        SELECT ['county_year', 'county', 'year', 'all'][grouping(county, year) + 1], county, year, list(price)
        FROM (SELECT *, year(date_of_transfer) AS year FROM transfers WHERE price NOT NULL AND year NOT NULL)
        GROUP BY CUBE (county, year)
        HAVING count(*) > 0"""
    prices_by_group = {
        tuple(group): sorted(prices) for *group, prices in query_duckdb(sql, data_dir)
    }
    rows = queries.approx_median_rollup(spark, data_dir).collect()

    assert len(rows) == len(prices_by_group)
    for *group, priced_count, estimate in rows:
        prices = prices_by_group[tuple(group)]
        assert priced_count == len(prices)
        assert estimate == pytest.approx(prices[(len(prices) - 1) // 2], rel=0.005)


def test_price_summaries_cover_full_bigint_range(spark, tmp_path):
    prices = [-(2**63), -1, 0, 1, 2, 2**63 - 1]
    sales = make_sales_df(
        spark, [record(price=price, county=str(price)) for price in prices]
    )
    estimates.write_price_summaries(sales, str(tmp_path))
    medians = estimates.medians_from_summaries(
        estimates.read_price_summaries(spark, str(tmp_path))
    )
    county_medians = sorted(
        row.approx_median for row in medians.where("level = 'county'").collect()
    )
    assert county_medians == pytest.approx(prices, rel=0.005)
