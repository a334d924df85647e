"""Tests that each model beats its baseline on holdout sales, avoids data leakage and handles edge cases."""

import math
import statistics
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from deedbook.definitions import load_sql_definition
from deedbook.models import queries
from deedbook.models.forecast import forecast_volumes
from deedbook.models.segments import segment_areas
from deedbook.models.tenure import estimate_tenure
from deedbook.models.valuation import value_sales
from deedbook.sources.datasets import read_sales
from tests.building import make_df, record, make_sales_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    collect_rows,
)

HOLDOUT_CONDITION = "year(date_of_transfer) >= 2025"


def test_valuation_beats_property_type_median_baseline(spark, sample_data):
    training_sql = f"FROM transfers WHERE price > 1000 AND NOT {HOLDOUT_CONDITION}"
    medians = dict(
        query_duckdb(
            f"SELECT property_type, median(price) {training_sql} GROUP BY ALL",
            sample_data,
        )
    )
    predictions = queries.sale_price_model(spark, sample_data).collect()
    model_error = statistics.median(
        abs(math.log(sale.predicted_price / sale.price)) for sale in predictions
    )
    baseline_error = statistics.median(
        abs(math.log(medians[sale.property_type] / sale.price)) for sale in predictions
    )
    assert model_error <= 0.5 * baseline_error


def test_valuation_handles_edge_cases_and_ignores_holdout_prices(spark, odd_data):
    sales_df = read_sales(spark, odd_data)
    predictions_df = value_sales(sales_df, 2025)
    columns = "transaction_id, date_of_transfer, property_type, county, price"
    assert_matches_sql(
        predictions_df.drop("predicted_price"),
        f"SELECT {columns} FROM transfers WHERE price > 1000 AND {HOLDOUT_CONDITION}",
        odd_data,
    )
    assert all(0 < sale.predicted_price < math.inf for sale in predictions_df.collect())

    inflated_df = sales_df.withColumn(
        "price", expr(f"if({HOLDOUT_CONDITION} AND price > 1000, 7 * price, price)")
    )
    assert_same_rows(
        value_sales(inflated_df, 2025).drop("price"),
        collect_rows(predictions_df.drop("price")),
    )


def test_valuation_recovers_area_type_and_trend_effects(spark):
    def make_sale(area, property_type, year):
        price = (
            {"A1": 100_000, "B1": 400_000}[area]
            * {"T": 1, "D": 2}[property_type]
            * 1.05 ** (year - 2020)
        )
        return record(
            postcode=area,
            property_type=property_type,
            date_of_transfer=datetime(year, 6, 1),
            price=round(price),
        )

    markets = [("A1", "T"), ("A1", "D"), ("B1", "T")]
    training_records = [
        make_sale(*market, year) for market in markets for year in range(2020, 2025)
    ] * 20
    holdout_sale = value_sales(
        make_sales_df(spark, [*training_records, make_sale("B1", "D", 2026)]), 2025
    ).first()
    assert holdout_sale.predicted_price == pytest.approx(holdout_sale.price, rel=0.01)


def test_tenure_model_beats_leasehold_share_baseline(spark, sample_data):
    sql = f"SELECT avg((duration = 'L')::INT) FROM transfers WHERE duration IN ('F', 'L') AND NOT {HOLDOUT_CONDITION}"
    [(leasehold_share,)] = query_duckdb(sql, sample_data)
    predictions = (
        queries.unknown_tenure_model(spark, sample_data)
        .where("role = 'test'")
        .collect()
    )
    model_error = sum(
        (sale.leasehold_probability - (sale.duration == "L")) ** 2
        for sale in predictions
    )
    assert model_error <= 0.4 * sum(
        (leasehold_share - (sale.duration == "L")) ** 2 for sale in predictions
    )


def test_tenure_model_handles_edge_cases_and_ignores_holdout_labels(spark, odd_data):
    sales_df = read_sales(spark, odd_data)
    scored_df = estimate_tenure(sales_df, 2025)
    sql = f"""
        SELECT transaction_id, date_of_transfer, property_type, duration,
            if(duration IN ('F', 'L'), 'test', 'unknown') AS role
        FROM transfers
        WHERE role = 'unknown' OR date_of_transfer IS NULL OR {HOLDOUT_CONDITION}"""
    assert_matches_sql(scored_df.drop("leasehold_probability"), sql, odd_data)
    assert all(0 <= sale.leasehold_probability <= 1 for sale in scored_df.collect())

    relabelled_df = sales_df.withColumn(
        "duration", expr(f"if(NOT {HOLDOUT_CONDITION}, duration, 'L')")
    )
    rescored_df = estimate_tenure(relabelled_df, 2025)
    assert_same_rows(
        rescored_df.drop("duration", "role"),
        collect_rows(scored_df.drop("duration", "role")),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_data):
    forecasts = queries.monthly_volume_forecast(spark, sample_data).collect()
    model_error = sum((row.forecast_count - row.actual_count) ** 2 for row in forecasts)
    assert model_error <= 0.7 * sum(
        (row.previous_year_count - row.actual_count) ** 2 for row in forecasts
    )


def test_forecast_handles_edge_cases_and_ignores_holdout_year(spark, odd_data):
    sales_df = read_sales(spark, odd_data)
    forecast_df = forecast_volumes(sales_df, 2025)
    sql = f"""
        SELECT county, month::INT AS month,
            count(*) FILTER (date_trunc('month', date_of_transfer) = make_date(2025, month, 1)) AS actual_count,
            count(*) FILTER (date_trunc('month', date_of_transfer) = make_date(2024, month, 1)) AS previous_year_count
        FROM (SELECT *, unnest(range(1, 13)) AS month FROM transfers)
        GROUP BY county, month
        HAVING count(*) FILTER (NOT {HOLDOUT_CONDITION}) >= 30"""
    assert_matches_sql(forecast_df.drop("forecast_count"), sql, odd_data)
    assert all(0 <= row.forecast_count < math.inf for row in forecast_df.collect())

    no_holdout_forecast_df = forecast_volumes(
        sales_df.where(f"NOT {HOLDOUT_CONDITION}"), 2025
    )
    assert_same_rows(
        no_holdout_forecast_df.drop("actual_count"),
        collect_rows(forecast_df.drop("actual_count")),
    )


def test_forecast_captures_seasonality_and_trend_but_ignores_temporary_dip(spark):
    def monthly_volume(year, month):
        base_volume = (60 if month in (6, 7, 8) else 40) * 1.1 ** (year - 2020)
        return round(
            base_volume / 3 if (year, month) in ((2024, 9), (2024, 10)) else base_volume
        )

    days = [
        datetime(year, month, 1) for year in range(2020, 2026) for month in range(1, 13)
    ]
    records = [
        record(date_of_transfer=day)
        for day in days
        for _ in range(monthly_volume(day.year, day.month))
    ]
    for row in forecast_volumes(make_sales_df(spark, records), 2025).collect():
        assert row.forecast_count == pytest.approx(row.actual_count, rel=0.03)


def test_forecast_is_robust_to_single_month_spike_of_duplicates(spark):
    days = [
        datetime(year, month, 1) for year in range(2020, 2026) for month in range(1, 13)
    ]
    steady_records = [
        record(date_of_transfer=day, county=county)
        for day in days
        for county in ("UPSHIRE", None)
    ] * 20
    duplicates = [record(date_of_transfer=datetime(2023, 5, 1))] * (
        len(steady_records) // 2
    )
    forecast_df = forecast_volumes(
        make_sales_df(spark, steady_records + duplicates), 2025
    )
    assert [row.forecast_count for row in forecast_df.collect()] == pytest.approx(
        [20] * 24, rel=0.03
    )


def forecast_yearly_sales(
    spark, monthly_counts: list[int], last_year: int = 2024
) -> float:
    """Forecast total 2025 sales from a history of monthly counts ending in December of `last_year`."""
    months = [
        divmod(last_year * 12 + 11 - offset, 12)
        for offset in reversed(range(len(monthly_counts)))
    ]
    days = [
        datetime(year, month + 1, 1)
        for (year, month), count in zip(months, monthly_counts)
        for _ in range(count)
    ]
    sales_df = make_df(spark, [{"date_of_transfer": day} for day in days])
    return sum(row.forecast_count for row in forecast_volumes(sales_df, 2025).collect())


def test_forecast_uses_full_history(spark):
    assert forecast_yearly_sales(spark, [10] * 84, last_year=2014) == pytest.approx(120)
    recent_counts = [40 + month * 7 % 11 for month in range(120)]
    assert forecast_yearly_sales(
        spark, [38] * 60 + recent_counts
    ) > 1.01 * forecast_yearly_sales(spark, [45] * 60 + recent_counts)


def test_forecast_is_stable_when_history_grows_by_one_month(spark):
    assert [
        forecast_yearly_sales(spark, [100] * months) for months in (1, 2, 3)
    ] == pytest.approx([1200] * 3)
    growing_counts = [round(30 * 1.025**month) for month in range(25)]
    from_23_months, from_24_months, from_25_months = (
        forecast_yearly_sales(spark, growing_counts[-months:])
        for months in (23, 24, 25)
    )
    assert from_23_months == pytest.approx(from_24_months, rel=0.03) == from_25_months
    assert from_24_months > 1.2 * sum(growing_counts[-12:])


@pytest.mark.parametrize("model", [value_sales, estimate_tenure, forecast_volumes])
def test_model_returns_no_predictions_without_training_data(spark, model):
    assert model(
        make_sales_df(spark, [record(date_of_transfer=datetime(2025, 1, 1))] * 40), 2025
    ).isEmpty()


def test_segmentation_converges_to_compact_clusters(spark, sample_data):
    segments_df = queries.postcode_area_segments(spark, sample_data)
    sql = f"""
        SELECT postcode_area, count(*) AS count, median(price::DOUBLE) AS median_price,
            count(*) FILTER (property_type = 'F') / count(*) AS flat_share,
            count(*) FILTER (property_type = 'D') / count(*) AS detached_share,
            count(*) FILTER (duration = 'L') / count(*) AS leasehold_share,
            count(*) FILTER (new_build = 'Y') / count(*) AS new_build_share
        FROM ({load_sql_definition("sales")})
        WHERE price > 1000 AND postcode_area IS NOT NULL
        GROUP BY postcode_area
        HAVING count(*) >= 15"""
    assert_matches_sql(segments_df.drop("segment"), sql, sample_data)

    areas = segments_df.collect()
    features = np.array([[math.log(area.median_price), *area[3:7]] for area in areas])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([area.segment for area in areas])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).all()
    assert squared_distances.min(axis=1).sum() <= 0.4 * (features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    "prices",
    [[], [5000] * 3, [5000, 9000, 9000], [5000, 5001, 5002, 5003, 6000, 10**9]],
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, prices):
    records = [
        record(postcode=f"A{i} 1AA", price=price) for i, price in enumerate(prices)
    ] * 15
    segments = [
        area.segment
        for area in segment_areas(make_sales_df(spark, records))
        .orderBy("postcode_area")
        .collect()
    ]
    assert segments == [sorted(set(prices)).index(price) for price in prices]


def test_segmentation_warns_when_max_iterations_reached(spark, monkeypatch, caplog):
    monkeypatch.setattr("deedbook.models.segments._MOST_ITERATIONS", 1)
    segment_areas(
        make_sales_df(
            spark,
            [record(postcode=f"A{i} 1AA", price=5000 + i**3) for i in range(20)] * 15,
        )
    )
    assert "may not have settled" in caplog.text
