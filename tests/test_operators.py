"""Tests comparing the operators with brute-force results, including hot and null keys."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from deedbook import settings
from deedbook.operators.joins import (
    can_broadcast,
    build_hot_key_predicate,
    null_safe_join,
    lookup_join,
    bloom_filter_join,
)
from deedbook.operators.quantiles import (
    compute_medians,
    nearest_rank_sql,
    compute_order_statistics,
    compute_rolling_medians,
)
from deedbook.operators.ranking import get_latest_per_key, with_position, top_k
from deedbook.operators.reshape import unpivot_tables, outer_join_all
from deedbook.operators.sequences import with_previous_row
from deedbook.operators.shrinkage import with_shrunken_mean
from deedbook.operators.tallies import price_counts, totals
from tests.building import make_df, make_edge_case_records, make_sales_df
from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    count_rows_shuffled,
)

KEY_PRICE_SCHEMA = "key STRING, price BIGINT"
PRICES = (
    st.none()
    | st.integers(-3, 3)
    | st.integers(16_380, 16_390)
    | st.integers(-(2**63), 2**63 - 1)
)


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@given(st.lists(st.tuples(st.sampled_from([None, "", "a"]), PRICES), max_size=40))
@example([("a", 10), ("a", 20), ("a", 30), ("a", 40), (None, None)])
@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
def test_order_statistics_match_sorted_list_indexing(spark, pairs):
    quantiles = {"lowest": 0.0, "q1": 0.25, "q3": 0.75, "cap": 0.99}
    expected = []
    for key in {key for key, _ in pairs}:
        group = [price for row_key, price in pairs if row_key == key]
        prices = sorted(price for price in group if price is not None)
        quantile_prices = [
            prices[math.floor((len(prices) - 1) * q + 0.5)] if prices else None
            for q in quantiles.values()
        ]
        expected.append(
            (
                key,
                len(group),
                len(prices),
                sum(prices) if prices else None,
                *quantile_prices,
            )
        )

    df = make_df(
        spark, [{"key": key, "price": price} for key, price in pairs], KEY_PRICE_SCHEMA
    )
    rank_exprs = {
        name: nearest_rank_sql(quantile) for name, quantile in quantiles.items()
    }
    assert_same_rows(
        compute_order_statistics(price_counts(df, "key"), ["key"], rank_exprs), expected
    )


def test_median_averages_middle_prices_across_buckets(spark):
    df = make_df(
        spark,
        [{"price": price} for price in (1, 2, 900_001, 900_002, None)],
        KEY_PRICE_SCHEMA,
    )
    assert collect_rows(
        compute_medians(price_counts(df), []).select("count", "median_price")
    ) == [(5, 450_001.5)]


def test_rolling_medians_match_brute_force_window_medians(spark):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice([None, "a"]),
            "step": rng.choice([1, 2, 3, 5, 9]),
            "price": rng.randrange(9) * 9000,
        }
        for _ in range(120)
    ] + [{"key": "a", "step": 20, "price": None}]
    prices_by_window = defaultdict(list)
    for row in rows:
        for window_end in range(row["step"], row["step"] + 3):
            prices_by_window[row["key"], window_end].append(row["price"])
    expected = [
        (*window, len(prices), None if None in prices else statistics.median(prices))
        for window, prices in prices_by_window.items()
    ]

    counts_df = price_counts(
        make_df(spark, rows, f"step INT, {KEY_PRICE_SCHEMA}"), "key", "step"
    )
    rolling_df = compute_rolling_medians(counts_df, ["key"], "step", 3)
    assert_same_rows(
        rolling_df.select("key", "step", "count", "median_price"), expected
    )


@pytest.mark.parametrize("tally", [totals, price_counts])
def test_rollup_of_finer_aggregate_matches_direct_aggregation(spark, tally):
    sales_df = make_sales_df(spark, make_edge_case_records(200, seed=5))
    assert_same_rows(
        tally(tally(sales_df, "county", "district"), "county"),
        collect_rows(tally(sales_df, "county")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_and_hot_keys(spark, either_scale, how):
    keys = (
        ["hot"] * 60 + [None] * 40 + ["hot but missing"] * 30 + ["", "rare", "missing"]
    )
    lookup = {"hot": 1, None: 2, "": 3, "rare": 4, "unused": 5}
    expected = {
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "left": [(key, lookup.get(key)) for key in keys],
        "semi": [(key,) for key in keys if key in lookup],
        "anti": [(key,) for key in keys if key not in lookup],
    }
    df = make_df(spark, [{"key": key} for key in keys], "key STRING").repartition(5)
    lookup_df = make_df(
        spark,
        [{"key": key, "price": value} for key, value in lookup.items()],
        KEY_PRICE_SCHEMA,
    )
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected[how])


def test_large_lookup_join_skips_broadcast_and_spreads_duplicates_across_partitions(
    spark, as_if_huge, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "string(id DIV 8000) AS key"
    )
    joined_df = lookup_join(
        duplicates_df,
        spark.range(3).selectExpr("string(id) AS key", "id AS price"),
        ["key"],
    )
    assert "Broadcast" not in get_final_plan(joined_df)
    assert largest_partition_fraction(joined_df) <= 0.5


def test_broadcast_threshold_accounts_for_string_length(spark, configure):
    configure(settings.BROADCAST_BYTES.key, 1000)
    assert can_broadcast(make_df(spark, [{"key": "x" * 100}], KEY_PRICE_SCHEMA))
    assert not can_broadcast(make_df(spark, [{"key": "x" * 1000}], KEY_PRICE_SCHEMA))


def test_uniform_distribution_has_no_hot_keys(spark, as_if_huge):
    assert (
        build_hot_key_predicate(
            spark.range(1000).selectExpr("id DIV 20 AS key"), ["key"]
        )
        is None
    )


def test_sampling_flags_only_keys_above_hot_key_threshold(spark, configure):
    configure(settings.HOT_KEY_ROWS.key, 10_000)
    keys_df = spark.range(220_000).selectExpr(
        "if(id < 20000, NULL, id DIV 5000) AS key"
    )
    assert collect_rows(
        keys_df.where(build_hot_key_predicate(keys_df, ["key"])).distinct()
    ) == [(None,)]


@pytest.mark.parametrize("descending", [False, True])
def test_with_previous_row_matches_brute_force_lag(spark, either_scale, descending):
    groups = {"hot": range(150), None: range(0, 90, 2), "pair": [3, 9], "single": [5]}
    expected = []
    for key, prices in groups.items():
        sorted_prices = sorted(prices, reverse=descending)
        expected += [
            (key, price, i + 1, sorted_prices[i - 1] if i else None)
            for i, price in enumerate(sorted_prices)
        ]

    input_df = make_df(
        spark,
        [{"key": key, "price": price} for key in groups for price in groups[key]] * 2,
        KEY_PRICE_SCHEMA,
    )
    order_by = [desc("price") if descending else asc("price")]
    lagged_df = with_previous_row(
        input_df, ["key"], order_by, ["price"], condense=lambda df: df.distinct()
    )
    assert_same_rows(
        lagged_df.select("key", "price", "sequence_number", "previous.price"), expected
    )


def test_top_k_and_latest_per_key(spark):
    df = make_df(
        spark,
        [
            {"key": key, "price": price}
            for key, price in [("a", 1), ("a", 3), (None, 2)]
        ],
        KEY_PRICE_SCHEMA,
    )
    assert collect_rows(top_k(df, [desc("price")], 2)) == [(1, "a", 3), (2, None, 2)]
    assert_same_rows(
        get_latest_per_key(df, ["key"], col("price")), [("a", 3), (None, 2)]
    )


def test_with_position_preserves_order_across_partitions_after_sort_key_is_dropped(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sorted_df = spark.range(500).orderBy(desc("id")).selectExpr("string(id) AS text")
    assert collect_rows(with_position(sorted_df)) == [
        (position, str(500 - position)) for position in range(1, 501)
    ]


def test_outer_join_all_handles_null_and_unmatched_keys(spark):
    left_df = make_df(
        spark, [{"key": None, "a": 1}, {"key": "x", "a": 2}], "key STRING, a INT"
    )
    right_df = make_df(
        spark, [{"key": None, "b": 3}, {"key": "y", "b": 4}], "key STRING, b INT"
    )
    assert_same_rows(
        outer_join_all([left_df, right_df], "key"),
        [(None, 1, 3), ("x", 2, None), ("y", None, 4)],
    )


def test_unpivot_preserves_nulls_and_separates_numeric_and_text_values(spark):
    df = make_df(
        spark,
        [{"key": None, "price": 7, "flag": True}],
        f"{KEY_PRICE_SCHEMA}, flag BOOLEAN",
    )
    expected = [
        ("t", 1, "key", None, None),
        ("t", 1, "price", None, 7.0),
        ("t", 1, "flag", "true", None),
    ]
    assert_same_rows(unpivot_tables({"t": df}, "table"), expected)


def test_sparse_and_unseen_groups_shrink_towards_parent_mean(spark):
    group_stats = [
        {"a": "x", "b": "p", "weight": 1.0, "total": 10.0},
        {"a": None, "b": "p", "weight": 3.0, "total": 6.0},
    ]
    df = make_df(
        spark,
        [{"a": "x", "b": "p"}, {"a": "x", "b": "new"}, {"a": "new"}, {}],
        "a STRING, b STRING",
    )
    stats_df = make_df(
        spark, group_stats, "a STRING, b STRING, weight DOUBLE, total DOUBLE"
    )
    expected = [
        ("x", "p", 8.5),
        ("x", "new", 7.0),
        ("new", None, 4.0),
        (None, None, 2.5),
    ]
    assert_same_rows(
        with_shrunken_mean(df, stats_df, ["a", "b"], prior_weight=1.0), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_filter_join_is_exact_and_shuffles_few_unmatched_rows(
    spark, configure, how
):
    configure(settings.BROADCAST_BYTES.key, 0)
    df = spark.range(20_000).selectExpr(
        "nullif(string(id % 10000), '0') AS word", "id AS bits"
    )
    lookup_df = spark.range(0, 12_000, 40).selectExpr(
        "nullif(string(id), '0') AS word", "id AS key_hash"
    )
    joined_df = bloom_filter_join(df, lookup_df, ["word"], how)
    assert count_rows_shuffled(spark, joined_df.collect) < 2000
    assert_same_rows(
        joined_df, collect_rows(null_safe_join(df, lookup_df, ["word"], how))
    )
