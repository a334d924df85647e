"""Tests for SalesTable writes, file layout and lookups."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deedbook import settings
from deedbook.functions.sales import records_to_sales
from deedbook.revisions.changes import apply_changes
from deedbook.schema import CHANGE_SCHEMA, RECORD_COLUMNS, SALES_SCHEMA
from deedbook.sources.datasets import read_sales
from deedbook.sources.sales_table import SalesTable
from tests.building import (
    reference_apply_changes,
    make_df,
    generate_records,
    make_edge_case_changes,
    make_edge_case_records,
    record,
    make_sales_df,
    records_to_tuples,
)
from tests.comparing import (
    assert_same_rows,
    get_current_plan,
    get_final_plan,
    count_rows_read,
    count_rows_scanned,
    count_rows_shuffled,
    collect_task_metrics,
)


@pytest.fixture
def table(spark, tmp_path) -> SalesTable:
    return SalesTable(spark, str(tmp_path / "transactions"))


def make_record_in_year(year: int | None, price: int) -> dict:
    return record(
        date_of_transfer=None if year is None else datetime(year, 6, 1), price=price
    )


def prices(table: SalesTable) -> list[int]:
    return sorted(row.price for row in table.read().collect())


def test_create_preserves_existing_table(spark, table):
    assert not table.exists()
    table.create()
    assert spark.sql(table.select_sql()).schema == table.read().schema == SALES_SCHEMA
    table.append(make_sales_df(spark, [record(price=1)]))
    table.create()
    assert prices(table) == [1]


@pytest.mark.parametrize("clustered", [True, False])
def test_edge_case_records_round_trip(spark, tmp_path, clustered):
    records = make_edge_case_records(150, seed=7)
    table = SalesTable(spark, str(tmp_path), clustered)
    table.replace(make_sales_df(spark, records))
    assert_same_rows(table.read().select(*RECORD_COLUMNS), records_to_tuples(records))


def test_replace_overwrites_all_partitions_even_in_dynamic_mode(
    spark, table, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(make_sales_df(spark, [make_record_in_year(2020, 1)]))
    table.append(make_sales_df(spark, [make_record_in_year(2021, 2)]))
    table.replace(make_sales_df(spark, [make_record_in_year(2022, 3)]))
    assert prices(table) == [3]
    table.replace(make_sales_df(spark, []))
    assert spark.sql(table.select_sql()).count() == 0


def test_append_is_idempotent_only_with_load_name(spark, table):
    for _ in range(2):
        table.append(make_sales_df(spark, [record(price=1)]), load_name="a/b.csv")
        table.append(make_sales_df(spark, [record(price=2)]))
    assert prices(table) == [1, 2, 2]


def test_replace_years_does_not_rewrite_other_partitions(spark, table):
    def get_2020_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(table.path).rglob("sale_year=2020/*.parquet")
        }

    table.replace(
        make_sales_df(
            spark,
            [
                make_record_in_year(2020, 1),
                make_record_in_year(2021, 2),
                make_record_in_year(None, 3),
            ],
        )
    )
    mtimes_before = get_2020_file_mtimes()
    for _ in range(2):
        table.replace_years(
            make_sales_df(
                spark,
                [
                    make_record_in_year(2021, 4),
                    make_record_in_year(2022, 5),
                    make_record_in_year(None, 6),
                ],
            )
        )
    assert prices(table) == [1, 4, 5, 6]
    assert mtimes_before and get_2020_file_mtimes() == mtimes_before


def test_replace_years_overwrites_appended_rows_in_same_year(spark, table):
    table.append(make_sales_df(spark, [make_record_in_year(2021, 1)]))
    table.replace_years(make_sales_df(spark, [make_record_in_year(2020, 2)]))
    assert prices(table) == [1, 2]
    table.replace_years(make_sales_df(spark, [make_record_in_year(2021, 3)]))
    assert prices(table) == [2, 3]


def test_replace_preserves_existing_rows_on_failure_or_row_count_mismatch(
    spark, tmp_path
):
    table = SalesTable(spark, str(tmp_path), clustered=False)
    table.replace(make_sales_df(spark, [record(price=1)]))
    query = table.select_sql()
    with pytest.raises(Exception, match="half way"):
        table.replace(
            records_to_sales(
                generate_records(
                    spark, 9, price="if(id < 5, 2, raise_error('half way'))"
                )
            )
        )
    with pytest.raises(RuntimeError, match="would hold 1"):
        table.replace(make_sales_df(spark, [record(price=3)]), expected_rows=2)
    assert prices(table) == [sale.price for sale in spark.sql(query).collect()] == [1]


def test_select_sql_scans_only_current_version_once(spark, tmp_path):
    table = SalesTable(spark, str(tmp_path), clustered=False)
    for num_rows in (5000, 1000):
        table.replace(records_to_sales(generate_records(spark, num_rows)))
    assert count_rows_read(spark, spark.sql(table.select_sql()).collect) in range(
        1000, 1100
    )


def test_reused_query_and_lookups_reflect_loads_merges_and_compactions(spark, table):
    history = make_edge_case_records(40, seed=20)
    change_records = make_edge_case_changes(40, seed=21)
    table.replace(make_sales_df(spark, history))
    query = table.select_sql()
    for num_changes, should_compact in (
        (25, False),
        (25, True),
        (len(change_records), False),
    ):
        apply_changes(
            table, make_df(spark, change_records[:num_changes], CHANGE_SCHEMA)
        )
        if should_compact:
            table.compact()
        expected_df = make_sales_df(
            spark, reference_apply_changes(history, change_records[:num_changes])
        )
        assert_same_rows(spark.sql(query), expected_df.collect())
        expected_lookup_df = expected_df.where(
            "property_type = 'T' AND year(date_of_transfer) >= 2024"
        )
        assert_same_rows(
            table.lookup(date(2024, 1, 1), property_type="T"),
            expected_lookup_df.collect(),
        )


def test_replace_and_create_reject_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        SalesTable(spark, str(tmp_path)).replace(make_sales_df(spark, [record()]))
    with pytest.raises(FileExistsError, match="notes.txt"):
        SalesTable(spark, str(tmp_path)).create()
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_self_overwrite_preserves_rows(spark, tmp_path):
    table, sibling_table = (
        SalesTable(spark, str(tmp_path / name), clustered=False)
        for name in ("my sales 2", "my sales")
    )
    table.replace(make_sales_df(spark, [record(price=1)]))
    table.replace(table.read())
    sibling_table.replace(table.read())
    assert prices(table) == prices(sibling_table) == [1]


def test_replace_rejects_records_missing_derived_columns(spark, table):
    with pytest.raises(ValueError, match="postcode_area"):
        table.replace(make_df(spark, [record()]))


def test_clustered_files_are_sorted_by_lookup_columns(spark, table, small_sample_data):
    table.replace(read_sales(spark, small_sample_data))
    files = list(Path(table.path).rglob("*.parquet"))
    assert len(files) > 5
    for path in files:
        rows = (
            pq.ParquetFile(path)
            .read(["property_type", "county", "district", "postcode_area"])
            .to_pylist()
        )
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_data_skipping_applies_to_every_lookup_column(spark, table):
    column_exprs = {
        "county": "concat('COUNTY ', id % 40)",
        "district": "concat('DISTRICT ', id % 200)",
        "postcode": "concat('A', id % 1000, ' 1AA')",
        "property_type": "substring('DDDDDSSSSSTTTTTFFFFO', id DIV 1000 % 20 + 1, 1)",
        "date_of_transfer": "make_timestamp_ntz(2020 + id DIV 30000, 6, 1, 0, 0, 0)",
    }
    table.replace(records_to_sales(generate_records(spark, 120_000, **column_exprs)))

    lookups = [
        ({"county": "COUNTY 17"}, 3000),
        ({"district": "DISTRICT 117"}, 600),
        ({"postcode_area": "A517"}, 120),
        ({"property_type": "O"}, 6000),
        ({"property_type": "F"}, 24_000),
        ({"date_from": date(2023, 1, 1)}, 30_000),
    ]
    for filters, expected_count in lookups:
        result_df = table.lookup(**filters).select("price")
        assert len(result_df.collect()) == expected_count
        assert count_rows_scanned(result_df) <= 30_000, filters


def test_lookup_includes_end_date_and_pushes_down_filters(spark, table):
    timestamps = [
        datetime(2020, 12, 31, 23, 59),
        datetime(2021, 1, 1),
        datetime(2021, 3, 1, 23, 59),
        datetime(2021, 3, 2),
    ]
    records = [
        record(date_of_transfer=ts, district=district)
        for ts in timestamps
        for district in ("NORTH", "north")
    ]
    table.replace(make_sales_df(spark, records))

    result_df = table.lookup(date(2021, 1, 1), date(2021, 3, 1), district="NORTH")
    assert (
        sorted(row.date_of_transfer for row in result_df.collect()) == timestamps[1:3]
    )
    scan = get_final_plan(result_df).partition("FileScan")[2]
    assert "PartitionFilters: [isnotnull(sale_year" in scan
    assert "EqualTo(district,NORTH)" in scan


def test_read_with_large_change_set_avoids_broadcast_and_full_shuffle(
    spark, tmp_path, configure
):
    configure(settings.BROADCAST_BYTES.key, 40_000)
    table = SalesTable(spark, str(tmp_path), clustered=False)
    table.replace(records_to_sales(generate_records(spark, 20_000)))
    changes_df = generate_records(spark, 500, record_status="if(id < 100, 'D', 'C')")
    apply_changes(
        table,
        changes_df.selectExpr(
            "*", "1L AS change_id", "date_of_transfer AS published_at"
        ),
    )
    for result_df in (table.read(), spark.sql(table.select_sql())):
        assert count_rows_shuffled(spark, result_df.collect) < 3000
        assert not re.search(
            r"BroadcastHashJoin \[(coalesce\()?transaction_id",
            get_current_plan(result_df),
        )
        assert result_df.count() == table.count() == 19_900
    table.compact_for_reading()
    assert "Join" not in get_final_plan(table.read())


def test_select_sql_resolves_version_once_and_reads_only_its_rows(spark, table):
    records = [record(), record(), dict.fromkeys(RECORD_COLUMNS)]
    for _ in range(2):
        table.replace(make_sales_df(spark, records))
    result_df = spark.sql(table.select_sql()).select(*RECORD_COLUMNS)
    task_metrics = collect_task_metrics(spark, result_df.collect)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        == len(records) + table.log.current().number
    )
    assert (
        sum(
            task["Shuffle Read Metrics"]["Total Records Read"] > 0
            for task in task_metrics
        )
        == 1
    )
    assert_same_rows(result_df, records_to_tuples(records))
