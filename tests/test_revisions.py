"""Tests for applying change files and diffing reissued datasets."""

from datetime import datetime

import pytest

from deedbook import settings
from deedbook.functions.sales import with_year_month
from deedbook.report.analyses import price_summary
from deedbook.revisions import changes
from deedbook.revisions.reissues import diff_issues
from deedbook.revisions.summary import MonthlySummary
from deedbook.runtime.workspace import materialize
from deedbook.schema import CHANGE_SCHEMA
from deedbook.sources.keyed_table import KeyedTable
from deedbook.sources.sales_table import SalesTable
from tests import building
from tests.building import (
    reference_apply_changes,
    make_change,
    make_df,
    make_edge_case_changes,
    make_edge_case_records,
    record,
    make_sales_df,
    records_to_tuples,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    count_rows_read,
    count_rows_shuffled,
)


def test_apply_changes_handles_out_of_order_and_duplicate_changes(spark, tmp_path):
    history = make_edge_case_records(60, seed=9)
    change_records = make_edge_case_changes(60, seed=10)
    table = SalesTable(spark, str(tmp_path))
    table.create(make_sales_df(spark, history))
    for batch in (change_records[40:], change_records[:50], change_records[20:45]):
        changes.apply_changes(table, make_df(spark, batch, CHANGE_SCHEMA))
    assert_same_rows(
        table.read(),
        collect_rows(
            make_sales_df(spark, reference_apply_changes(history, change_records))
        ),
    )


def test_net_rows_by_release_match_merged_row_counts(spark, tmp_path, either_scale):
    history = make_edge_case_records(60, seed=9)
    change_records = make_edge_case_changes(60, seed=10)
    compacted = change_records[:15]
    pending = change_records[10:25]
    table = SalesTable(spark, str(tmp_path), clustered=False)
    table.create(make_sales_df(spark, history))
    changes.apply_changes(table, make_df(spark, compacted, CHANGE_SCHEMA))
    table.compact()
    changes.apply_changes(table, make_df(spark, pending, CHANGE_SCHEMA))

    unpublished = make_change(999, 1, "A", transaction_id="NEW") | {
        "published_at": None
    }
    incoming = [*change_records[5:], make_change(998, 2, "A", transaction_id="NEW")]
    net_rows_by_release = changes.count_net_rows_by_release(
        table, make_df(spark, [*incoming, unpublished], CHANGE_SCHEMA)
    )
    row_count = table.count()
    for release in sorted({row["published_at"] for row in incoming}):
        row_count += net_rows_by_release.get(str(release), 0)
        merged = [row for row in incoming if row["published_at"] <= release]
        assert row_count == len(
            reference_apply_changes(history, compacted + pending + merged)
        )
    assert (
        changes.count_net_rows_by_release(table, make_df(spark, [], CHANGE_SCHEMA))
        == {}
    )


def test_version_history_reconstructs_table_as_of_any_release(spark, tmp_path):
    history = [record(transaction_id=f"T{i}") for i in range(40)]
    change_records = make_edge_case_changes(60, seed=11)
    versions = changes.write_version_history(
        make_df(spark, history * 2),
        make_df(spark, change_records, CHANGE_SCHEMA),
        str(tmp_path),
    )
    for release in (
        datetime(2025, 1, 1),
        datetime(2026, 5, 28, 11),
        datetime(2027, 1, 1),
    ):
        published = [row for row in change_records if row["published_at"] <= release]
        assert_same_rows(
            changes.get_records_as_of(versions, str(release)),
            records_to_tuples(reference_apply_changes(history, published)),
        )


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_batches_contain_each_change_once_in_release_order(spark, batches):
    change_records = make_edge_case_changes(40, seed=12)
    batch_dfs = changes.split_by_publication_time(
        make_df(spark, change_records, CHANGE_SCHEMA), batches
    )
    releases = [
        release
        for batch_df in batch_dfs
        for release in sorted(row.published_at for row in batch_df.collect())
    ]
    assert len(batch_dfs) == batches
    assert releases == sorted(row["published_at"] for row in change_records)


@pytest.fixture
def summary(spark, tmp_path) -> MonthlySummary:
    sales = [
        ("A", "NORTH", 10),
        ("B", "NORTH", 30),
        ("C", None, 50),
        ("D", "UNTOUCHED", 70),
    ]
    summary = MonthlySummary(spark, str(tmp_path))
    summary.create(
        make_df(
            spark, [record(transaction_id=i, district=d, price=p) for i, d, p in sales]
        )
    )
    return summary


MOVE_AND_DELETE = [
    make_change(1, 1, "C", transaction_id="B", district="SOUTH", price=35),
    make_change(2, 1, "D", transaction_id="C"),
]
EXPECTED_AFTER_MOVE_AND_DELETE = [
    ("NORTH", 2024, 1, 1, 10, 10),
    ("SOUTH", 2024, 1, 1, 35, 35),
    ("UNTOUCHED", 2024, 1, 1, 70, 70),
]


def test_batch_updates_only_affected_groups(spark, summary):
    for _ in range(2):
        updated_df = summary.apply(make_df(spark, MOVE_AND_DELETE, CHANGE_SCHEMA))
        assert dict(collect_rows(updated_df.select("district", "count"))) == {
            "NORTH": 1,
            "SOUTH": 1,
            None: None,
        }
        assert (
            collect_rows(summary.read().orderBy("district"))
            == EXPECTED_AFTER_MOVE_AND_DELETE
        )


def test_single_change_avoids_full_table_scan(spark, tmp_path):
    summary = MonthlySummary(spark, str(tmp_path))
    date_expr = "make_timestamp_ntz(2015 + id % 11, 1 + id % 12, 1, 0, 0, 0)"
    summary.create(
        building.generate_records(
            spark, 100_000, district="concat('D', id % 7)", date_of_transfer=date_expr
        )
    )
    batch_df = make_df(
        spark,
        [make_change(1, 1, "C", transaction_id="T4242", district="D3")],
        CHANGE_SCHEMA,
    )
    assert count_rows_read(spark, lambda: summary.apply(batch_df)) < 5_000


def test_batch_can_be_retried_after_failure_between_writes(spark, summary, monkeypatch):
    original_merge = KeyedTable.merge

    def fail_on_summary_merge(table, *args, **kwargs):
        if table.path.endswith("/summary"):
            raise InterruptedError
        return original_merge(table, *args, **kwargs)

    batch_df = make_df(spark, MOVE_AND_DELETE, CHANGE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_on_summary_merge)
        summary.apply(batch_df)
    summary.apply(batch_df)
    assert (
        collect_rows(summary.read().orderBy("district"))
        == EXPECTED_AFTER_MOVE_AND_DELETE
    )


def test_diff_lists_changed_fields_and_ignores_duplicates_and_other_years(spark):
    def make_issue_df(*entries):
        return make_df(
            spark,
            [
                record(transaction_id=txn_id, price=5) | overrides
                for txn_id, overrides in entries
            ],
        )

    earlier_year = {"date_of_transfer": datetime(2019, 1, 1)}
    old_df = make_issue_df(
        ("same", {}),
        ("same", {}),
        ("gone", {}),
        ("edited", {}),
        ("split", {}),
        ("older", earlier_year),
    )
    edits = {"price": 6, "saon": None}
    new_df = make_issue_df(
        ("same", {}),
        ("edited", edits),
        ("split", {}),
        ("split", {"price": 7}),
        ("new", {}),
    )
    assert collect_rows(diff_issues(old_df, new_df).orderBy("transaction_id")) == [
        ("edited", "changed", "price,saon", 5, 6),
        ("gone", "removed", None, 5, None),
        ("new", "added", None, None, 5),
        ("split", "changed", None, 5, 7),
    ]


def test_batch_above_broadcast_threshold_does_not_shuffle_stored_sales(
    spark, tmp_path, configure
):
    configure(settings.BROADCAST_BYTES.key, 1000)
    summary = MonthlySummary(spark, str(tmp_path))
    summary.create(building.generate_records(spark, 50_000))
    moved_df = building.generate_records(spark, 500, district="'SOUTH'")
    batch_df = moved_df.selectExpr(
        "*", "1L AS change_id", "date_of_transfer AS published_at"
    )
    assert count_rows_shuffled(spark, lambda: summary.apply(batch_df)) < 25_000
    assert dict(collect_rows(summary.read().select("district", "count"))) == {
        "NORTH": 49_500,
        "SOUTH": 500,
    }


def test_summary_avoids_extra_scans_for_row_counts_and_skew_detection(
    spark, tmp_path, configure
):
    configure(settings.BROADCAST_BYTES.key, 1000)
    summary = MonthlySummary(spark, str(tmp_path))
    history_df = materialize(building.generate_records(spark, 50_000), "history")
    assert count_rows_read(spark, lambda: summary.create(history_df)) // 50_000 <= 5
    assert count_rows_read(spark, lambda: summary.create(history_df)) == 0
    moved_df = building.generate_records(spark, 500, district="'SOUTH'")
    batch_df = moved_df.selectExpr(
        "*", "1L AS change_id", "date_of_transfer AS published_at"
    )
    assert count_rows_read(spark, lambda: summary.apply(batch_df)) // 50_000 <= 3


@pytest.mark.parametrize(
    "history", [make_edge_case_records(120, seed=9), []], ids=["odd", "empty"]
)
def test_large_batch_handles_nulls_duplicates_and_key_skew(
    spark, tmp_path, as_if_huge, history
):
    change_records = make_edge_case_changes(60, seed=10)
    summary = MonthlySummary(spark, str(tmp_path))
    summary.create(make_df(spark, history))
    summary.apply(make_df(spark, change_records, CHANGE_SCHEMA))
    expected_sales_df = with_year_month(
        make_df(spark, reference_apply_changes(history, change_records))
    )
    assert_same_rows(
        summary.read(),
        collect_rows(price_summary(expected_sales_df, "district", "year", "month")),
    )
