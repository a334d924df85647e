"""End-to-end job tests on real CSV files. The malformed lines are synthetic."""

import json
import threading
from datetime import datetime, timedelta

import pytest
from deedbook.functions.sales import records_to_sales
from deedbook.plans.backlog import BacklogLoad
from deedbook.plans.curating import curate_sales
from deedbook.plans.releasing import publish_releases
from deedbook.plans.reporting import SUMMARY_FILE, publish_report, run_report
from deedbook.runtime.workspace import materialize
from deedbook.schema import CHANGE_SCHEMA
from deedbook.sources.sales_table import SalesTable
from tests.building import (
    make_change,
    make_df,
    generate_records,
    record,
    make_sales_df,
    records_to_tuples,
    write_extracts,
)
from tests.comparing import assert_same_rows, collect_rows, count_rows_read

TRUNCATED_CSV_LINE = '"T9","12'


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "transactions")


def read_stored_prices(spark, table_path: str) -> list[int]:
    return sorted(row.price for row in SalesTable(spark, table_path).read().collect())


def test_publish_releases_counts_rows_without_rescanning_table(
    spark, tmp_path, target, monkeypatch
):
    edge_cases = [record(transaction_id=None), record(transaction_id="TWICE")] * 2
    table = SalesTable(spark, target, clustered=False)
    table.replace(
        records_to_sales(
            generate_records(spark, 20_000).union(make_df(spark, edge_cases))
        )
    )
    events = [
        ("A", "NEW"),
        ("C", "TWICE"),
        ("D", None),
        ("D", "T7"),
        ("D", "UNKNOWN"),
        ("C", "T7"),
    ]
    changes = [
        make_change(month, month, status, transaction_id=sale_id)
        for month, (status, sale_id) in enumerate(events, 1)
    ]
    monkeypatch.setattr(
        "deedbook.plans.releasing.publish_report", lambda *_, **__: None
    )

    def publish():
        published = publish_releases(
            make_df(spark, changes * 2, CHANGE_SCHEMA), table, str(tmp_path / "out")
        )
        assert list(published.rows_stored.values()) == [
            20_005,
            20_004,
            20_004,
            20_003,
            20_003,
            20_004,
        ]

    assert count_rows_read(spark, publish) // 20_000 == 2
    assert table.count() == 20_004


def test_curation_assigns_first_exclusion_reason_and_rerun_overwrites_both_tables(
    spark, tmp_path, target
):
    days = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(300)]
    valid_records = [
        record(paon=f"{i + 9}", date_of_transfer=day, ppd_category="B")
        for i, day in enumerate(days)
    ]
    portfolio_lots = [
        record(paon=f"{i + 500}", price=7_000_000, ppd_category="B") for i in range(7)
    ]
    records_by_reason = {
        None: [*valid_records, record(transaction_id="A")],
        "incomplete": [record(price=None), record(price=1, date_of_transfer=None)],
        "token_price": [record(price=1000)] * 2,
        "repeat": [
            record(transaction_id="A"),
            record(transaction_id=None),
            record(street="Ash Rd"),
            portfolio_lots[0],
        ],
        "portfolio_lot": portfolio_lots,
    }
    market_table = SalesTable(spark, target, clustered=False)
    excluded_path = str(tmp_path / "excluded")
    curate_sales(
        make_df(spark, [record(price=5), record(price=5000)]),
        market_table,
        excluded_path,
    )
    excluded_df = curate_sales(
        make_df(spark, sum(records_by_reason.values(), [])), market_table, excluded_path
    )
    assert_same_rows(
        market_table.read(),
        collect_rows(make_sales_df(spark, records_by_reason.pop(None))),
    )
    assert_same_rows(
        excluded_df,
        [
            (*row, reason)
            for reason, rows in records_by_reason.items()
            for row in records_to_tuples(rows)
        ],
    )


def test_excluded_records_do_not_affect_remaining_records(
    spark, tmp_path, target, either_scale
):
    days = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(300)]
    valid_records = [
        record(paon=f"{i + 9}", date_of_transfer=day, ppd_category="B")
        for i, day in enumerate(days)
    ]
    portfolio_lots = [
        record(paon=f"{i + 500}", price=7_000_000, ppd_category="B") for i in range(7)
    ]
    null_record = dict.fromkeys(record())
    # The postcode that would link these two as duplicates comes only from a token-price sale.
    unlinked = [record(paon="2", postcode=None), record(paon="2", town=None)]
    # The only conflicting postcode for this property comes from an incomplete record.
    linked = [record(paon="3"), record(paon="3", postcode=None)]
    non_portfolio = [
        record(paon="4", price=7_000_000),
        record(paon="5", price=7_000_000, ppd_category=None),
    ]
    records_by_reason = {
        None: [
            *valid_records,
            *unlinked,
            linked[0],
            *non_portfolio,
            null_record | {"price": 5000, "date_of_transfer": days[0]},
        ],
        "incomplete": [
            null_record,
            null_record,
            record(paon="3", postcode="ZZ9 9ZZ", price=None),
        ],
        "token_price": [record(paon="2", price=1), record(price=0), record(price=-5)],
        "repeat": [linked[1], portfolio_lots[0]],
        "portfolio_lot": portfolio_lots,
    }
    market_table = SalesTable(spark, target, clustered=False)
    excluded_df = curate_sales(
        make_df(spark, sum(records_by_reason.values(), [])),
        market_table,
        str(tmp_path / "excluded"),
    )
    assert_same_rows(
        market_table.read(),
        collect_rows(make_sales_df(spark, records_by_reason.pop(None))),
    )
    assert_same_rows(
        excluded_df,
        [
            (*row, reason)
            for reason, rows in records_by_reason.items()
            for row in records_to_tuples(rows)
        ],
    )


def test_curation_does_not_rescan_per_exclusion_reason_or_missing_field(
    spark, tmp_path, target
):
    null_exprs = {
        "postcode": "if(id = 1, NULL, postcode)",
        "street": "if(id = 2, NULL, street)",
        "paon": "if(id = 3, NULL, string(id))",
    }
    sales_df = generate_records(
        spark,
        20_000,
        price="id * 100",
        ppd_category="if(id % 9 = 0, 'B', 'A')",
        **null_exprs,
    )
    records_df = materialize(
        sales_df.withColumn("price", 2_000_000 - sales_df.price), "records"
    )
    market_table = SalesTable(spark, target, clustered=False)
    assert (
        count_rows_read(
            spark,
            lambda: curate_sales(records_df, market_table, str(tmp_path / "excluded")),
        )
        // 20_000
        <= 12
    )


def test_report_scans_stored_sales_three_times(spark, tmp_path):
    sales_df = materialize(
        records_to_sales(generate_records(spark, 100_000, price="id % 50 * 1000")),
        "sales",
    )
    assert (
        count_rows_read(
            spark, lambda: publish_report(sales_df, str(tmp_path), no_charts=True)
        )
        // 100_000
        == 3
    )


def test_interrupted_backlog_load_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, target
):
    files = {
        "B.csv": [record(price=1)] * 2,
        "a 1.csv": [record(price=5)],
        "b.csv": [TRUNCATED_CSV_LINE],
        "c.csv": [],
    }
    source = write_extracts(tmp_path / "in", files)
    backlog = BacklogLoad(spark, source, target, str(tmp_path / "ledger"))

    assert backlog.run(max_files=1) == 1
    backlog.store("a 1.csv")
    assert backlog.pending() == ["a 1.csv", "b.csv", "c.csv"]
    assert (backlog.run(), backlog.run()) == (3, 0)
    write_extracts(tmp_path / "in", {"A.csv": [record(price=7)]})
    assert backlog.run() == 1

    assert read_stored_prices(spark, target) == [1, 1, 5, 7]
    assert collect_rows(backlog.account().orderBy("file_name")) == [
        ("A.csv", True, 4, 1, 7),
        ("B.csv", True, 1, 2, 2),
        ("a 1.csv", True, 2, 1, 5),
        ("b.csv", False, 2, 0, 0),
        ("c.csv", True, 2, 0, 0),
    ]


def test_report_writes_files_and_rerun_overwrites_them(spark, tmp_path):
    output_dir = tmp_path / "deep" / "out"
    charts_dir = tmp_path / "drawn"
    run_report(
        spark,
        write_extracts(tmp_path / "old", {"a.csv": [record()]}),
        str(output_dir),
        str(charts_dir),
    )
    assert len(list(charts_dir.glob("*.csv"))) == 8
    assert (charts_dir / "chart_monthly_trend.csv").read_text(
        encoding="utf-8"
    ).splitlines() == [
        "month,month_name,count,median_price,median_label",
        '1,Jan,1,100000.0,"£100,000"',
    ]

    source = write_extracts(
        tmp_path / "new",
        {"a.csv": [record(price=2000)] * 15, "b.csv": [record(), TRUNCATED_CSV_LINE]},
    )
    assert run_report(spark, source, str(output_dir), no_charts=True).charts == {}
    assert not (output_dir / "charts").exists()
    assert (
        output_dir / "insights_by_district.csv"
    ).read_text() == "district,count,avg_price\n" + "NORTH,15,2000.0\n" * 2

    summary = json.loads((output_dir / SUMMARY_FILE).read_text())
    assert (len(summary), next(iter(summary))) == (11, "core_stats")
    assert list(summary["core_stats"].items())[:2] == [
        ("total_transactions", 15),
        ("date_range", ["2024-01-05 00:00:00"] * 2),
    ]
    assert summary["by_county_most_expensive"] == []
    assert summary["new_build_premium"][0]["avg_price_new"] is None
