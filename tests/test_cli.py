"""Tests for the command-line interface. The malformed records are synthetic."""

import json
from datetime import datetime

import pytest

from deedbook.catalog import discover_queries
from deedbook.cli import main
from deedbook.plans.reporting import SUMMARY_FILE
from deedbook.schema import CHANGE_SCHEMA
from deedbook.sources.sales_table import SalesTable
from tests.building import make_change, make_df, record, make_sales_df, write_extracts


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a command runner that expands `@name` to a path under `tmp_path` and returns stdout."""
    write_extracts(tmp_path / "extracts", {"a.csv": [record(price=7000)]})
    write_extracts(tmp_path / "damaged", {"b.csv": [record(price=7000), "cut"]})

    def run_command(command: str, expected_exit_code: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == expected_exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def parquet_inputs(spark, tmp_path):
    make_df(spark, [record(price=5)]).write.parquet(str(tmp_path / "history"))
    make_df(spark, [make_change(1, 1, "C", price=6)], CHANGE_SCHEMA).write.parquet(
        str(tmp_path / "changes")
    )


@pytest.mark.parametrize(
    "command",
    [
        "load @extracts @table",
        "load-years @extracts @table",
        "load-backlog @extracts @table @ledger --max-files 1",
        "salvage @damaged @table @quarantine",
        "follow-extracts @damaged @table @quarantine @checkpoint",
    ],
)
def test_ingestion_commands_populate_sales_table(spark, tmp_path, run, command):
    run(command)
    assert [
        sale.price
        for sale in SalesTable(spark, str(tmp_path / "table")).read().collect()
    ] == [7000]


def test_load_and_show_dashboard(spark, run):
    run("load @extracts @table --database from_command_line")
    assert spark.table("from_command_line.transactions").count() == 1
    assert "Leasehold %" in run("dashboard @table")


def test_report(tmp_path, run):
    output = run("report @extracts/a.csv --out-dir @out --no-charts")
    assert "core_stats" in output and "Terraced" in output
    assert len(list((tmp_path / "out").glob("insights_*"))) == 4


def test_report_table_filters_by_year(spark, tmp_path, run):
    transfer_dates = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 12, 31, 23, 59),
        None,
    ]
    SalesTable(spark, str(tmp_path / "table")).replace(
        make_sales_df(spark, [record(date_of_transfer=date) for date in transfer_dates])
    )
    run("report-table @table --year 2024 --out-dir @out --no-charts")
    assert (
        json.loads((tmp_path / "out" / SUMMARY_FILE).read_text())["core_stats"][
            "total_transactions"
        ]
        == 2
    )


@pytest.mark.parametrize(
    "command", ["merge @changes @table", "follow-changes @changes @table @checkpoint"]
)
def test_merge_commands_apply_changes(spark, tmp_path, run, parquet_inputs, command):
    run(f"{command} --start-from @history")
    run("compact @table")
    assert [
        sale.price
        for sale in SalesTable(spark, str(tmp_path / "table")).read().collect()
    ] == [6]


def test_dashboard_reflects_correction_merged_into_loaded_table(run, parquet_inputs):
    run("load @extracts @table")
    run("merge @changes @table")
    assert "|Freehold|1|6|" in run("dashboard @table").replace(" ", "")
    assert "token_price" in run("curate @table @market @excluded")
    assert run("expired @table") == ""


def test_commands_build_version_history_and_summary(
    spark, tmp_path, run, parquet_inputs
):
    run("versions @history @changes @versions")
    versions = spark.read.parquet(str(tmp_path / "versions")).collect()
    assert {version.price: version.ended_by for version in versions} == {
        5: "C",
        6: None,
    }
    assert "|NORTH|2024|1|1|6.0|6.0|" in run(
        "summarise @history @changes @summary"
    ).replace(" ", "")


def test_streaming_commands_output_metrics_and_alerts(run, parquet_inputs):
    assert "Terraced" in run("follow-sales types @history @figures @first")
    assert "high" in run("follow-alerts @history @changes @alerts @second")


def test_named_queries_can_be_listed_shown_and_saved(spark, tmp_path, run, odd_data):
    assert len(run("queries").splitlines()) == len(discover_queries())
    assert "avg_price" in run(f"query tenure_overall {odd_data}")
    run(f"query tenure_overall {odd_data} --save @saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 5
