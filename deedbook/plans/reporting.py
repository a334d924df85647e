"""Generate the full report from CSV extracts."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedbook.report import outputs
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import ScratchSpace
from deedbook.sources.extracts import read_lines, validate_extracts
from deedbook.sources.report_files import write_csv, write_json

logger = logging.getLogger(__name__)

SUMMARY_FILE = "insights_summary.json"
_UNREPORTED_FIELDS = (
    "paon",
    "saon",
    "street",
    "locality",
    "ppd_category",
    "record_status",
)


@dataclass(frozen=True)
class WrittenReport:
    """DataFrames backed by a report's output files, keyed by name: summary sections, lists and chart data."""

    sections: dict[str, DataFrame]
    lists: dict[str, DataFrame]
    charts: dict[str, DataFrame]


def run_report(
    spark: SparkSession,
    source: str,
    out_dir: str,
    charts_dir: str | None = None,
    no_charts: bool = False,
) -> WrittenReport:
    """Publish the report on the extracts at `source`, reading them once. Malformed files are logged and skipped."""
    with _read_valid_sales(spark, source) as sales:
        return publish_report(sales, out_dir, charts_dir, no_charts)


def publish_report(
    sales: DataFrame,
    out_dir: str,
    charts_dir: str | None = None,
    no_charts: bool = False,
) -> WrittenReport:
    """Analyse stored sales, such as one year or one county of the sales table, and publish the results.

    Writes the JSON summary and three CSV lists to `out_dir`. Unless `no_charts` is set, also writes the chart
    datasets to `charts_dir`, which defaults to `<out_dir>/charts`. Missing folders are created, and files from
    a previous run are overwritten.
    """
    tallied = outputs.aggregate_sales(sales)
    charts_dir = charts_dir or f"{out_dir}/charts"

    def write_summary() -> DataFrame:
        return write_json(
            outputs.build_summary_document(tallied), f"{out_dir}/{SUMMARY_FILE}"
        )

    def write_list(name: str) -> DataFrame:
        return write_csv(outputs.LISTS[name](tallied), f"{out_dir}/{name}.csv")

    writers = {
        "summary": write_summary,
        **{name: partial(write_list, name) for name in outputs.LISTS},
    }
    if not no_charts:
        writers["charts"] = partial(_write_charts, tallied, charts_dir)
    results = run_together(sales.sparkSession, writers)
    logger.info("Wrote the report to %s", out_dir)
    lists = {name: results[name] for name in outputs.LISTS}
    return WrittenReport(
        outputs.split_summary_sections(results["summary"]),
        lists,
        results.get("charts", {}),
    )


def write_chart_data(
    spark: SparkSession, source: str, charts_dir: str
) -> dict[str, DataFrame]:
    """Write only the chart datasets for the extracts at `source`, and return file-backed DataFrames by name."""
    with _read_valid_sales(spark, source) as sales:
        return _write_charts(outputs.aggregate_sales(sales), charts_dir)


@contextmanager
def _read_valid_sales(spark: SparkSession, source: str) -> Iterator[DataFrame]:
    with ScratchSpace(spark, "checked-extracts") as scratch:
        yield validate_extracts(
            read_lines(spark, source), unused=_UNREPORTED_FIELDS, scratch=scratch
        ).sales


def _write_charts(
    tallied: outputs.AggregatedSales, folder: str
) -> dict[str, DataFrame]:
    results = run_together(
        tallied.sales.sparkSession,
        _build_csv_writers(outputs.build_chart_datasets(tallied), folder),
    )
    logger.info("Wrote the chart datasets to %s", folder)
    return results


def _build_csv_writers(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, Callable[[], DataFrame]]:
    return {
        name: partial(write_csv, table, f"{folder}/{name}.csv")
        for name, table in tables.items()
    }
