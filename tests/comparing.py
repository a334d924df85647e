"""Helpers for comparing Spark results with expected rows and SQL definitions."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from deedbook.runtime.filesystem import read_file
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.sources.datasets import DATASET_SCHEMAS, dataset_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
):
    """Assert that the rows match, comparing doubles within a tolerance and all other values exactly."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), (got, wanted)


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB against the datasets in `data_dir` and return the rows."""
    with duckdb.connect() as conn:
        for name in DATASET_SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, ordered: bool = False):
    """Assert that `df` has the same column names, types and rows as `sql` run in DuckDB against `data_dir`."""
    columns = [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype, *_ in query_duckdb(f"DESCRIBE {sql}", data_dir)
    ]
    assert df.dtypes == columns, (df.dtypes, columns)
    assert_same_rows(df, query_duckdb(sql, data_dir), ordered)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_current_plan(df)


def get_current_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def count_rows_scanned(executed_df: DataFrame) -> int:
    """Return the file scan's row count for an executed DataFrame with a single scan and no shuffles."""
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of rows its tasks read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records its tasks wrote."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, action)
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return the metrics of each task, captured in a temporary event log."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = create_scratch_folder(spark, "events")
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir), log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, read_file(spark, f"{log_dir}/log").splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def run_checks_concurrently(
    spark: SparkSession,
    request: pytest.FixtureRequest,
    check: Callable[[SparkSession, str], None],
) -> dict[str, Future]:
    """Run `check` in a thread pool for the `name` parameter of each selected test that uses the requesting fixture.

    A single query on such small inputs leaves most cores idle. Each check gets its own session to isolate temp views.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, spark.newSession(), name) for name in names}


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares doubles last, so floating-point error rarely affects the order."""
    exact_keys = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return [exact_keys, [value for value in row if isinstance(value, float)]]
