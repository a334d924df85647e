"""Monthly update job: apply change files to the sales table and publish the dashboard and report."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedbook.dashboard.views import publish_dashboard
from deedbook.functions.sales import timestamp_ntz_literal
from deedbook.plans.reporting import WrittenReport, publish_report
from deedbook.revisions.changes import apply_changes, count_net_rows_by_release
from deedbook.sources.sales_table import SalesTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedReleases:
    """The table's row count after each release, keyed by release timestamp, and the report on the final state."""

    rows_stored: dict[str, int]
    report: WrittenReport


def publish_releases(
    changes: DataFrame, table: SalesTable, out_dir: str, database: str | None = None
) -> PublishedReleases:
    """Merge each release of `changes` into the table, oldest first, and then write the report to `out_dir`.

    The dashboard is published first and stays queryable, exposing only complete releases. The table tracks the
    last change applied to each sale, so rerunning after an interruption neither skips nor duplicates a release.
    """
    publish_dashboard(table, database)
    timestamps_df = (
        changes.select("published_at")
        .distinct()
        .orderBy("published_at")
        .selectExpr("string(published_at)")
    )
    releases = [release for (release,) in timestamps_df.collect()]
    # Counting needs a full table scan, so count once and compute the deltas of all later releases in one extra pass.
    row_deltas = count_net_rows_by_release(table, changes) if len(releases) > 1 else {}
    rows_stored, row_count = {}, None
    for release in releases:
        apply_changes(
            table, changes.where(col("published_at") == timestamp_ntz_literal(release))
        )
        row_count = (
            table.count()
            if row_count is None
            else row_count + row_deltas.get(release, 0)
        )
        rows_stored[release] = row_count
        logger.info(
            "After the release of %s, %s held %d rows",
            release,
            table.path,
            rows_stored[release],
        )

    table.compact_for_reading()
    return PublishedReleases(
        rows_stored, publish_report(table.read(), out_dir, no_charts=True)
    )
