"""Registry of named queries: functions that take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedbook.dashboard import queries as dashboard
from deedbook.market import queries as market
from deedbook.models import queries as models
from deedbook.plans import queries as plans
from deedbook.quality import queries as quality
from deedbook.report import queries as report
from deedbook.revisions import queries as revisions
from deedbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: member
        for module in (
            plans,
            report,
            dashboard,
            quality,
            revisions,
            market,
            models,
            streaming,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
