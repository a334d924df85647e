"""Reference SQL definitions of the query results.

Each package stores them in its `sql` directory, one file per result, as DuckDB SQL over the datasets in a data
directory. They are written for clarity, not speed, and the tests validate the Spark code against them. Within a
file, `${name}` includes the query defined in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files())


def expand_includes(sql: str) -> str:
    """Replace every `${name}` in `sql` with the definition of that name, as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition with all includes expanded."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
