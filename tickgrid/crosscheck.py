"""Loader for the DuckDB reference queries used to cross-check the Spark implementations independently.

Each package stores them in its ``sql`` folder, one file per query. A ``{{package/name}}``
directive includes the contents of another SQL file.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the SQL for ``name``, such as ``"analytics/market_trend"``, with its includes expanded."""
    package, query_name = name.split("/")
    sql = (
        resources.files(f"tickgrid.{package}") / "sql" / f"{query_name}.sql"
    ).read_text(encoding="utf-8")
    return expand_includes(sql)


def expand_includes(sql: str) -> str:
    """Recursively replace each include directive in ``sql`` with the SQL it references."""
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql(match[1])}", sql)
