"""Reference SQL definitions of the reports and jobs, in the DuckDB dialect.

Each definition is named after its function and stored in the ``sql`` directory next to its module.
The queries favour readability over scalability, and tests validate the Spark code against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("typed_tables.sql")


def with_shared_views(query: str) -> str:
    """Prepend the shared views to make ``query`` a standalone statement over the stored tables."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query})"
    )


def get_sql_definition(function: Callable) -> str | None:
    """Return the reference SQL for ``function``, or ``None`` if it has no SQL equivalent."""
    sql_dir = Path(inspect.getfile(inspect.unwrap(function))).with_name("sql")
    path = sql_dir / f"{function.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
