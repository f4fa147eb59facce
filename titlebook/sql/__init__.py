"""Independent reference implementations of the queries in DuckDB SQL.

Each query's SQL is stored in ``sql/<function name>.sql`` next to its module. It references tables
by name and may use the views defined in ``shared_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def sql_for(query: Callable) -> str | None:
    """Return a query's complete SQL statement, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    views, select = (
        path.read_text(encoding="utf-8") for path in (SHARED_VIEWS, sql_path)
    )
    return f"{views}SELECT * FROM (\n{select})"
