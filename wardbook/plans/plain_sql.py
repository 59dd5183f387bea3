"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each statement expresses the same logic as the Spark code as directly as possible, without regard
for scale. The tests check each query's results against its reference statement.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_query_sql(query: Callable) -> str | None:
    """Read `sql/<function name>.sql` next to the query's module, or return None if missing."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
