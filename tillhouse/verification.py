"""Load the reference DuckDB SQL used to independently verify the results of named Spark queries.

A query's reference SQL is in ``sql/<name>.sql`` next to its module. It reads each dataset as a
table of the same name. A ``{{name}}`` placeholder expands to the common table expressions in the
package-level ``sql/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(query: Callable) -> str | None:
    """Return the expanded reference SQL for a named query, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_includes(sql_path) if sql_path.exists() else None


def _expand_sql_includes(sql_path: Path) -> str:
    sql = sql_path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )
