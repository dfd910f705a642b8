"""Reference SQL that defines each query's expected output, written for clarity rather than scale.

The statements use DuckDB's dialect and read views named after the dump's files. Tests compare each query against its
reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_query_sql(query: Callable) -> str | None:
    """Load a query's SQL from the `sql` directory next to its module, with shared definitions, or None if missing."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_terms(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )


def with_shared_terms(statement: str) -> str:
    """Wrap a statement with the definitions in `shared_terms.sql`, such as `questions` and `activity`."""
    shared_sql = Path(__file__).with_name("shared_terms.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement.rstrip()}\n)"
