"""Reference implementations of the ``queries`` reports in plain DuckDB SQL."""

from collections.abc import Callable
from importlib.resources import files


def load_sql(name: str) -> str:
    """Read the named SQL file. The SQL expects the corpus tables to be registered as views."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL for the query's full result, or None if SQL cannot express every column."""
    exists = (files(__package__) / f"{query.__name__}.sql").is_file()
    return load_sql(query.__name__) if exists else None
