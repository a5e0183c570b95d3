"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is stored next to its job as ``<job>.sql`` and may use the views in ``terms.sql``.
The queries favor clarity over performance; the tests compare job output against them.
"""

from collections.abc import Callable
from importlib.resources import files


def build_standalone_sql(query: str) -> str:
    """Prepend the shared views so that the query depends only on the input tables."""
    shared_sql = (files("coldtally") / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{query}\n)"


def get_reference_sql(job: Callable, name: str | None = None) -> str | None:
    """Return the job's reference SQL for default parameters, or None if it has no exact result.

    For such jobs, pass ``name`` to load the query for the exact values they estimate or train on.
    """
    path = files(job.__module__.rpartition(".")[0]) / f"{name or job.__name__}.sql"
    return (
        build_standalone_sql(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )
