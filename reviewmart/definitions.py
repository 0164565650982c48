"""Reference SQL implementations of the queries.

Each SQL file is named after its query and stored in the ``sql`` folder next to the query's module.
It targets DuckDB over the landed tables and favours clarity over scalability. The library never
executes it: it serves as documentation and as a test oracle for the Spark jobs.
"""

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    shared_ctes = (files("reviewmart.layers") / "sql" / "common_tables.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
