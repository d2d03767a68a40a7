"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

Each query is in the ``sql`` directory of its job's package. The queries favour readability over
performance, share no code with the jobs, and serve as the test oracle. They expect the input tables
as views, and may use the subqueries in ``models/sql/shared_subqueries.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SUBQUERIES_NAME = "shared_subqueries"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path.stem != _SHARED_SUBQUERIES_NAME
    )


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, including the shared subqueries."""
    return with_shared_subqueries(_read_sql(job_name))


def with_shared_subqueries(query: str) -> str:
    """Prepend the shared subqueries so that ``query`` can reference them."""
    return f"{_read_sql(_SHARED_SUBQUERIES_NAME)}SELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
