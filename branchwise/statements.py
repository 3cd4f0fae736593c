"""Reference SQL queries (DuckDB dialect) for validating job results on small datasets.

Each query is stored next to its job as ``<job>.sql``. It references the input tables by name and
may use the shared views in ``plans/views``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEWS_DIR = _PACKAGE_DIR / "plans" / "views"


def find_sql_jobs() -> dict[str, Path]:
    """Return a mapping of job name to SQL file for jobs that have a reference query."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path.parent != _VIEWS_DIR
    }


def load_job_sql(job: str) -> str:
    """Return a job's reference query with its view dependencies included."""
    return prepend_view_ctes(find_sql_jobs()[job].read_text(encoding="utf-8"))


def prepend_view_ctes(query: str) -> str:
    """Prepend a CTE for each shared view that the query uses, directly or transitively."""
    unvisited_views = {
        path.stem: path.read_text(encoding="utf-8") for path in _VIEWS_DIR.glob("*.sql")
    }
    ctes = []

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if view_sql := unvisited_views.pop(token, None):
                collect_ctes(view_sql)
                ctes.append(f"{token} AS (\n{view_sql})")

    collect_ctes(query)
    if not ctes:
        return query
    return f"WITH RECURSIVE {', '.join(ctes)}\nSELECT * FROM (\n{query})"
