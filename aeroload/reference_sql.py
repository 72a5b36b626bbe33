"""Reference SQL (DuckDB dialect) that states what a job returns, for tests.

Each ``<name>.sql`` file lives beside the code of the job it describes and runs
over the raw tables registered as views under their own names. Files that build
on the warehouse start with ``WITH /*warehouse*/``, which is replaced by the
definitions in ``plans/warehouse_views.sql``.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
MARKER = "/*warehouse*/"


def _find(name: str) -> Path:
    hits = sorted(PACKAGE.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0]


def with_warehouse_views(text: str) -> str:
    """Expand the warehouse marker of a SQL text into the warehouse view definitions."""
    if MARKER in text:
        views = (PACKAGE / "plans" / "warehouse_views.sql").read_text().strip().rstrip(",")
        text = text.replace(MARKER, views + ",")
    return text


def reference_sql(name: str) -> str:
    """The SQL text of one job, with the warehouse definitions expanded."""
    return with_warehouse_views(_find(name).read_text())


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in PACKAGE.rglob("*.sql") if p.stem != "warehouse_views")
