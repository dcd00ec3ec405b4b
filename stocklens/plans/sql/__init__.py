"""DuckDB reference queries for each plan's output under the default settings.

These queries deliberately ignore scalability: they use global windows, recursion and all-pairs
comparisons, which makes them an independent check on the Spark jobs. ``<plan>.sql`` starts with
a ``-- uses:`` line listing the common table expressions (CTEs) it needs from ``shared/``.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def fragment(name: str) -> str:
    """Read a shared SQL fragment containing CTE definitions."""
    return (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8").strip()


def compose_query(fragments: Iterable[str], query: str) -> str:
    """Build a single statement that runs ``query`` with the fragments' CTEs in scope."""
    ctes = ",\n".join(fragments)
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def build_plan_sql(plan: str) -> str:
    """Build a plan's self-contained query, which reads views named after the source tables."""
    header, query = (
        (_SQL_DIR / f"{plan}.sql").read_text(encoding="utf-8").split("\n", 1)
    )
    return compose_query(map(fragment, header.removeprefix("-- uses:").split()), query)
