"""Reference DuckDB queries that define each plan's expected output. They are not designed to scale.

Each file in ``sql`` is named after the plan or shared step it computes. A ``-- uses:`` line lists its
dependencies, which it queries as tables. The tests compare every plan's output with its reference query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables. Timestamps are timezone-naive UTC."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, keyed by name in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    return ctes | {name: sql}
