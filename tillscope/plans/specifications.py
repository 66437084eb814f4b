"""Reference SQL (DuckDB dialect) that defines the expected results of the exact queries.

The statements are stored in each package's ``sql`` directory. They favour clear correctness over
performance, share no code with the Spark plans, and are never run on Spark. A statement declares
its dependencies with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_specification(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Load the statement in ``<name>.sql`` with its transitive dependencies prepended as CTEs."""
    search_dirs = [Path(__file__).parents[1], *extra_dirs]
    paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        sql = paths[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        statements.setdefault(statement_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
