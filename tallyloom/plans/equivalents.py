"""Reference queries in DuckDB SQL that the tests compare with each job's result.

The queries live in ``sql/NAME.sql`` files next to the jobs. A query can reference others as tables by declaring them
as dependencies on a ``-- uses: NAME, NAME`` line.
"""

import re
from pathlib import Path


def _sql_paths() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_equivalent_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _sql_paths()


def equivalent_sql(name: str) -> str:
    """Build a standalone query over the raw tables for a job or intermediate table, with its dependencies as CTEs."""
    paths, ctes = _sql_paths(), {}

    def add_cte(table: str) -> None:
        sql = paths[table].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(table, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
