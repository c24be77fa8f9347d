"""DuckDB reference queries that define each job's expected output from the input tables.

The queries are written for clarity rather than scale and share no logic with the jobs, so the
tests use them as an independent check. Each is a `.sql` file next to its job. A header such as
`-- uses: a, b` makes the named queries available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


def build_sql_spec(name: str, **overrides: str) -> str:
    """Build the named query with its transitive dependencies as CTEs.

    `overrides` maps a query name to the name of its replacement, for example to swap an input.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_statements()[overrides.get(cte_name, cte_name)]
        for header in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in header.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
