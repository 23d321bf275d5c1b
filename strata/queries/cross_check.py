"""DuckDB reference SQL that defines each query's expected result independently of the Spark implementation.

`sql/` has one file per query, plus a few for shared steps. A file can select from the source tables or from
any other file by name. A `{name}` placeholder inlines that statement as a subquery instead, so its source
table names resolve to whatever the enclosing statement defines under those names.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_statements() -> dict[str, str]:
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_dir.iterdir()
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. ML and approximate queries have no exact SQL equivalent."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({build_sql(match[1])})",
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = filter(
        has_sql, re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
