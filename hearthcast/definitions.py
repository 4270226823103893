"""Load the reference SQL that specifies the exact queries, independently of their Spark code.

The SQL uses the DuckDB dialect and reads from views named after the input tables. A file can select
from other files by name if it declares them with a ``-- uses: first, second`` directive.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definitions() -> dict[str, str]:
    """Return each file's SQL statement by name, with its dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        lines = (
            line
            for line in sql_by_name[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        direct_deps = (
            dep.strip()
            for line in lines
            for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
        )
        return [
            resolved
            for dep in direct_deps
            for resolved in (*resolve_dependencies(dep), dep)
        ]

    def build_statement(name: str) -> str:
        cte_names = dict.fromkeys([*resolve_dependencies(name), name])
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
