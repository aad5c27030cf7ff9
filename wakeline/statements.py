"""DuckDB reference statements that define the expected job output for the tests.

Each is stored in the `sql` directory next to its job's code. A first line such as `-- needs: fixes, stg_weather`
declares other statements to include as CTEs. `{regions}` is a placeholder for the expression in `regions.sql`.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- needs:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL statement."""
    return name in _load_sql_files()


def get_expression(name: str) -> str:
    """Return a SQL expression shared by multiple statements."""
    return _load_sql_files()[name]


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(
        "{regions}", get_expression("regions")
    )
