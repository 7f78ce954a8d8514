"""DuckDB SQL reference implementations of the queries, used to independently validate the Spark jobs.

Each package has one file per result in its `sql` directory. A file selects from the input tables
and from the dependencies it declares in a line such as `-- uses: region_stops, hourly_weather`.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    directives = (
        line[len(_USES_DIRECTIVE) :]
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    direct_deps = [
        dep.strip() for directive in directives for dep in directive.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def names() -> list[str]:
    """List the results that have a SQL statement."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
