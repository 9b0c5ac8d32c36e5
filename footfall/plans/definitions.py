"""DuckDB SQL reference definitions of the plans, written for clarity with brute-force joins and ranking windows.

A file may start with ``-- uses: a, b`` to include other files as CTEs with those names.
``distance_m(a, b)`` expands to the haversine distance in metres between two tables' ``lng`` and ``lat``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("footfall.plans") / "sql"
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DISTANCE_CALL = re.compile(r"distance_m\((\w+), (\w+)\)")
_HAVERSINE_SQL = (
    r"(2 * 6371008.8::DOUBLE * asin(sqrt(least(1, pow(sin(radians(\2.lat - \1.lat) / 2), 2)"
    r" + cos(radians(\1.lat)) * cos(radians(\2.lat)) * pow(sin(radians(\2.lng - \1.lng) / 2), 2)))))"
)


def has_sql_definition(name: str) -> bool:
    """Return whether the plan has a SQL definition."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a plan's SQL definition as a single query over views named after the input tables."""
    return inline_sql_dependencies(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def inline_sql_dependencies(sql: str) -> str:
    """Make a query self-contained by inlining its dependencies as CTEs and expanding ``distance_m``."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(query: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_DIRECTIVE.findall(query))):
            if name not in dependencies:
                dependency_sql = (_SQL_FOLDER / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                resolve_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    resolve_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})"
        for name, query in {**dependencies, "result": sql}.items()
    )
    return _DISTANCE_CALL.sub(_HAVERSINE_SQL, f"WITH {ctes}\nSELECT * FROM result")
