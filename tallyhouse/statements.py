"""Reference SQL queries for job outputs, stored in the ``sql`` directory next to each job.

The queries target DuckDB and favour clarity over scale. Tests compare job results against them. A
query can reference others as tables by declaring them in a line such as ``-- uses: a, b AS c``.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _FILES


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the input tables."""
    return with_dependencies(_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for entry in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            name, _, alias = entry.partition(" AS ")
            if (alias or name) not in ctes:
                dependency_sql = _FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[alias or name] = dependency_sql

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"
