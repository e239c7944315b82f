"""Reference implementations of the queries in DuckDB SQL.

Each package stores them in its `sql/` folder, one file per result. They favor clarity over
scalability, and the tests compare the Spark results against them. A file declares its dependencies
with a line such as `-- uses: first, second`. With `other as first`, references to `first` resolve
to `other` in the statement and all of its dependencies.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text()
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_dependencies(name: str) -> dict[str, str]:
    """Return a statement's direct dependencies as a mapping from alias to SQL file name."""
    entries = (
        entry.split()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for entry in line.split(",")
    )
    return {tokens[-1]: tokens[0] for tokens in entries}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with all dependencies as CTEs."""
    files_by_alias = _parse_dependencies(name)
    dependencies = {}
    pending = [name]
    while pending:
        alias = pending.pop()
        dependencies[alias] = list(
            _parse_dependencies(files_by_alias.setdefault(alias, alias))
        )
        pending += [dep for dep in dependencies[alias] if dep not in dependencies]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{_load_sql_files()[files_by_alias[alias]]})"
        for alias in cte_order
    )
    return f"WITH\n{ctes}\nSELECT * FROM {name}"
