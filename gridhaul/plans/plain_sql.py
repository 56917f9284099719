"""Reference implementations of the jobs in plain SQL for DuckDB.

The statements in ``sql/`` favour readability over scalability: they use pairwise joins and one
window partition per workflow. The tests compare each job with the statement of the same name. A
statement reads the input tables and the dependencies listed in its ``-- uses:`` directives. An
entry ``x as table`` overrides an input table with statement x for everything listed after it.
Statements in an ``-- apart:`` directive get their own nested CTEs, which isolates their overrides.
"""

import re
from importlib.resources import files

from gridhaul.plans import all_jobs

_SQL_FOLDER = files("gridhaul.plans") / "sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have an exact SQL equivalent."""
    return [name for name in all_jobs() if (_SQL_FOLDER / f"{name}.sql").is_file()]


def build_statement(name: str) -> str:
    """Build the named statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text()
    ctes = {
        dependency: build_statement(dependency)
        for dependency in _parse_directive("apart", sql)
    }
    for entry in _parse_directive("uses", sql):
        dependency, _, table = entry.partition(" as ")
        ctes |= _load_with_dependencies(dependency)
        if table:
            ctes[table] = f"SELECT * FROM {dependency}"
    return ctes | {name: sql}


def _parse_directive(directive: str, sql: str) -> list[str]:
    lines = re.findall(rf"^-- {directive}: (.*)$", sql, re.MULTILINE)
    return [entry for line in lines for entry in line.split(", ")]
