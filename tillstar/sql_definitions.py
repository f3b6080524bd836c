"""Reference SQL definitions of each job's output, stored in a ``sql`` folder next to the job's code.

They are written for DuckDB with no regard for scale, as an independent implementation to test the
jobs against. A leading ``-- uses: a, b`` line makes the named definitions available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEFINITION_NAMES = frozenset(_SQL_FILES)


def get_definition(name: str) -> str:
    """Return the named definition as a self-contained query over the input tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text())


def prepend_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of each dependency by name, in topological order."""
    header = re.match(r"\s*-- uses: (.*)", statement)
    dependencies = {}
    for name in header[1].split(", ") if header else ():
        sql = _SQL_FILES[name].read_text()
        dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
