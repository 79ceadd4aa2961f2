"""Independent DuckDB SQL reference queries for cross-checking job output.

Each ``sql/<name>.sql`` file next to a job is a single query over views named after the input tables, written
for readability rather than speed. A ``-- uses: a, b AS c`` line includes other reference queries as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a job has a reference query. Approximate and model jobs do not."""
    return name in _SQL_FILES


def build_reference_sql(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = [
        item.split(" AS ")
        for line in _USES_PATTERN.findall(sql)
        for item in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{build_reference_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
