"""Reference SQL queries for validating job output against another engine (DuckDB).

Each query is named after its job and stored in the adjacent `sql` directory. The queries favor clarity over
scalability and deliberately use different logic from the jobs. A query can depend on another's result by
listing it in a leading `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies, keyed by name in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            statements.update(_resolve_dependencies(dependency))
    return {**statements, name: sql}


def build_specification_query(name: str) -> str:
    """Build a self-contained query over the extracts, which must be registered as views under their own names."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
