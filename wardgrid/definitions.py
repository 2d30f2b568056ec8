"""Reference SQL definitions of the expected query results.

They target DuckDB, assume the default run days, and favour clarity over performance. Each file
is stored next to its query's code and references the source tables by name. A
`-- Uses: a, b` line includes other definitions as CTEs.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def find_sql_definitions(directory: Path = PACKAGE_FOLDER) -> dict[str, Path]:
    """Return the paths of all SQL files under a directory, keyed by definition name."""
    return {path.stem: path for path in sorted(directory.rglob("*.sql"))}


def load_sql_definition(name: str, directory: Path = PACKAGE_FOLDER) -> str:
    """Load a definition with its dependencies inlined. Those in `directory` can use the built-in ones."""
    sql = (find_sql_definitions() | find_sql_definitions(directory))[name].read_text(
        encoding="utf-8"
    )
    uses_lines = re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE)
    if not uses_lines:
        return sql
    dependencies = ", ".join(uses_lines).split(", ")
    ctes = ", ".join(
        f"{dep} AS (\n{load_sql_definition(dep, directory)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
