"""Reference SQL definitions of the queries under the default settings.

The ``.sql`` files alongside the code target DuckDB and favour simplicity over scalability. They
document the expected results, and the tests validate the Spark jobs against them.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definition_files(*extra_folders: Path) -> Mapping[str, Path]:
    """Map definition names to their SQL files in the package and ``extra_folders``."""
    return {
        f.stem: f
        for folder in (_PACKAGE_DIR, *extra_folders)
        for f in folder.rglob("*.sql")
    }


def load_sql_definition(name: str, *extra_folders: Path) -> str:
    """Return the query in ``<name>.sql`` with its dependencies prepended as CTEs."""
    sql_files = definition_files(*extra_folders)
    statements: dict[str, str] = {}

    def load_with_dependencies(definition_name: str) -> None:
        sql = sql_files[definition_name].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in statements:
                load_with_dependencies(dependency)
        statements[definition_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
