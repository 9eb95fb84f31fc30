"""Reference DuckDB SQL defining the expected result of each exact query over a data directory's tables.

The statements favour obvious correctness over speed, and the tests validate the Spark jobs against them.
They assume the UTC time zone. A ``${name}`` placeholder includes another file as a subquery.
"""

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding its placeholders into subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
