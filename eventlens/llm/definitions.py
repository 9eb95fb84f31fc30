"""Reference DuckDB statements over a data folder's tables, for the corpus queries that can be expressed in SQL."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read the SQL statement from ``sql/<name>.sql``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
