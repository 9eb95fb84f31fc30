"""Expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"

# Extensions of static assets that a browser fetches automatically when loading a page.
STATIC_EXTENSIONS = ("js", "css", "ico", "png", "jpg")


def is_non_empty(col_name: str) -> Column:
    """Check that the column is neither null nor empty. The result is never null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def null_if_empty(col_name: str) -> Column:
    return F.when(is_non_empty(col_name), F.col(col_name))


def unknown_if_empty(col_name: str) -> Column:
    return null_if_empty(col_name).otherwise(UNKNOWN)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def is_static_file(page: Column) -> Column:
    return page.rlike(rf"(?i)\.({'|'.join(STATIC_EXTENSIONS)})\z")
