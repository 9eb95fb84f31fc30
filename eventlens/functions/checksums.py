"""Checksums for comparing datasets without shuffling their rows."""

from collections.abc import Iterable
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string. Duplicate rows affect the result."""
    row = F.struct(*(F.col(f"`{name}`") for name in columns)).cast("string")
    return F.concat_ws("_", F.count("*"), F.sum(F.xxhash64(row).cast("decimal(28, 0)")))


def combine_checksums(checksums: Iterable[str]) -> str:
    """Combine per-dataset checksums into a single checksum over all their rows."""
    components = zip_longest(
        *(map(int, str(value).split("_")) for value in checksums), fillvalue=0
    )
    return "_".join(str(sum(component)) for component in components) or "0"
