"""DataFrame unions and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with at most one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    the next operator does not rely on the join's partitioning. An upstream or downstream aggregation on the same
    key prevents that. Adding the key's hash to the join keys forces dedicated shuffles, so the join can always
    be split.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def salted_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` using salting, without relying on AQE. ``rows`` is read twice.

    The ``salt`` column is hashed to spread each key over 1,024 buckets. The other side is replicated only to non-empty
    buckets, so rare keys add little overhead.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt), F.lit(_NUM_SALTS)))
    replicated = salted.select(*keys, "_salt").distinct().join(others, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
