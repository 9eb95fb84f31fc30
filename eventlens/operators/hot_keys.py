"""Data skew handling: isolating hot keys, and salting them for repeated joins such as those in graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.scratch import materialize

_PARTS_PER_TASK = 16


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows of regular keys, repartitioned by ``key``, and the rows of hot keys. Keys must not be null.

    A key is hot if it has over 1/16 of an average shuffle partition's rows. There are always fewer than 16 hot keys per
    partition, so they can be broadcast. ``rows`` is scanned once for the counts and once for each result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.groupBy(key).count()
    threshold = key_counts.agg(
        F.sum("count") / (num_partitions * _PARTS_PER_TASK)
    ).scalar()
    hot_keys = F.broadcast(
        materialize(key_counts.filter(F.col("count") > threshold).select(key))
    )
    regular, hot = (
        rows.join(hot_keys, key, how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    # Set the partition count explicitly, or AQE would put more rows in each task the better they compress.
    return regular.repartition(num_partitions, key), hot


class HotKeys:
    """The skewed values of ``key`` in a DataFrame, each with its number of salt buckets.

    A bucket is 1/16 of an average shuffle partition, and only keys with more rows than that are tracked. There are
    always fewer than 16 such keys per partition, so they can be broadcast. Rows are counted once up front; each join
    then needs no more shuffles than a plain join and does not rely on adaptive query execution.
    """

    def __init__(self, rows: DataFrame, key: str):
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_bucket = rows.count() // (num_partitions * _PARTS_PER_TASK) + 1
        buckets_per_key = rows.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_bucket).alias("_parts")
        )
        self._key = key
        hot_keys = materialize(buckets_per_key.filter(F.col("_parts") > 1))
        # Spark skips the broadcast when the optimizer knows that the table is empty.
        self._parts = hot_keys.filter(F.lit(False)) if hot_keys.isEmpty() else hot_keys

    def join(
        self, rows: DataFrame, lookup: DataFrame, salt: str, how: str = "inner"
    ) -> DataFrame:
        """Join the counted rows, or a subset, to a lookup with one row per key (inner, left, left semi or left anti).

        Rows of a hot key are bucketed by a hash of the ``salt`` column, and the lookup row is replicated per bucket.
        """
        num_buckets = F.coalesce("_parts", F.lit(1))
        salted = self._with_parts(rows).select(
            *rows.columns, F.pmod(F.xxhash64(salt), num_buckets).alias("_part")
        )
        bucket_ids = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_part")
        replicated = self._with_parts(lookup).select(*lookup.columns, bucket_ids)
        return salted.join(replicated, [self._key, "_part"], how).drop("_part")

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self._parts), self._key, "left")
