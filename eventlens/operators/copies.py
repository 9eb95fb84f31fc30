"""Exact row deduplication for streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Run the query in update mode.

    Streaming ``dropDuplicates`` shuffles every row, so a record resent millions of times would overload one task.
    Partial aggregation merges duplicates before the shuffle. ``current_timestamp`` is fixed per micro-batch, even
    across retries.
    """
    timestamped = stream.withColumn("_seen", F.current_timestamp())
    deduplicated = timestamped.groupBy(*stream.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_new")
    )
    return deduplicated.filter("_is_new").drop("_is_new")
