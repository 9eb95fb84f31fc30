"""Matching the records of two logs by key and time.

Except for the interval join, these functions take both logs in one DataFrame of ``key, ts, seq, side``,
where ``side`` is ``LEFT`` or ``RIGHT``. Null keys never match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import (
    HOUR,
    SECOND,
    micros,
    micros_between,
    period_number,
    add_duration,
)
from eventlens.operators.running import max_before, min_after, with_running_aggregates
from eventlens.operators.timeline import with_neighbours
from eventlens.scratch import materialize

LEFT = 0
RIGHT = 1


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Join rows on ``key`` where the right timestamp is ``lower`` to ``upper`` after the left one, inclusive.

    The join key includes a time bucket, so a frequent key is spread over many tasks and its rows are compared
    only with those close in time. Supports streams if both ``time_cols`` have a watermark.
    """
    if lower > upper:
        raise ValueError(f"lower bound {lower} is above upper bound {upper}")
    left_ts, right_ts = map(F.col, time_cols)
    bucket_width = max(2 * (upper - lower), SECOND)
    buckets = F.sequence(
        *(
            period_number(add_duration(right_ts, -bound), bucket_width)
            for bound in (upper, lower)
        )
    )
    left_df = left.withColumn("_bucket", period_number(left_ts, bucket_width))
    right_df = right.withColumnRenamed(key, "_key").withColumn(
        "_serves", F.explode(buckets)
    )

    # Spark derives streaming state retention from bounds expressed as calendar intervals.
    def offset_left_ts(bound: timedelta) -> Column:
        return left_ts + F.lit(f"{micros(bound)} microseconds").cast("interval")

    in_range = right_ts.between(offset_left_ts(lower), offset_left_ts(upper))
    pairs = left_df.join(
        right_df,
        [F.col(key) == F.col("_key"), F.col("_bucket") == F.col("_serves"), in_range],
    )
    return pairs.drop("_key", "_bucket", "_serves")


def match_one_to_one(
    records: DataFrame, key: str, timeouts: Sequence[timedelta]
) -> DataFrame:
    """Match records one-to-one, independently for each of ``timeouts``.

    Each key's records are processed in ``(ts, side, seq)`` order, with at most one pending. The next record
    matches the pending one if it is from the other side and within the timeout; otherwise it replaces it.

    Returns each record that was pending, with ``wait_micros`` (the timeout), ``partner`` (a struct of the matched
    record's columns, or null) and ``is_last`` (true if no record followed within twice the longest timeout).
    """
    value_cols = [name for name in records.columns if name not in (key, "ts")]
    keyed = records.filter(F.col(key).isNotNull())
    df = with_neighbours(
        keyed,
        [key],
        value_cols,
        2 * max(timeouts),
        ["side"],
        earlier=-2,
        previous=-1,
        following=1,
    )
    current = F.struct("ts", "side")
    with_gaps = df.select(
        *records.columns,
        "following",
        _cross_side_gap(F.col("earlier"), F.col("previous")).alias("earlier_gap"),
        _cross_side_gap(F.col("previous"), current).alias("previous_gap"),
        _cross_side_gap(current, F.col("following")).alias("following_gap"),
    ).unionByName(records.filter(F.col(key).isNull()), allowMissingColumns=True)
    timeout = F.explode(
        F.array(*(F.lit(micros(timeout)).cast("bigint") for timeout in set(timeouts)))
    )
    rows = materialize(with_gaps).withColumn("wait_micros", timeout)

    def can_match(gap_col: str) -> Column:
        return F.coalesce(F.col(gap_col) <= F.col("wait_micros"), F.lit(False))

    # Consecutive matchable records form a chain of alternating sides. The first is pending, the second
    # matches it, and so on, so a later record is pending if its side differs from the second record's.
    in_long_chain = rows.filter(
        can_match("previous_gap")
        & (can_match("earlier_gap") | can_match("following_gap"))
    )
    second_record = max_before(
        F.when(~can_match("earlier_gap"), F.struct("ts", "side", "seq"))
    )
    with_second = with_running_aggregates(
        in_long_chain,
        [key, "wait_micros"],
        ["ts", "side", "seq"],
        [period_number("ts", HOUR)],
        second=second_record,
    )
    pending_in_chain = with_second.filter(
        can_match("earlier_gap") & (F.col("side") != F.col("second.side"))
    )
    pending = rows.filter(~can_match("previous_gap")).unionByName(
        pending_in_chain.drop("second")
    )
    return pending.select(
        *records.columns,
        "wait_micros",
        F.when(can_match("following_gap"), F.col("following")).alias("partner"),
        F.col("following").isNull().alias("is_last"),
    )


def with_nearest_match(records: DataFrame, key: str) -> DataFrame:
    """Add ``nearest`` (``ts``, ``seq``): the closest record in time from the other side, with no distance limit.

    Ties are broken by earlier timestamp, then smaller ``seq``. A record can be matched more than once.
    """
    sides = {"left": LEFT, "right": RIGHT}
    timestamps = (
        records.filter(F.col(key).isNotNull())
        .groupBy(key, "ts")
        .agg(
            *(
                F.min(F.when(F.col("side") == side, F.col("seq"))).alias(name)
                for name, side in sides.items()
            )
        )
    )

    def get_current(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("ts", F.col(name).alias("seq")))

    def get_nearest(name: str) -> Column:
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        after_is_closer = micros_between("ts", after["ts"]) < micros_between(
            before["ts"], "ts"
        )
        return F.coalesce(
            get_current(name), F.when(after_is_closer, after), before, after
        ).alias(name)

    aggregates = {f"{name}_before": max_before(get_current(name)) for name in sides}
    aggregates |= {f"{name}_after": min_after(get_current(name)) for name in sides}
    candidates = with_running_aggregates(
        timestamps, [key], ["ts"], [period_number("ts", HOUR)], **aggregates
    )
    joined = records.join(
        candidates.select(key, "ts", *map(get_nearest, sides)), [key, "ts"], "left"
    )
    nearest = F.when(F.col("side") == LEFT, F.col("right")).otherwise(F.col("left"))
    return joined.select(*records.columns, nearest.alias("nearest"))


def _cross_side_gap(first: Column, second: Column) -> Column:
    """Return the microseconds between two consecutive records, or null if they are from the same side."""
    return F.when(
        first["side"] != second["side"], micros_between(first["ts"], second["ts"])
    )
