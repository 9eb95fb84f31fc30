"""Sequence pattern matching over each key's rows in ``(ts, seq)`` order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, MICROSECOND, period_number
from eventlens.operators.running import max_before, with_running_aggregates
from eventlens.operators.timeline import seq_bucket, with_neighbours, with_next_match
from eventlens.scratch import materialize


def find_adjacent_pairs(
    df: DataFrame, keys: Sequence[str], condition: Column, gap_limit: timedelta
) -> DataFrame:
    """Find pairs of consecutive rows that both satisfy ``condition`` and are less than ``gap_limit`` apart.

    Returns ``*keys, first_seq, last_seq, first_ts, last_ts``. Pairs can overlap: three rows produce two pairs.
    """
    flagged = df.select(*keys, "seq", "ts", condition.alias("hit"))
    with_previous = with_neighbours(
        flagged, keys, ["seq", "hit"], gap_limit - MICROSECOND, previous=-1
    )
    return with_previous.filter(F.col("hit") & F.col("previous.hit")).select(
        *keys,
        F.col("previous.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.col("previous.ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
    )


def find_chains(
    df: DataFrame, keys: Sequence[str], condition: Column, gap_limit: timedelta
) -> DataFrame:
    """Return the rows that belong to an adjacent pair, with their chain's first row as ``head`` (``ts``, ``seq``)."""
    flagged = df.withColumn("hit", condition)
    with_adjacent = with_neighbours(
        flagged, keys, ["hit"], gap_limit - MICROSECOND, previous=-1, following=1
    )
    chain_rows = with_adjacent.filter(
        F.col("hit") & (F.col("previous.hit") | F.col("following.hit"))
    )
    head_marker = F.when(~F.col("previous.hit").eqNullSafe(True), F.struct("ts", "seq"))
    marked = materialize(chain_rows.select(*df.columns, head_marker.alias("head")))

    slices = [period_number("ts", HOUR), F.struct("ts", seq_bucket())]
    forward_filled = with_running_aggregates(
        marked, keys, ["seq"], slices, earlier_head=max_before(F.col("head"))
    )
    return forward_filled.select(
        *df.columns, F.coalesce("head", "earlier_head").alias("head")
    )


def followed_by(
    start_events: DataFrame,
    end_events: DataFrame,
    keys: Sequence[str],
    gap_limit: timedelta,
) -> DataFrame:
    """Add ``closed_ts``: the time of the first end event at or after the start event and less than ``gap_limit`` later.

    It is null if there is no match. One end event can match several start events.
    """
    matched = with_next_match(
        start_events, end_events.select(*keys, "ts"), keys, gap_limit - MICROSECOND
    )
    return matched.select(*start_events.columns, F.col("match.ts").alias("closed_ts"))
