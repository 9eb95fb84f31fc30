"""Per-row late data detection.

Spark's watermark advances between micro-batches and drops late rows silently, so lateness depends on batch
boundaries. Here a row's clock is the maximum event time of the preceding rows in its source partition.
The result is therefore independent of how the feed is batched and how fast each partition is read.
A directory of files counts as one partition, and its files must arrive in ``seq`` order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import MAX_EPOCH_MICROS
from eventlens.operators.running import with_prior_max_event_time
from eventlens.sources.locations import OFFSET, PARTITION
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


@dataclass(frozen=True)
class ArrivalBatch:
    """A micro-batch's rows, and the slowest partition's event-time clock before and after it. Clocks start as null.

    ``own_clock`` is the clock of the row's partition. ``clock`` is the same, except for a partition added to a
    running job, where it starts from the time up to which the job has already closed its windows.
    """

    rows: DataFrame
    before: Column
    after: Column


def run_in_arrival_order(
    job: Job,
    events: DataFrame,
    process_batch: Callable[[MicroBatch, ArrivalBatch], None],
    per: Sequence[str] = (),
) -> None:
    """Call ``process_batch`` for each micro-batch of ``events``, which must have partition and offset columns.

    Draining advances the clock to its maximum. With multiple sources, the ``per`` columns identify each row's source.
    """
    job.run(
        job.signals.mixed_into(events, "ts"),
        lambda batch: process_batch(
            batch, _advance_partition_clocks(batch, [*per, PARTITION])
        ),
    )


def _advance_partition_clocks(
    batch: MicroBatch, partition_columns: Sequence[str]
) -> ArrivalBatch:
    """Add clock columns to a micro-batch's rows, and save one clock per partition for the next batch."""
    clock_before, previous_clocks = batch.noted("clocks", [None, {}])
    keyed_df = batch.rows.withColumn("_lane", F.concat_ws("/", *partition_columns))
    max_event_times = (
        keyed_df.groupBy("is_signal", "_lane")
        .agg(F.max(F.unix_micros("ts")))
        .dropna()
        .collect()
    )
    clocks = previous_clocks | {
        key: max(ts, previous_clocks.get(key, ts))
        for is_signal, key, ts in max_event_times
        if not is_signal
    }
    min_clock = (
        MAX_EPOCH_MICROS
        if any(row.is_signal for row in max_event_times)
        else min(clocks.values(), default=None)
    )
    clock_after = (
        min_clock
        if clock_before is None
        else max(clock_before, min_clock or clock_before)
    )
    batch.note("clocks", [clock_after, clocks])

    events_df = with_prior_max_event_time(
        keyed_df.filter(~F.col("is_signal")), ["_lane"], OFFSET
    )
    if previous_clocks:
        previous_clocks_df = keyed_df.sparkSession.createDataFrame(
            pa.table(
                {"_lane": list(previous_clocks), "_at": list(previous_clocks.values())}
            )
        )
        events_df = events_df.join(previous_clocks_df, "_lane", "left")
        events_df = events_df.withColumn(
            "clock", F.greatest("clock", F.timestamp_micros("_at"))
        )
    events_df = events_df.withColumn("own_clock", F.col("clock")).withColumn(
        "clock", F.greatest("clock", _timestamp_literal(clock_before))
    )
    return ArrivalBatch(
        events_df.drop("is_signal", "_lane", "_at"),
        _timestamp_literal(clock_before),
        _timestamp_literal(clock_after),
    )


def _timestamp_literal(epoch_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))
