"""Streams that emit rows once the watermark has passed them.

Rows are buffered in Spark's state store. Each output micro-batch covers a complete event-time range,
so the batch operators apply to it unchanged, including their handling of hot keys.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import (
    MILLISECOND,
    ZERO,
    floor_time,
    interval,
    micros,
    add_duration,
)
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.sliding import SlidingWindow, clip
from eventlens.streaming.job import Job, Step
from eventlens.streaming.micro_batch import MicroBatch
from eventlens.streaming.signals import MAX_CLOCK_MICROS


def with_watermark(
    job: Job,
    events: DataFrame,
    delay: timedelta,
    keep: Column | None = None,
    column: str = "ts",
    input_name: str | None = None,
) -> DataFrame:
    """Return the events matching ``keep``, with a watermark ``delay`` behind the maximum time of *all* events.

    A job with multiple inputs must give each an ``input_name``.
    """
    watermarked_df = job.signals.mixed_into(events, column, input_name).withWatermark(
        column, interval(delay)
    )
    predicate = ~F.col("is_signal") if keep is None else ~F.col("is_signal") & keep
    # Referencing the event-time column stops Spark from pushing the filter below the watermark.
    return watermarked_df.filter(F.when(F.col(column).isNotNull(), predicate)).drop(
        "is_signal"
    )


def clamp_event_time(ts: str, ahead: timedelta = ZERO) -> Column:
    """Return ``ts`` shifted by ``ahead`` and clamped to the range that a watermark can pass.

    Without clamping, an earlier row would always be late, and a later one would never be emitted.
    """
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(bound - micros(ahead)))
        for bound in (0, MAX_CLOCK_MICROS)
    )
    return add_duration(
        F.when(F.col(ts) < min_ts, min_ts)
        .when(F.col(ts) > max_ts, max_ts)
        .otherwise(F.col(ts)),
        ahead,
    )


def with_row_watermark(
    job: Job,
    events: DataFrame,
    delay: timedelta,
    keep: Column | None = None,
    column: str = "tick",
    input_name: str | None = None,
) -> DataFrame:
    """Apply ``with_watermark`` for row-level operators, on an added column holding the end of the row's millisecond.

    Spark treats a row as late if its time *equals* the watermark, which would drop rows tied with the maximum
    event time. With the added column, a row is late only if it is strictly before the watermark.
    """
    millisecond_end = add_duration(
        floor_time(clamp_event_time("ts"), MILLISECOND), MILLISECOND
    )
    return with_watermark(
        job,
        events.withColumn(column, millisecond_end),
        delay + MILLISECOND,
        keep,
        column,
        input_name,
    )


def run_in_time_order(
    job: Job, watermarked_events: DataFrame, process_batch: Step
) -> None:
    """Buffer each row until the watermark passes its ``tick``, and call ``process_batch`` when the watermark advances.

    State is keyed by the whole row, so there are no hot keys. Rows must be distinct, which a ``seq`` guarantees.
    In a union, the slowest input determines the watermark.
    """
    finalized_df = (
        watermarked_events.groupBy(*watermarked_events.columns)
        .count()
        .drop("count", "tick")
    )
    job.run(finalized_df, _on_period_end(MILLISECOND, process_batch))


def run_on_closed_windows(
    job: Job,
    events: DataFrame,
    windows: SlidingWindow,
    keys: Sequence[str],
    process_batch: Callable[[MicroBatch, DataFrame], None],
) -> None:
    """Count a watermarked stream by key and pane, and call ``process_batch`` with the spans of newly closed windows."""
    pane_counts = events.groupBy(F.window("ts", interval(windows.pane)), *keys).agg(
        F.count("*").alias("cnt")
    )
    spans = windows.with_span(
        pane_counts.withColumn("ts", F.col("window.start"))
    ).select(*keys, "first", "last", "cnt")
    job.run(
        spans,
        _on_period_end(
            windows.pane,
            lambda batch: process_batch(
                batch, emit_closed_spans(batch, windows, batch.rows)
            ),
        ),
    )


def emit_closed_spans(
    batch: MicroBatch, windows: SlidingWindow, new_spans: DataFrame
) -> DataFrame:
    """Return the spans of the windows this batch closes, and keep the parts covering open windows in state."""
    spans = batch.with_carried("open_spans", new_spans)
    first_open = windows.first_ending_after(batch.watermark)
    batch.carry("open_spans", clip(spans, first=first_open))
    return clip(spans, last=first_open - 1)


def get_updated_windows(
    batch: MicroBatch, keys: Sequence[str], **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Return all groups of the windows changed by an update-mode aggregation on ``window, *keys``.

    Update mode emits only changed groups and allows no chained aggregation, so the groups of open windows are
    kept in state. ``aggregations`` maps each value column to the aggregate function that selects its latest version.
    """
    previous_groups = batch.carried("open_groups")
    is_open = F.col("window.end") > batch.watermark
    if previous_groups is None:
        batch.carry("open_groups", batch.rows.filter(is_open))
        return batch.rows
    versions = batch.rows.unionByName(previous_groups).groupBy("window", *keys)
    groups = versions.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    batch.carry("open_groups", groups.filter(is_open))
    return join_skewed_lookup(
        groups, batch.rows.select("window").distinct(), ["window"], "left_semi"
    )


def _on_period_end(period: timedelta, process_batch: Step) -> Step:
    """Wrap ``process_batch`` to skip batches in which no ``period`` ends, as they emit no rows and pass no deadline."""

    def process_if_period_ended(batch: MicroBatch) -> None:
        if batch.ends_a_period(period):
            process_batch(batch)

    return process_if_period_ended
