"""Streaming page view and visitor counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.slots import BITMAP_BITS, SLOT_SEED, bitmap_slot
from eventlens.functions.times import (
    HOUR,
    MINUTE,
    ZERO,
    floor_time,
    interval,
    add_duration,
)
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.behavior import VIEW, is_behavior
from eventlens.plans.traffic import reports
from eventlens.plans.traffic.summaries import visitor_sketch
from eventlens.scratch import materialize
from eventlens.sources.feeds import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from eventlens.sources.locations import Source
from eventlens.streaming.arrival import ArrivalBatch, run_in_arrival_order
from eventlens.streaming.event_time import (
    clamp_event_time,
    run_on_closed_windows,
    get_updated_windows,
    with_watermark,
)
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def page_views(
    job: Job, source: Source, *, wait: timedelta = ZERO, size: timedelta = HOUR
) -> None:
    """Read behaviour lines and append each closed window's page view count to the ``page_views`` table."""
    view_events = with_watermark(
        job, job.read(source, BEHAVIOR_LINES), wait, keep=is_behavior(VIEW)
    )
    job.write("page_views", reports.count_page_views(view_events, size))


def sliding_page_views(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    windows: SlidingWindow = reports.PAGE_VIEW_WINDOWS,
) -> None:
    """Read behaviour lines and append each closed sliding window's page view count to the ``page_views`` table."""
    view_events = with_watermark(
        job, job.read(source, BEHAVIOR_LINES), wait, keep=is_behavior(VIEW)
    )

    def emit_counts(batch: MicroBatch, spans: DataFrame) -> None:
        batch.emit(
            "page_views", windows.totals(spans, []).withColumnRenamed("cnt", "pv")
        )

    run_on_closed_windows(job, view_events, windows, [], emit_counts)


def unique_visitors(
    job: Job, source: Source, *, wait: timedelta = ZERO, size: timedelta = HOUR
) -> None:
    """Read behaviour lines and append each closed window's exact distinct viewer count to the ``visitors`` table."""
    view_events = with_watermark(
        job, job.read(source, BEHAVIOR_LINES), wait, keep=is_behavior(VIEW)
    )
    job.write("visitors", reports.count_unique_visitors(view_events, size))


def unique_visitors_bitmap(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = SLOT_SEED,
    views_only: bool = False,
) -> None:
    """Read behaviour lines and upsert each open window's bitmap count into ``visitors``, keyed by ``window_end``.

    State per window is bounded by ``bits``, regardless of the number of users.
    """
    events = with_watermark(
        job,
        job.read(source, BEHAVIOR_LINES),
        wait,
        keep=is_behavior(VIEW) if views_only else None,
    )

    def upsert_counts(batch: MicroBatch) -> None:
        chunks = get_updated_windows(batch, ["piece"], bits_set=F.max)
        batch.emit("visitors", reports.sum_bitmap_chunks(chunks), key=["window_end"])

    job.run(
        reports.count_bitmap_chunks(events, size, bits, seed),
        upsert_counts,
        mode="update",
    )


def running_visitors(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    bits: int = BITMAP_BITS,
    seed: int = SLOT_SEED,
) -> None:
    """Read behaviour lines and upsert each hour's cumulative bitmap count per minute into ``visitors``.

    Rows are keyed by ``minute_start``. A late event updates its own minute and all later minutes in the same hour.
    """
    events = with_watermark(job, job.read(source, BEHAVIOR_LINES), wait)
    minute = floor_time("ts", MINUTE)
    # Each event updates two state rows: one per slot, tracking the first minute in which the slot was set, and
    # one per minute, so that minutes with no new slots are still reported.
    slot_key = F.struct(
        F.lit(True).alias("is_slot"),
        bitmap_slot(F.col("user_id"), bits, seed).alias("id"),
    )
    minute_key = F.struct(
        F.lit(False).alias("is_slot"), F.unix_micros(minute).alias("id")
    )
    first_seen = (
        events.select("ts", F.inline(F.array(slot_key, minute_key)))
        .groupBy(F.window("ts", interval(HOUR)), "is_slot", "id")
        .agg(F.min(minute).alias("minute_start"))
        .select(
            F.col("window.end").alias("window_end"), "is_slot", "id", "minute_start"
        )
    )
    state_key = ["window_end", "is_slot", "id"]

    def to_slot_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "window_end",
            "minute_start",
            (sign * F.col("is_slot").cast("long")).alias("new_slots"),
        )

    def upsert_counts(batch: MicroBatch) -> None:
        deltas = to_slot_deltas(batch.rows, 1)
        if (
            previous_state := batch.recall("first_seen", batch.rows.select(*state_key))
        ) is not None:
            deltas = deltas.union(to_slot_deltas(previous_state, -1))
        minute_counts = batch.with_carried("minutes", deltas).groupBy(
            "window_end", "minute_start"
        )
        minute_counts = materialize(
            minute_counts.agg(F.sum("new_slots").alias("new_slots"))
        )

        affected = minute_counts.join(
            batch.rows.select("window_end").distinct(), "window_end", "left_semi"
        )
        running_total = F.sum("new_slots").over(
            Window.partitionBy("window_end").orderBy("minute_start")
        )
        batch.emit(
            "visitors",
            affected.select("window_end", "minute_start", running_total.alias("uv")),
            key=["minute_start"],
        )
        is_open = F.col("window_end") > batch.watermark
        batch.carry("minutes", minute_counts.filter(is_open))
        batch.revise("first_seen", batch.rows, state_key, keep=is_open)

    job.run(first_seen, upsert_counts, mode="update")


def estimated_visitors(
    job: Job, source: Source, *, wait: timedelta = ZERO, size: timedelta = HOUR
) -> None:
    """Read typed events and upsert page views and estimated viewers into ``visitors``, keyed by ``window_start``.

    State per window is one counter and one fixed-size HyperLogLog sketch.
    """
    events = job.read(source, BEHAVIOR_EVENTS).withColumn(
        "clock", clamp_event_time("ts")
    )
    view_events = with_watermark(
        job,
        events,
        wait,
        keep=is_behavior(VIEW) & F.col("user_id").isNotNull(),
        column="clock",
    )
    counts = view_events.groupBy(
        F.window("clock", interval(size)), floor_time("ts", size).alias("window_start")
    ).agg(
        F.count("*").alias("pv"),
        F.hll_sketch_estimate(visitor_sketch()).alias("uv_estimate"),
    )
    job.upsert("visitors", counts.drop("window"), key=["window_start"])


def page_views_on_time(job: Job, source: Source, *, size: timedelta = HOUR) -> None:
    """Append a window's page view count to ``on_time`` as soon as a view for a later window arrives.

    Emitted counts are final. Late views are routed to the ``late_views`` table.
    """

    def process_batch(batch: MicroBatch, arrivals: ArrivalBatch) -> None:
        window_start = floor_time("ts", size)
        is_late = F.coalesce(
            F.col("clock") >= add_duration(window_start, size), F.lit(False)
        )
        flagged = materialize(
            arrivals.rows.select(
                "seq", "user_id", "item_id", "ts", is_late.alias("is_late")
            )
        )
        batch.emit("late_views", flagged.filter("is_late").drop("is_late"))

        counts = (
            batch.with_carried(
                "open_window",
                reports.count_page_views(flagged.filter(~F.col("is_late")), size),
            )
            .groupBy("window_start", "window_end")
            .agg(F.sum("pv").alias("pv"))
        )
        is_closed = F.col("window_end") <= arrivals.after
        batch.emit("on_time", counts.filter(is_closed))
        batch.carry("open_window", counts.filter(~is_closed))

    view_events = (
        job.read(source, BEHAVIOR_LINES, positions=True)
        .filter(is_behavior(VIEW))
        .drop("category_id", "behavior")
    )
    run_in_arrival_order(job, view_events, process_batch)
