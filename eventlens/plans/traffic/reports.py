"""Page view and unique visitor aggregations over typed behaviour events."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.slots import BITMAP_BITS, SLOT_SEED, bitmap_slot
from eventlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    interval,
    week_start,
)
from eventlens.operators.bitmaps import bits_set
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.behavior import views

PAGE_VIEW_WINDOWS = SlidingWindow(size=10 * MINUTE, slide=5 * SECOND)
VISITOR_WINDOWS = SlidingWindow(size=HOUR, slide=5 * MINUTE)
AUDITED_BITMAP_SIZES = (1 << 6, 1 << 12, 1 << 20, 1 << 27, BITMAP_BITS)


def window_bounds() -> tuple[Column, Column]:
    return F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )


def count_page_views(events: DataFrame, size: timedelta) -> DataFrame:
    """Return ``window_start, window_end, pv`` per tumbling window. Supports streaming DataFrames."""
    counts = events.groupBy(F.window("ts", interval(size))).agg(
        F.count("*").alias("pv")
    )
    return counts.select(*window_bounds(), "pv")


def count_unique_visitors(events: DataFrame, size: timedelta) -> DataFrame:
    """Return ``window_start, window_end, uv`` per tumbling window. Supports streaming DataFrames.

    The first aggregation deduplicates users. Unlike streaming ``dropDuplicates``, it also deduplicates
    map-side, before the shuffle.
    """
    visitors = events.groupBy(F.window("ts", interval(size)), "user_id").count()
    return (
        visitors.groupBy("window")
        .agg(F.count("*").alias("uv"))
        .select(*window_bounds(), "uv")
    )


def count_bitmap_chunks(
    events: DataFrame, size: timedelta, bits: int, seed: int
) -> DataFrame:
    """Return ``window, piece, bits_set`` for each tumbling window's visitor bitmap. Supports streaming DataFrames."""
    return bits_set(
        events,
        [F.window("ts", interval(size))],
        bitmap_slot(F.col("user_id"), bits, seed),
    )


def sum_bitmap_chunks(chunks: DataFrame) -> DataFrame:
    return (
        chunks.groupBy("window")
        .agg(F.sum("bits_set").alias("uv"))
        .select(*window_bounds(), "uv")
    )


def page_views(behavior: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Count site-wide page views per tumbling window."""
    return count_page_views(views(behavior), size)


def unique_visitors(behavior: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Return the exact count of distinct users with a page view, per tumbling window."""
    return count_unique_visitors(views(behavior, "user_id"), size)


def unique_visitors_bitmap(
    behavior: DataFrame,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = SLOT_SEED,
) -> DataFrame:
    """Estimate distinct users per tumbling window with a bitmap, across all behaviour types. Never overcounts."""
    return sum_bitmap_chunks(
        count_bitmap_chunks(drop_null_rows(behavior, "user_id"), size, bits, seed)
    )


def combine_on_time_and_late_views(
    on_time: DataFrame, late_views: DataFrame, size: timedelta = HOUR
) -> DataFrame:
    """Combine the two outputs of ``live.page_views_on_time`` into ``on_time_pv`` and ``late_pv`` per window."""
    late_counts = count_page_views(late_views, size).withColumnRenamed("pv", "late_pv")
    on_time_counts = on_time.withColumnRenamed("pv", "on_time_pv")
    return on_time_counts.join(
        late_counts, ["window_start", "window_end"], "full"
    ).fillna(0)


def page_views_sliding(
    behavior: DataFrame, windows: SlidingWindow = PAGE_VIEW_WINDOWS
) -> DataFrame:
    """Count site-wide page views per sliding window."""
    return windows.totals(windows.spans(views(behavior), []), []).withColumnRenamed(
        "cnt", "pv"
    )


def unique_visitors_sliding(
    behavior: DataFrame, windows: SlidingWindow = VISITOR_WINDOWS
) -> DataFrame:
    """Return the exact count of distinct users with a page view, per sliding window."""
    spans = windows.distinct_spans(views(behavior, "user_id"), [], "user_id")
    return windows.totals(spans, []).withColumnRenamed("cnt", "uv")


def hourly_visitors(behavior: DataFrame) -> DataFrame:
    """Count page views per user and hour, returning ``window_start, user_id, pv``. Null user IDs are included."""
    hour = floor_time("ts", HOUR).alias("window_start")
    return views(behavior).groupBy(hour, "user_id").agg(F.count("*").alias("pv"))


def traffic_totals() -> tuple[Column, Column]:
    """Return the page view and unique visitor aggregate expressions for ``hourly_visitors`` rows."""
    return F.sum("pv").alias("pv"), F.count_distinct("user_id").alias("uv")


def traffic_rollup(behavior: DataFrame) -> DataFrame:
    """Count page views and exact unique visitors by hour, day and week in a single pass over the events."""
    hour = F.col("window_start")
    periods = F.stack(
        F.lit(3),
        F.lit("hour"),
        hour,
        F.lit("day"),
        floor_time(hour, DAY),
        F.lit("week"),
        week_start(hour),
    )
    visitors_by_period = hourly_visitors(behavior).select(
        periods.alias("grain", "period_start"), "user_id", "pv"
    )
    return visitors_by_period.groupBy("grain", "period_start").agg(*traffic_totals())


def bitmap_size_audit(
    behavior: DataFrame,
    bitmap_sizes: Sequence[int] = AUDITED_BITMAP_SIZES,
    seed: int = SLOT_SEED,
) -> DataFrame:
    """Compute the bitmap undercount against the exact visitor count, per hour and bitmap size."""
    hour = floor_time("ts", HOUR).alias("window_start")
    visitors = (
        drop_null_rows(behavior, "user_id", "ts").select(hour, "user_id").distinct()
    )
    # Hash once using the least common multiple of the sizes; the slot for each size is that value modulo the size.
    slots = visitors.select(
        "window_start",
        bitmap_slot(F.col("user_id"), math.lcm(*bitmap_sizes), seed).alias("slot"),
    )
    return (
        slots.withColumn(
            "bits", F.explode(F.lit(sorted(set(bitmap_sizes))).cast("array<bigint>"))
        )
        .groupBy("window_start", "bits")
        .agg(
            F.count_distinct(F.col("slot") % F.col("bits")).alias("bitmap_uv"),
            F.count("*").alias("exact_uv"),
        )
        .withColumn("undercount", F.col("exact_uv") - F.col("bitmap_uv"))
    )
