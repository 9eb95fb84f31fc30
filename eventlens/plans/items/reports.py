"""Item rankings over typed behaviour events. Ties are always broken by ascending id."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, MINUTE, floor_time, add_duration, utc_date
from eventlens.operators.hot_keys import split_hot_keys
from eventlens.operators.ranking import top
from eventlens.operators.sliding import SlidingWindow
from eventlens.operators.timeline import with_neighbours
from eventlens.plans.behavior import VISIT_GAP, views
from eventlens.scratch import materialize

HOT_ITEM_WINDOWS = SlidingWindow(size=HOUR, slide=5 * MINUTE)
HOT_ITEM_COUNT = 3


def hot_items(
    behavior: DataFrame,
    windows: SlidingWindow = HOT_ITEM_WINDOWS,
    n: int = HOT_ITEM_COUNT,
) -> DataFrame:
    """Return the ``n`` most-viewed items per sliding window as ``window_end, rank, item_id, cnt``."""
    spans = windows.spans(views(behavior, "item_id"), ["item_id"])
    return windows.ranking(materialize(spans), "item_id", n)


def hot_items_by_viewers(
    behavior: DataFrame,
    windows: SlidingWindow = HOT_ITEM_WINDOWS,
    n: int = HOT_ITEM_COUNT,
) -> DataFrame:
    """Rank items like ``hot_items``, but by distinct ``viewers`` so that page reloads cannot boost an item."""
    candidate_views = windows.without_long_tail(
        views(behavior, "user_id", "item_id"), "item_id", "user_id", n
    )
    spans = windows.distinct_spans(candidate_views, ["item_id"], "user_id")
    return windows.ranking(materialize(spans), "item_id", n).withColumnRenamed(
        "cnt", "viewers"
    )


def hot_items_by_category(behavior: DataFrame, n: int = HOT_ITEM_COUNT) -> DataFrame:
    """Return the ``n`` most-viewed items per hour and category, with their share of the category's views."""
    group_keys = ["window_start", "category_id"]
    counts = _count_hourly_views(behavior, "category_id", "item_id")
    totals = counts.groupBy(*group_keys).agg(F.sum("cnt").alias("all_views"))
    top_items = top(counts, group_keys, [F.desc("cnt"), "item_id"], n)
    view_share = (F.col("cnt") / F.col("all_views")).alias("view_share")
    return top_items.join(totals, group_keys).select(
        *group_keys, "rank", "item_id", "cnt", view_share
    )


def trending_items(behavior: DataFrame, n: int = 10) -> DataFrame:
    """Return each hour's top ``n`` items by increase in views over the previous clock hour."""
    item_window = Window.partitionBy("item_id").orderBy("window_start")
    has_previous_hour = F.lag("window_start").over(item_window) == add_duration(
        "window_start", -HOUR
    )
    trending = (
        _count_hourly_views(behavior, "item_id")
        .withColumn(
            "prev_cnt",
            F.when(has_previous_hour, F.lag("cnt").over(item_window)).otherwise(0),
        )
        .withColumn("gain", F.col("cnt") - F.col("prev_cnt"))
        .filter(F.col("gain") > 0)
    )
    top_items = top(trending, ["window_start"], [F.desc("gain"), "item_id"], n)
    return top_items.select(
        "window_start", "rank", "item_id", "cnt", "prev_cnt", "gain"
    )


def heavy_hitters(
    behavior: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find items with at least ``share`` of a day's views, using one frequent-items sketch per day.

    Counts are off by less than ``error`` of the day's views, and no item below ``share - error`` is
    reported. Memory use and shuffle size depend only on ``error``, not on item cardinality.
    """
    if not 0 < error < share:
        raise ValueError(f"need 0 < error < share, not {error} and {share}")
    # The sketch's error bound is 2.7 / num_counters of the total, here about a third of the allowed error.
    num_counters = math.ceil(8 / error)
    max_items = math.ceil(1 / (share - error))
    frequent_items = F.call_function(
        "approx_top_k", F.col("item_id"), F.lit(max_items), F.lit(num_counters)
    )
    daily_stats = (
        views(behavior, "item_id")
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("day_views"))
    )
    items = daily_stats.select(
        "event_date", F.inline("frequent").alias("item_id", "cnt_estimate"), "day_views"
    )
    return items.filter(
        F.col("cnt_estimate") >= F.col("day_views") * (share - error / 2)
    )


def next_viewed_items(
    behavior: DataFrame, n: int = 5, within: timedelta = VISIT_GAP
) -> DataFrame:
    """Return the top ``n`` other items viewed directly after each item, ranked by distinct users."""
    view_events = views(behavior, "user_id", "item_id").select(
        "seq", "user_id", "item_id", "ts"
    )
    regular_views, hot_key_views = split_hot_keys(view_events, "user_id")
    transitions = _item_transitions(regular_views, within, hot_keys=False).unionByName(
        _item_transitions(hot_key_views, within, hot_keys=True)
    )
    counts = transitions.groupBy("item_id", "next_item_id").agg(
        F.count("*").alias("user_count")
    )
    top_items = top(counts, ["item_id"], [F.desc("user_count"), "next_item_id"], n)
    return top_items.select("item_id", "rank", "next_item_id", "user_count")


def _item_transitions(
    view_events: DataFrame, within: timedelta, hot_keys: bool
) -> DataFrame:
    """Return each user's distinct transitions from one item to another."""
    with_next_view = with_neighbours(
        view_events, ["user_id"], ["item_id"], within, hot_keys=hot_keys, following=1
    )
    transitions = with_next_view.withColumn("next_item_id", F.col("following.item_id"))
    transition_keys = ["user_id", "item_id", "next_item_id"]
    # Sort-based deduplication uses less memory than the two hash tables that ``distinct`` would add to the task.
    return top(
        transitions.filter(F.col("next_item_id") != F.col("item_id")),
        transition_keys,
        ["ts"],
        1,
    ).select(*transition_keys)


def _count_hourly_views(behavior: DataFrame, *keys: str) -> DataFrame:
    hour = floor_time("ts", HOUR).alias("window_start")
    return views(behavior, *keys).groupBy(hour, *keys).agg(F.count("*").alias("cnt"))
