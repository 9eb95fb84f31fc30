"""Reports over decoded access-log rows with columns ``seq, ip, ts, method, url``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import (
    is_non_empty,
    is_static_file,
    strip_query_and_fragment,
)
from eventlens.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    ZERO,
    floor_time,
)
from eventlens.operators.graphs import page_rank
from eventlens.operators.ranking import top
from eventlens.operators.sliding import SlidingWindow
from eventlens.operators.timeline import add_rolling_sums, with_neighbours
from eventlens.plans.behavior import VISIT_GAP
from eventlens.scratch import materialize

HOT_URL_WINDOWS = SlidingWindow(size=10 * MINUTE, slide=5 * SECOND)
HOT_URL_COUNT = 5


def hot_urls(
    requests: DataFrame,
    windows: SlidingWindow = HOT_URL_WINDOWS,
    n: int = HOT_URL_COUNT,
) -> DataFrame:
    """Return ``window_end, rank, url, cnt`` for each window's most-requested URLs. URLs are not normalized."""
    return windows.ranking(materialize(windows.spans(requests, ["url"])), "url", n)


def hot_pages(requests: DataFrame, n: int = HOT_URL_COUNT) -> DataFrame:
    """Return each hour's top pages by GET request count, with their distinct IP address counts."""
    counts = (
        _filter_page_requests(requests.filter(F.col("method") == "GET"))
        .groupBy(floor_time("ts", HOUR).alias("window_start"), "page")
        .agg(F.count("*").alias("cnt"), F.count_distinct("ip").alias("addresses"))
    )
    top_pages = top(counts, ["window_start"], [F.desc("cnt"), "page"], n)
    return top_pages.select("window_start", "rank", "page", "cnt", "addresses")


def request_floods(
    requests: DataFrame, max_requests: int = 50, period: timedelta = MINUTE
) -> DataFrame:
    """Summarize, per IP address and hour, requests over the rate limit of ``max_requests`` per trailing ``period``."""
    counts_by_ts = requests.filter(is_non_empty("ip")).groupBy("ip", "ts").count()
    rolling_counts = add_rolling_sums(
        counts_by_ts, ["ip"], period - MICROSECOND, ZERO, load=F.col("count")
    )
    return (
        rolling_counts.filter(F.col("load") > max_requests)
        .groupBy(floor_time("ts", HOUR).alias("window_start"), "ip")
        .agg(
            F.sum("count").alias("excessive_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("load").alias("peak_load"),
        )
    )


def landing_pages(requests: DataFrame, session_gap: timedelta = VISIT_GAP) -> DataFrame:
    """Count session entries, exits and bounces (single-page sessions) per page."""
    navigation = with_neighbours(
        _navigation_events(requests), ["ip"], [], session_gap, previous=-1, following=1
    )
    is_entry = F.col("previous").isNull()
    is_exit = F.col("following").isNull()
    page_stats = navigation.groupBy("page").agg(
        F.count("*").alias("requests"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit).alias("bounces"),
    )
    return page_stats.withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def page_importance(
    requests: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    session_gap: timedelta = VISIT_GAP,
) -> DataFrame:
    """Run PageRank over visitors' page-to-page transitions, returning ``page, score``."""
    transitions = with_neighbours(
        _navigation_events(requests), ["ip"], ["page"], session_gap, following=1
    )
    edges = (
        transitions.filter(F.col("following.page") != F.col("page"))
        .groupBy(F.col("page").alias("source"), F.col("following.page").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "page")


def _filter_page_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("page", strip_query_and_fragment("url")).filter(
        ~is_static_file(F.col("page"))
    )


def _navigation_events(requests: DataFrame) -> DataFrame:
    return _filter_page_requests(requests.filter(is_non_empty("ip"))).select(
        "seq", "ip", "ts", "page"
    )
