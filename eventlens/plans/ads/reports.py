"""Reports over typed ad clicks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import is_non_empty, unknown_if_empty
from eventlens.functions.times import HOUR, SECOND, floor_div, period_number, utc_date
from eventlens.operators.caps import ACCEPTED, WARNED, RateLimit, ResetPolicy
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.ranking import top
from eventlens.operators.sliding import SlidingWindow
from eventlens.operators.timeline import with_last_match
from eventlens.plans.behavior import BUY, is_behavior
from eventlens.scratch import materialize

CLICK_LIMIT = 100
USER_AD_KEY = ("user_id", "ad_id")
PROVINCE_WINDOWS = SlidingWindow(size=HOUR, slide=5 * SECOND)
ALL = "(all)"

_WINDOWS_PER_CHUNK = 4096


def click_cap(
    limit: int = CLICK_LIMIT, reset: ResetPolicy = ResetPolicy.ROLLING
) -> RateLimit:
    """Build the click-fraud rate limit on daily clicks per user and ad."""
    return RateLimit(USER_AD_KEY, limit, reset)


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    return drop_null_rows(clicks, *USER_AD_KEY, "ts")


def cap_clicks(
    clicks: DataFrame,
    limit: int = CLICK_LIMIT,
    reset: ResetPolicy = ResetPolicy.ROLLING,
) -> DataFrame:
    """Return the valid clicks, each labelled with its rate limit ``period_start`` and ``status``."""
    return click_cap(limit, reset).mark(filter_valid_clicks(clicks))


def accepted(labelled_clicks: DataFrame) -> DataFrame:
    return labelled_clicks.filter(F.col("status") == ACCEPTED)


def warnings(labelled_clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Return one blacklist warning for each period in which a user exceeded the limit for an ad."""
    message = F.format_string(
        f"user %d clicked ad %d more than {limit} times", *USER_AD_KEY
    )
    warned = labelled_clicks.filter(F.col("status") == WARNED)
    return warned.select(
        *USER_AD_KEY,
        "period_start",
        "seq",
        F.col("ts").alias("warned_ts"),
        message.alias("message"),
    )


def lifetime_blacklist(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Return the user-ad pairs with more than ``limit`` lifetime clicks, and the first click over the limit."""
    clicks = filter_valid_clicks(clicks)
    totals = clicks.groupBy(*USER_AD_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("total_clicks"),
    )
    blacklisted_clicks = join_skewed_lookup(
        clicks, materialize(totals.filter(F.col("total_clicks") > limit)), USER_AD_KEY
    )
    first_over_limit = top(
        blacklisted_clicks, USER_AD_KEY, ["ts", "seq"], limit + 1
    ).filter(F.col("rank") > limit)
    return first_over_limit.select(
        *USER_AD_KEY,
        "first_ts",
        F.col("seq").alias("warned_seq"),
        F.col("ts").alias("warned_ts"),
        "last_ts",
        "total_clicks",
        (F.col("total_clicks") - limit).alias("rejected_clicks"),
    )


def province_count_spans(
    labelled_clicks: DataFrame, windows: SlidingWindow
) -> DataFrame:
    return windows.spans(
        accepted(labelled_clicks).filter(is_non_empty("province")), ["province"]
    )


def province_ranking(
    labelled_clicks: DataFrame, windows: SlidingWindow = PROVINCE_WINDOWS
) -> DataFrame:
    """Rank all provinces in each window by accepted clicks, returning ``window_end, rank, province, cnt``."""
    return windows.ranking(
        province_count_spans(labelled_clicks, windows), "province", None
    )


def province_rank_history(
    labelled_clicks: DataFrame, windows: SlidingWindow = PROVINCE_WINDOWS
) -> DataFrame:
    """Collapse ``province_ranking`` into runs of consecutive windows in which a province has the same rank."""
    first_index, last_index = (
        period_number(column, windows.slide)
        for column in ("first_window_end", "last_window_end")
    )

    def merge_adjacent_runs(runs: DataFrame, partition_key: Column) -> DataFrame:
        run_window = Window.partitionBy("province", "rank", "part").orderBy(
            "first_window_end"
        )
        with_run_id = runs.withColumn("part", partition_key).withColumn(
            "run", last_index - F.sum(last_index - first_index + 1).over(run_window)
        )
        return with_run_id.groupBy("province", "rank", "part", "run").agg(
            F.min("first_window_end").alias("first_window_end"),
            F.max("last_window_end").alias("last_window_end"),
            F.max("peak_cnt").alias("peak_cnt"),
        )

    # Merge runs within each time chunk first; only runs at a chunk boundary are then merged across chunks.
    columns = ["province", "first_window_end", "last_window_end", "rank", "peak_cnt"]
    single_window_runs = province_ranking(labelled_clicks, windows).select(
        "province", "window_end", "window_end", "rank", "cnt"
    )
    is_interior = floor_div(first_index - 1, _WINDOWS_PER_CHUNK) == floor_div(
        last_index + 1, _WINDOWS_PER_CHUNK
    )
    chunk_runs = merge_adjacent_runs(
        single_window_runs.toDF(*columns), floor_div(first_index, _WINDOWS_PER_CHUNK)
    )
    return merge_adjacent_runs(chunk_runs, F.when(is_interior, first_index)).select(
        *columns
    )


def daily_billing(labelled_clicks: DataFrame) -> DataFrame:
    """Count billable and rejected clicks, and the distinct users for each, per ad and date."""
    is_billable = F.col("status") == ACCEPTED
    user_counts = labelled_clicks.groupBy(
        utc_date("ts").alias("event_date"), *USER_AD_KEY
    ).agg(
        F.count_if(is_billable).alias("billable"),
        F.count_if(~is_billable).alias("rejected"),
    )
    return user_counts.groupBy("event_date", "ad_id").agg(
        F.sum("billable").alias("billable_clicks"),
        F.sum("rejected").alias("rejected_clicks"),
        F.count_if(F.col("billable") > 0).alias("billed_users"),
        F.count_if(F.col("rejected") > 0).alias("blocked_users"),
    )


def geo_rollup(clicks: DataFrame) -> DataFrame:
    """Count daily clicks and distinct users by city, by province and in total, before rate limiting."""
    geo_columns = [unknown_if_empty(name).alias(name) for name in ("province", "city")]
    user_counts = (
        drop_null_rows(clicks, "ts")
        .groupBy(utc_date("ts").alias("event_date"), *geo_columns, "user_id")
        .count()
    )
    levels = ["event_date", "province", "city"]
    grain = (
        F.when(F.grouping("province") == 1, "total")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    rollup = user_counts.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        grain.alias("grain"),
        F.sum("count").alias("click_count"),
        F.count_distinct("user_id").alias("reach"),
    )
    labelled = rollup.fillna(ALL, ["province", "city"])
    return labelled.select(
        "event_date", "grain", "province", "city", "click_count", "reach"
    )


def purchase_attribution(
    clicks: DataFrame, behavior: DataFrame, within: timedelta = HOUR
) -> DataFrame:
    """Count clicks, purchases and buyers per ad, using last-click attribution with a lookback of ``within``."""
    clicks = filter_valid_clicks(clicks)
    purchases = drop_null_rows(
        behavior.filter(is_behavior(BUY)), "user_id", "ts"
    ).select("user_id", "ts")
    attributed = (
        with_last_match(
            purchases,
            clicks.select("user_id", "ts", "seq", "ad_id"),
            ["user_id"],
            within,
        )
        .groupBy(F.col("match.ad_id").alias("ad_id"))
        .agg(
            F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")
        )
    )
    click_counts = clicks.groupBy("ad_id").agg(F.count("*").alias("click_count"))
    return click_counts.join(attributed, "ad_id", "left").fillna(
        0, ["purchases", "buyers"]
    )
