"""HyperLogLog sketches and Bloom filters that answer visitor queries without rescanning the events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import HOUR, floor_time, utc_date
from eventlens.operators.bitmaps import filter_definitely_absent, build_bloom_filter
from eventlens.plans.behavior import views

# 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def visitor_sketch() -> Column:
    """Aggregate a group's ``user_id`` values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg("user_id", _SKETCH_PRECISION)


def category_sketches(behavior: DataFrame) -> DataFrame:
    """Build a sketch of viewers per category and hour, returning ``category_id, window_start, sketch``."""
    hour = floor_time("ts", HOUR).alias("window_start")
    return (
        views(behavior, "user_id", "category_id")
        .groupBy("category_id", hour)
        .agg(visitor_sketch().alias("sketch"))
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each category's distinct viewers per date and over the three-day window ending on that date."""
    daily_sketches = sketches.groupBy(
        "category_id", utc_date("window_start").alias("viewed_on")
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    same_day_reach = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_later", F.explode(F.lit([0, 1, 2])))
        .groupBy(
            "category_id", F.date_add("viewed_on", "days_later").alias("event_date")
        )
        .agg(
            F.max(same_day_reach).alias("day_reach"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("three_day_reach"),
        )
        .filter(F.col("day_reach").isNotNull())
    )


def known_users(behavior: DataFrame) -> DataFrame:
    """Build a Bloom filter of every ``user_id`` in the events."""
    return build_bloom_filter(behavior, "user_id")


def new_visitors(behavior: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``user_id, first_ts`` for new users. Known users never appear; false positives drop a few new ones."""
    visitors = (
        drop_null_rows(behavior, "user_id")
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_ts"))
    )
    return filter_definitely_absent(visitors, "user_id", bloom_filter)
