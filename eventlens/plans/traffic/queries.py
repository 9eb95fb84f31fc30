"""Entry points that run traffic queries against a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.holdout import DEFAULT_CUTOFF, save_quality_metrics
from eventlens.plans.traffic import forecast, live, reports, summaries
from eventlens.plans.traffic.hourly_table import HourlyTraffic
from eventlens.scratch import new_scratch_path
from eventlens.sinks.editions import publish_version
from eventlens.sinks.partitioned import overwrite_date_partitions
from eventlens.sources.feeds import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from eventlens.sources.warehouse import read_decoded_feed, table_location, stored
from eventlens.streaming.replay import replay, run_once


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour lines and count page views per hour."""
    return replay(spark, data_dir, live.page_views, BEHAVIOR_LINES).rows("page_views")


def page_views_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour lines and count page views in ten-minute windows sliding every five seconds."""
    return replay(spark, data_dir, live.sliding_page_views, BEHAVIOR_LINES).rows(
        "page_views"
    )


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour lines and count exact unique visitors per hour."""
    return replay(spark, data_dir, live.unique_visitors, BEHAVIOR_LINES).rows(
        "visitors"
    )


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour lines and count hourly visitors with a fixed-size bitmap."""
    job = replay(
        spark, data_dir, live.unique_visitors_bitmap, BEHAVIOR_LINES, drain=False
    )
    return job.table("visitors").current(["window_end"])


def unique_visitors_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour lines and compute each hour's cumulative bitmap count per minute."""
    job = replay(spark, data_dir, live.running_visitors, BEHAVIOR_LINES, drain=False)
    return job.table("visitors").current(["minute_start"])


def unique_visitors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored behaviour events and estimate hourly unique visitors in constant memory."""
    job = replay(spark, data_dir, live.estimated_visitors, BEHAVIOR_EVENTS, drain=False)
    return job.table("visitors").current(["window_start"])


def page_views_on_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour lines and count on-time and late page views per hour."""
    job = run_once(
        spark, live.page_views_on_time, table_location(data_dir, BEHAVIOR_LINES)
    )
    return reports.combine_on_time_and_late_views(
        job.rows("on_time"), job.rows("late_views")
    )


def hourly_traffic_merge(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build the hourly traffic table from historical events, then merge the new behaviour lines into it."""
    table = HourlyTraffic(
        spark, output_path or new_scratch_path(spark, "hourly-traffic")
    )
    table.merge(stored(spark, data_dir, BEHAVIOR_EVENTS), BEHAVIOR_EVENTS.name)
    table.merge(read_decoded_feed(spark, data_dir, BEHAVIOR_LINES), BEHAVIOR_LINES.name)
    return table.read()


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors by hour, day and week."""
    return reports.traffic_rollup(stored(spark, data_dir, BEHAVIOR_EVENTS))


def page_views_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views in ten-minute windows sliding every five seconds."""
    return reports.page_views_sliding(stored(spark, data_dir, BEHAVIOR_EVENTS))


def unique_visitors_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors in one-hour windows sliding every five minutes."""
    return reports.unique_visitors_sliding(stored(spark, data_dir, BEHAVIOR_EVENTS))


def bitmap_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five bitmap sizes against the exact visitor count to find the smallest with acceptable error."""
    return reports.bitmap_size_audit(stored(spark, data_dir, BEHAVIOR_EVENTS))


def category_reach_summaries(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Write a visitor sketch per category and hour, then estimate daily and three-day reach from the sketches."""
    behavior = stored(spark, data_dir, BEHAVIOR_EVENTS)
    path = sketch_path or new_scratch_path(spark, "category-sketches")
    sketches = overwrite_date_partitions(
        summaries.category_sketches(behavior), path, "window_start", behavior
    )
    return summaries.category_reach(sketches)


def new_visitors_filter(
    spark: SparkSession, data_dir: str, filter_path: str | None = None
) -> DataFrame:
    """Write a Bloom filter of historical users, then use it to find first-time visitors in the behaviour lines."""
    bloom_filter = summaries.known_users(stored(spark, data_dir, BEHAVIOR_EVENTS))
    path = publish_version(
        spark,
        filter_path or new_scratch_path(spark, "known-users"),
        bloom_filter.write.parquet,
    )
    return summaries.new_visitors(
        read_decoded_feed(spark, data_dir, BEHAVIOR_LINES), spark.read.parquet(path)
    )


def category_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    half_life: timedelta = forecast.HALF_LIFE,
) -> DataFrame:
    """Forecast each category's views for the 24 hours from the cutoff, and save the holdout error metrics."""
    hourly = forecast.hourly_views(stored(spark, data_dir, BEHAVIOR_EVENTS), cutoff)
    predictions = forecast.next_day(hourly, cutoff, half_life)
    save_quality_metrics(
        forecast.quality(predictions, hourly),
        model_dir or new_scratch_path(spark, "forecast"),
    )
    return predictions.drop("hour")
