"""Entry points that run access-log queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.web import live, reports
from eventlens.scratch import new_scratch_path
from eventlens.sinks.partitioned import overwrite_date_partitions
from eventlens.sources.feeds import ACCESS_LINES
from eventlens.sources.warehouse import read_decoded_feed, table_location
from eventlens.streaming.replay import run_once


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and rank the top five URLs per ten-minute window, with one minute of allowed lateness."""
    job = run_once(spark, live.hot_urls, table_location(data_dir, ACCESS_LINES))
    return job.table("ranking").current(live.RANKING_KEY)


def late_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and return the requests that arrived too late for the URL ranking."""
    return run_once(
        spark, live.late_requests, table_location(data_dir, ACCESS_LINES), drain=False
    ).rows("late_requests")


def hot_urls_backfill(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Backfill the five-second URL ranking into a date-partitioned table, including all late requests."""
    requests = read_decoded_feed(spark, data_dir, ACCESS_LINES)
    output_path = output_path or new_scratch_path(spark, "hot-urls")
    return overwrite_date_partitions(
        reports.hot_urls(requests),
        output_path,
        "window_end",
        requests,
        reports.HOT_URL_WINDOWS.size,
    )


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five pages per hour, ignoring query strings and static files."""
    return reports.hot_pages(read_decoded_feed(spark, data_dir, ACCESS_LINES))


def request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses that sent more than 50 requests within a minute."""
    return reports.request_floods(read_decoded_feed(spark, data_dir, ACCESS_LINES))


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and bounces for every page."""
    return reports.landing_pages(read_decoded_feed(spark, data_dir, ACCESS_LINES))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by running PageRank on the visitor navigation graph."""
    return reports.page_importance(read_decoded_feed(spark, data_dir, ACCESS_LINES))
