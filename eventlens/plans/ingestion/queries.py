"""Entry points that run ingestion jobs and data quality checks on a data directory."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.ingestion import live, loading, repair, reports
from eventlens.plans.ingestion.loading import LoadedTables
from eventlens.plans.waits import WATERMARK_DELAY_BY_TABLE
from eventlens.scratch import new_scratch_path
from eventlens.sources import feeds
from eventlens.sources.locations import TextFolder
from eventlens.sources.warehouse import read_decoded_feed, table_location, stored
from eventlens.streaming.replay import run_once

_log = logging.getLogger(__name__)

_DELIVERY = "full"


def ingest_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour lines into a typed table partitioned by date, quarantining invalid lines."""
    feed = feeds.BEHAVIOR_LINES
    job = run_once(
        spark, live.ingest, table_location(data_dir, feed), feed=feed, drain=False
    )
    schema = read_decoded_feed(spark, data_dir, feed).schema.add("event_date", "date")
    return spark.read.schema(schema).parquet(str(job.table("events").path))


def ingest_access_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the access log into a typed table partitioned by date, quarantining invalid lines."""
    return (
        _load_feeds(spark, data_dir, [feeds.ACCESS_LINES], output)
        .events(feeds.ACCESS_LINES)
        .drop("repaired_line")
    )


def ingest_csv_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ad click, login, order and receipt logs into separate tables, and return their union."""
    csv_feeds = [
        feeds.AD_CLICK_LINES,
        feeds.LOGIN_LINES,
        feeds.ORDER_LINES,
        feeds.RECEIPT_LINES,
    ]
    tables = _load_feeds(spark, data_dir, csv_feeds, output)
    events = reports.union_tables(
        {feed.name: tables.events(feed) for feed in csv_feeds}
    )
    common_columns = ["feed", "seq", "ts"]
    return events.select(
        *common_columns,
        *events.drop(*common_columns, "repaired_line", "event_date").columns,
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of all feeds in one table, with the rejection reason."""
    tables = LoadedTables(spark, output or new_scratch_path(spark, "load"))
    tables.set_aside(_read_raw_feeds(spark, data_dir, feeds.LINE_FEEDS), _DELIVERY)
    return tables.quarantined().drop("delivery")


def quarantine_repair_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV feeds, repair and replay quarantined lines, and return each line's status."""
    tables = _load_feeds(spark, data_dir, feeds.COMMA_FEEDS, output)
    repair.replay_quarantine(tables)
    return repair.get_line_statuses(tables)


def publish_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored behaviour events as text records to a file-backed topic, and consume it from the beginning."""
    scratch_dir = new_scratch_path(spark, "behavior-topic")
    topic = TextFolder(f"{scratch_dir}/topic")
    result = loading.publish_behavior(
        stored(spark, data_dir, feeds.BEHAVIOR_EVENTS),
        topic,
        f"{scratch_dir}/held-back",
    )
    _log.info("published %d records and held back %d, under %s", *result, scratch_dir)
    return topic.values(spark)


def behavior_resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored behaviour events through the deduplication job."""
    return run_once(
        spark,
        live.resend_filter,
        table_location(data_dir, feeds.BEHAVIOR_EVENTS),
        drain=False,
    ).rows("events")


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all six raw feeds and count total, invalid and late lines per feed and minute."""
    job = run_once(
        spark,
        live.feed_health,
        *(table_location(data_dir, feed) for feed in feeds.LINE_FEEDS),
        drain=False,
    )
    return job.table("health").current(reports.HEALTH_KEY)


def history_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and duplicate records in each history table."""
    return reports.quality_audit(_read_history_tables(spark, data_dir))


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each feed arrived, compared with its watermark delay."""
    return reports.disorder_profile(
        _read_history_tables(spark, data_dir), WATERMARK_DELAY_BY_TABLE
    )


def _read_history_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table.name: stored(spark, data_dir, table) for table in feeds.HISTORY_TABLES
    }


def _read_raw_feeds(
    spark: SparkSession, data_dir: str, raw_feeds: Iterable[feeds.Feed]
) -> dict[feeds.Feed, DataFrame]:
    return {feed: stored(spark, data_dir, feed) for feed in raw_feeds}


def _load_feeds(
    spark: SparkSession,
    data_dir: str,
    raw_feeds: Iterable[feeds.Feed],
    output: str | None,
) -> LoadedTables:
    tables = LoadedTables(spark, output or new_scratch_path(spark, "load"))
    tables.load(_read_raw_feeds(spark, data_dir, raw_feeds), _DELIVERY)
    return tables
