"""Streaming jobs that ingest, deduplicate and monitor the feeds."""

from datetime import timedelta

from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import SECOND, seconds_between, utc_date
from eventlens.operators.copies import deduplicate_stream
from eventlens.plans.ingestion import reports
from eventlens.plans.ingestion.reports import HEALTH_KEY
from eventlens.plans.waits import HOT_ITEMS_WATERMARK_DELAY, WATERMARK_DELAY_BY_TABLE
from eventlens.scratch import materialize
from eventlens.sources.feeds import (
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LINE_FEEDS,
    LineFeed,
)
from eventlens.sources.locations import POSITION, Source, with_position
from eventlens.streaming.arrival import ArrivalBatch, run_in_arrival_order
from eventlens.streaming.event_time import with_row_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def ingest(job: Job, source: Source, *, feed: LineFeed = BEHAVIOR_LINES) -> None:
    """Append a feed's valid lines to the ``events`` table, partitioned by event date. Late data is never dropped."""
    events = job.read(source, feed)
    job.write_partitioned(
        "events", events.withColumn("event_date", utc_date("ts")), "event_date"
    )


def resend_filter(
    job: Job, source: Source, *, remember: timedelta | None = None
) -> None:
    """Deduplicate behaviour events, ignoring ``seq``, and append them to the ``events`` table.

    Deduplication state is retained indefinitely unless ``remember`` sets a watermark delay. Then the state
    stays bounded, and rows that lag the maximum event time by more than that delay are dropped.
    """
    events = drop_null_rows(job.read(source, BEHAVIOR_EVENTS), "ts").drop("seq")
    if remember is not None:
        events = with_row_watermark(job, events, remember)
    job.write("events", deduplicate_stream(events).drop("tick"), mode="update")


def consume_topic(
    job: Job,
    source: Source,
    *,
    feed: LineFeed = BEHAVIOR_LINES,
    late_after: timedelta = HOT_ITEMS_WATERMARK_DELAY,
) -> None:
    """Append each valid record of a topic once to ``records``, with its position and a late-arrival flag.

    Lag is measured within each topic partition, so reading one slowly does not make its records late.
    """

    def process_batch(batch: MicroBatch, arrival_batch: ArrivalBatch) -> None:
        lag_seconds = seconds_between("ts", F.greatest("own_clock", "ts"))
        flagged = arrival_batch.rows.withColumns(
            {
                "seconds_behind": lag_seconds,
                "is_late": lag_seconds > late_after / SECOND,
            }
        )
        batch.emit("records", flagged.drop("clock", "own_clock"))

    run_in_arrival_order(
        job, job.read(source, feed, positions=True).drop("seq"), process_batch
    )


def feed_health(
    job: Job,
    behavior: Source | None = None,
    ad_clicks: Source | None = None,
    logins: Source | None = None,
    orders: Source | None = None,
    receipts: Source | None = None,
    requests: Source | None = None,
) -> None:
    """Upsert total, invalid and late line counts into ``health``, keyed by ``feed, minute_start``.

    Each feed tracks its own event time and is reported with every batch, so an idle feed does not block the others.
    """
    feed_sources = zip(
        LINE_FEEDS,
        (behavior, ad_clicks, logins, orders, receipts, requests),
        strict=True,
    )
    lines_by_feed = {
        feed.name: feed.times(with_position(job.records(source, feed)), POSITION)
        for feed, source in feed_sources
        if source
    }
    if not lines_by_feed:
        raise ValueError("give the source of at least one feed")

    def process_batch(batch: MicroBatch, arrival_batch: ArrivalBatch) -> None:
        metrics = materialize(
            reports.aggregate_health_metrics(
                reports.line_health_metrics(
                    arrival_batch.rows, WATERMARK_DELAY_BY_TABLE
                )
            )
        )
        if (
            previous_metrics := batch.recall("minutes", metrics.select(*HEALTH_KEY))
        ) is not None:
            metrics = reports.aggregate_health_metrics(
                metrics.unionByName(previous_metrics)
            )
        batch.emit("health", metrics, HEALTH_KEY)
        batch.revise("minutes", metrics, HEALTH_KEY)

    run_in_arrival_order(
        job, reports.union_tables(lines_by_feed), process_batch, per=["feed"]
    )
