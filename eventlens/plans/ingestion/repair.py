"""Repair common producer formatting errors in quarantined lines and reprocess them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.combine import union_all
from eventlens.plans.ingestion.loading import LoadedTables
from eventlens.plans.ingestion.reports import union_tables
from eventlens.scratch import materialize
from eventlens.sources.feeds import COMMA_FEEDS, LineFeed


def repaired(line: Column, feed: LineFeed) -> Column:
    """Strip double quotes, replace semicolons with commas, and truncate a millisecond timestamp to seconds."""
    prefix_pattern = rf"(?:[^,]*+,){{{len(feed.layout) - 1}}}"
    millis_pattern = r"[\x00-\x20]*+(\d{10})\d{3}[\x00-\x20]*+(?=,|\z)"
    return F.regexp_replace(
        F.translate(line, ';"', ","), f"^({prefix_pattern}){millis_pattern}", "$1$2"
    )


def replay_quarantine(
    tables: LoadedTables, feeds: Iterable[LineFeed] = COMMA_FEEDS
) -> None:
    """Move quarantined lines that are valid once ``repaired`` to their typed tables, leaving the rest unchanged.

    Lines are deleted from quarantine only after being written to dedicated partitions of their table. This makes replay
    idempotent: an interrupted or repeated run overwrites the same partitions, with no data loss or duplicates.
    """
    tables.recover()
    quarantined = tables.quarantined()
    repaired_keys = {}
    for feed in feeds:
        candidates = quarantined.filter(F.col("feed") == feed.name).withColumn(
            "line", repaired(F.col("line"), feed)
        )
        events = feed.events(
            candidates.withColumn("repaired_line", F.col("line")),
            keep=["delivery", "repaired_line"],
        )
        if not (events := materialize(events)).isEmpty():
            tables.add_repaired(feed, events)
            repaired_keys[feed.name] = events.select("delivery", "seq")
    if repaired_keys:
        tables.release(union_tables(repaired_keys))


def get_line_statuses(
    tables: LoadedTables, feeds: Iterable[LineFeed] = COMMA_FEEDS
) -> DataFrame:
    """Return ``feed, seq, status, ts, repaired_line`` per line, where status is loaded, repaired or quarantined."""
    events_by_feed = {feed.name: tables.events(feed) for feed in feeds}
    status = (
        F.when(F.col("repaired_line").isNull(), "loaded")
        .otherwise("repaired")
        .alias("status")
    )
    quarantined = (
        tables.quarantined()
        .filter(F.col("feed").isin(*events_by_feed))
        .withColumn("status", F.lit("quarantined"))
    )
    decoded = union_tables(events_by_feed).select(
        "feed", "seq", status, "ts", "repaired_line"
    )
    return union_all([decoded, quarantined.select("feed", "seq", "status")])
