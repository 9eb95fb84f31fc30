"""Batch jobs that load raw lines into typed tables and publish typed records as raw lines."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import SECOND, period_number, utc_date
from eventlens.plans.ingestion.reports import rejected_lines
from eventlens.sinks.partitioned import PartitionedTable
from eventlens.sources.feeds import Feed
from eventlens.sources.locations import Topic

_QUARANTINE_SCHEMA = (
    "seq bigint, line string, reason string, feed string, delivery string"
)
# Appended to a delivery's name for the partitions that hold its repaired lines.
_REPAIRED_SUFFIX = "~repaired"


class InvalidLineError(ValueError):
    """Raised when a strict load encounters a line that cannot be decoded."""


class PublishResult(NamedTuple):
    published: int
    held_back: int


class LoadedTables:
    """A directory with a typed table per feed, partitioned by event date, and a ``quarantine`` partitioned by feed.

    All tables are subpartitioned by delivery. Reloading a delivery overwrites all its partitions, even if its
    event dates have changed, while late lines in a subsequent delivery are added to their event date.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._quarantine = PartitionedTable(
            spark, f"{base_dir}/quarantine", "feed", "delivery"
        )

    def load(
        self,
        lines_by_feed: Mapping[Feed, DataFrame],
        delivery: str,
        strict: bool = False,
    ) -> None:
        """Decode and load a delivery. With ``strict``, an invalid line raises ``InvalidLineError`` before any write."""
        if not delivery or delivery.endswith(_REPAIRED_SUFFIX):
            raise ValueError(
                f"a delivery needs a name that does not end in {_REPAIRED_SUFFIX}"
            )
        if strict and (invalid := rejected_lines(lines_by_feed).first()):
            raise InvalidLineError(
                f"{invalid.feed} line {invalid.seq} ({invalid.reason}): {invalid.line!r}"
            )
        self.set_aside(
            {
                feed: raw.limit(0) if strict else raw
                for feed, raw in lines_by_feed.items()
            },
            delivery,
        )
        for feed, raw in lines_by_feed.items():
            self._table(feed).replace(
                _decode_with_partition_columns(feed, raw, delivery),
                lambda _, name: _strip_repaired_suffix(name) == delivery,
            )

    def set_aside(self, lines_by_feed: Mapping[Feed, DataFrame], delivery: str) -> None:
        """Quarantine a delivery's invalid lines, overwriting its existing quarantine partitions for these feeds."""
        rejects = (
            rejected_lines(lines_by_feed)
            .withColumn("delivery", F.lit(delivery))
            .hint("rebalance", "feed")
        )
        target_partitions = {(feed.name, delivery) for feed in lines_by_feed}
        self._quarantine.replace(
            rejects, lambda *partition: partition in target_partitions
        )

    def add_repaired(self, feed: Feed, events: DataFrame) -> None:
        """Write events that have a ``repaired_line`` to the repaired partitions of their ``delivery``."""
        partition_columns = {
            "event_date": utc_date("ts"),
            "delivery": F.concat("delivery", F.lit(_REPAIRED_SUFFIX)),
        }
        self._table(feed).replace(events.withColumns(partition_columns))

    def release(self, lines: DataFrame) -> None:
        """Delete the lines with the given ``feed, delivery, seq`` from the quarantine table."""
        partitions = lines.select("feed", "delivery").distinct()
        partition_rows = self.quarantined().join(
            partitions, partitions.columns, "left_semi"
        )
        target_partitions = set(map(tuple, partitions.collect()))
        remaining_rows = partition_rows.join(
            lines, ["feed", "delivery", "seq"], "left_anti"
        )
        self._quarantine.replace(
            remaining_rows, lambda *partition: partition in target_partitions
        )

    def recover(self) -> None:
        """Complete an interrupted write to the quarantine table."""
        self._quarantine.recover()

    def events(self, feed: Feed) -> DataFrame:
        """Read a feed's typed rows from all deliveries, with ``event_date`` and a nullable ``repaired_line``."""
        schema = _decode_with_partition_columns(
            feed, self._spark.createDataFrame([], feed.schema), ""
        ).schema
        return self._table(feed).read(schema).drop("delivery")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read(_QUARANTINE_SCHEMA).select(
            "feed", "seq", "line", "reason", "delivery"
        )

    def _table(self, feed: Feed) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self._folder}/{feed.name}", "event_date", "delivery"
        )


def publish_behavior(
    behavior: DataFrame, topic: Topic, rejected_path: str
) -> PublishResult:
    """Publish behaviour events to a topic in the line format that the streaming jobs read.

    Rows that would not round-trip through that format are written to a new table at ``rejected_path``
    instead, with the rejection reason. A record that cannot be delivered fails the job.
    """
    id_columns = ["user_id", "item_id", "category_id"]
    has_nulls = F.array_contains(F.array(*map(F.isnull, [*id_columns, "ts"])), True)
    reason = F.when(has_nulls, "missing_value").when(
        F.col("behavior").rlike(r"[,\r\n]"), "separator_in_text"
    )
    validated = behavior.withColumn("reason", reason)
    line = F.concat_ws(
        ",", *id_columns, F.coalesce("behavior", F.lit("")), period_number("ts", SECOND)
    )

    rejected_metrics = Observation()
    published_metrics = Observation()
    row_count = F.count("*").alias("rows")
    validated.filter(F.col("reason").isNotNull()).observe(
        rejected_metrics, row_count
    ).write.parquet(rejected_path)
    topic.publish(
        validated.filter(F.col("reason").isNull())
        .select(line.alias("value"))
        .observe(published_metrics, row_count)
    )
    return PublishResult(published_metrics.get["rows"], rejected_metrics.get["rows"])


def _decode_with_partition_columns(
    feed: Feed, lines: DataFrame, delivery: str
) -> DataFrame:
    extra_columns = {
        "repaired_line": F.lit(None).cast("string"),
        "event_date": utc_date("ts"),
        "delivery": F.lit(delivery),
    }
    return feed.events(lines).withColumns(extra_columns)


def _strip_repaired_suffix(partition: str) -> str:
    return partition.removesuffix(_REPAIRED_SUFFIX)
