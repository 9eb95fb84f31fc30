"""Data quality checks on the feeds. Review these before relying on downstream reports."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import MINUTE, SECOND, ZERO, floor_time, seconds_between
from eventlens.operators.combine import union_all
from eventlens.operators.ranking import summarize_histogram
from eventlens.operators.running import with_prior_max_event_time
from eventlens.sources.feeds import ORDER_EVENTS, Feed

# Only payment and refund events have a transaction ID.
OPTIONAL_COLUMNS = {ORDER_EVENTS.name: ("tx_id",)}

HEALTH_KEY = ("feed", "minute_start")


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding a ``feed`` column with each row's source table name."""
    return union_all(
        table.select(F.lit(name).alias("feed"), "*") for name, table in tables.items()
    )


def rejected_lines(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return ``feed, seq, line, reason`` for every line that cannot be decoded."""
    return union_tables(
        {feed.name: feed.rejects(raw) for feed, raw in lines_by_feed.items()}
    )


def quality_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's total, null-timestamp, incomplete and duplicate row counts, and its time range."""

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        data_columns = [column for column in table.columns if column != "seq"]
        required_columns = [
            column
            for column in data_columns
            if column not in OPTIONAL_COLUMNS.get(name, ())
        ]
        conditions = {
            "total_rows": F.lit(True),
            "untimed_rows": F.col("ts").isNull(),
            "incomplete_rows": F.array_contains(
                F.array(*map(F.isnull, required_columns)), True
            ),
        }
        counts = {
            metric: F.when(condition, F.col("count"))
            for metric, condition in conditions.items()
        }
        counts["resent_rows"] = F.col("count") - 1
        record_counts = table.groupBy(*data_columns).count()
        return record_counts.agg(
            *(
                F.coalesce(F.sum(row_count), F.lit(0)).alias(metric)
                for metric, row_count in counts.items()
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    return union_tables(
        {name: audit_table(name, table) for name, table in tables.items()}
    )


def disorder_profile(
    tables: Mapping[str, DataFrame], watermark_delays: Mapping[str, timedelta]
) -> DataFrame:
    """Profile how far each table's rows lag the maximum event time seen so far, compared with its watermark delay."""
    event_times = {
        name: drop_null_rows(table, "ts").select(
            "seq",
            "ts",
            F.lit(watermark_delays.get(name, ZERO) // SECOND)
            .cast("bigint")
            .alias("delay_s"),
        )
        for name, table in tables.items()
    }
    lags = with_prior_max_event_time(union_tables(event_times), ["feed"]).withColumn(
        "lag", seconds_between("ts", F.greatest("clock", "ts"))
    )

    def count_rows_above(lag_threshold):
        return F.sum(F.when(F.col("lag") > lag_threshold, F.col("rows")).otherwise(0))

    profile = summarize_histogram(
        lags,
        ["feed", "delay_s"],
        "lag",
        {"p99_lag_s": 99},
        F.sum("rows").alias("timed_rows"),
        count_rows_above(0).alias("behind_rows"),
        count_rows_above(F.col("delay_s")).alias("beyond_delay_rows"),
        F.max("lag").alias("max_lag_s"),
    )
    return profile.select(
        "feed",
        "timed_rows",
        "delay_s",
        "behind_rows",
        "beyond_delay_rows",
        "p99_lag_s",
        "max_lag_s",
    )


def line_health_metrics(
    lines: DataFrame, watermark_delays: Mapping[str, timedelta]
) -> DataFrame:
    """Compute per-line input to ``aggregate_health_metrics`` from ``feed, ts, own_clock`` (null ``ts`` if invalid)."""
    max_event_time = F.greatest("own_clock", "ts", F.timestamp_seconds(F.lit(0)))
    lag = seconds_between("ts", max_event_time)
    allowed_lateness = F.coalesce(
        *(
            F.when(F.col("feed") == name, delay // SECOND)
            for name, delay in watermark_delays.items()
        ),
        F.lit(0),
    )
    return lines.select(
        "feed",
        floor_time(max_event_time, MINUTE).alias("minute_start"),
        F.lit(1).alias("line_count"),
        F.col("ts").isNull().cast("int").alias("invalid_lines"),
        F.when(lag > allowed_lateness, 1).otherwise(0).alias("late_lines"),
        lag.alias("max_lag_s"),
    )


def aggregate_health_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate total, invalid and late line counts and the maximum lag, per feed and minute of its max event time."""
    counts = (
        F.sum(name).alias(name)
        for name in ("line_count", "invalid_lines", "late_lines")
    )
    return metrics.groupBy(*HEALTH_KEY).agg(
        *counts, F.max("max_lag_s").alias("max_lag_s")
    )
