"""Order queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.orders import live, reports
from eventlens.scratch import new_scratch_path
from eventlens.sinks.partitioned import overwrite_date_partitions
from eventlens.sources.feeds import ORDER_EVENTS, ORDER_LINES
from eventlens.sources.warehouse import table_location, stored
from eventlens.streaming.replay import replay, run_once


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order log and classify orders as paid within 15 minutes or timed out."""
    return replay(spark, data_dir, live.order_timeouts, ORDER_LINES).rows(
        "paid", "timed_out"
    )


def order_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored order events and upsert each order's current state into a table."""
    job = run_once(
        spark, live.order_states, table_location(data_dir, ORDER_EVENTS), drain=False
    )
    return job.table("orders").current(["order_id"])


def order_timeout_backfill(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Backfill each create event's payment status (15-minute deadline) into a date-partitioned table."""
    order_events = stored(spark, data_dir, ORDER_EVENTS)
    return overwrite_date_partitions(
        reports.payment_status(order_events),
        output_path or new_scratch_path(spark, "order-timeouts"),
        "create_ts",
        order_events,
    )


def order_timeout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly order timeout rates and payment latency."""
    return reports.timeout_rates(stored(spark, data_dir, ORDER_EVENTS))


def pay_wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily payment latency percentiles, including late payments."""
    return reports.pay_wait_quantiles(stored(spark, data_dir, ORDER_EVENTS))


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return reports.backlog(stored(spark, data_dir, ORDER_EVENTS))


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with out-of-sequence events, duplicate charges or a transaction shared with another order."""
    return reports.detect_anomalies(stored(spark, data_dir, ORDER_EVENTS))
