"""Payment jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.payments import live, reports
from eventlens.plans.payments.ledger import write_ledger
from eventlens.scratch import new_scratch_path
from eventlens.sources.feeds import ORDER_EVENTS, ORDER_LINES, RECEIPT_LINES, RECEIPTS
from eventlens.sources.warehouse import read_decoded_feed, stored
from eventlens.streaming.replay import replay


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order and receipt lines into one-to-one matches and the records left over."""
    return replay(
        spark, data_dir, live.reconciliation, ORDER_LINES, RECEIPT_LINES
    ).rows(*reports.STATUSES)


def payment_interval_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order and receipt lines into all pairs of one transaction within 30 seconds."""
    return replay(
        spark, data_dir, live.interval_match, ORDER_LINES, RECEIPT_LINES, drain=False
    ).rows("pairs")


def payment_interval_match_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of ``payment_interval_match_job`` in one batch run."""
    return reports.interval_match(
        read_decoded_feed(spark, data_dir, ORDER_LINES),
        read_decoded_feed(spark, data_dir, RECEIPT_LINES),
    )


def payment_reconciliation_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the full history one-to-one into three status tables, and check that they balance."""
    return write_ledger(
        *_read_orders_and_receipts(spark, data_dir),
        output or new_scratch_path(spark, "ledger")
    )


def unmatched_records_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with no match within five seconds, distinguishing delayed counterparts from missing ones."""
    return reports.explain_unmatched(*_read_orders_and_receipts(spark, data_dir))


def reconciliation_wait_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches at tolerances from one second to one hour, to help tune the match tolerance."""
    return reports.sweep_tolerances(*_read_orders_and_receipts(spark, data_dir))


def pay_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each payment channel's hourly match rate and receipt lag to help detect outages."""
    return reports.channel_health(*_read_orders_and_receipts(spark, data_dir))


def order_settlement_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its payment and receipt, and report its settlement status."""
    return reports.settlement_status(*_read_orders_and_receipts(spark, data_dir))


def _read_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stored(spark, data_dir, ORDER_EVENTS), stored(spark, data_dir, RECEIPTS)
