"""The finance reconciliation ledger: three status tables that together cover every payment and receipt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.plans.payments.reports import (
    PAY_SIDE,
    RECEIPT_SIDE,
    STATUSES,
    reconcile,
    records,
)
from eventlens.scratch import materialize
from eventlens.sinks.editions import get_latest_version, publish_version


class UnbalancedLedgerError(RuntimeError):
    """Raised when the ledger does not contain every payment and receipt exactly once."""


def write_ledger(orders: DataFrame, receipts: DataFrame, ledger_dir: str) -> DataFrame:
    """Reconcile both logs into the tables ``<ledger_dir>/edition-<n>/<status>``, and return their rows.

    A late receipt moves a payment from one table to another, so all three must be updated together. Each run
    therefore writes a complete new version, which is published atomically and only if it passes the balance check.
    """
    spark = orders.sparkSession
    reconciled = materialize(reconcile(orders, receipts))

    def write_and_validate(staging_dir: str) -> None:
        for status in STATUSES:
            reconciled.filter(F.col("status") == status).write.parquet(
                f"{staging_dir}/{status}"
            )
        check_balance(_read_status_tables(spark, staging_dir), orders, receipts)

    return _read_status_tables(
        spark, publish_version(spark, ledger_dir, write_and_validate)
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the latest version of the ledger."""
    return _read_status_tables(spark, get_latest_version(spark, ledger_dir))


def check_balance(ledger: DataFrame, orders: DataFrame, receipts: DataFrame) -> None:
    """Validate each side's row count and ``seq`` checksum against the source logs, without shuffling records."""

    def to_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        checksum = F.xxhash64("seq").cast("decimal(19, 0)")
        return df.select("side", F.lit(sign).alias("sign"), checksum.alias("checksum"))

    unpivoted_sides = F.stack(
        F.lit(2), F.lit(PAY_SIDE), "pay_seq", F.lit(RECEIPT_SIDE), "receipt_seq"
    ).alias("side", "seq")
    entries = to_signed_checksums(
        drop_null_rows(ledger.select(unpivoted_sides), "seq"), 1
    ).union(to_signed_checksums(records(orders, receipts), -1))
    balance = entries.groupBy("side").agg(
        F.sum("sign").alias("surplus"),
        F.sum(F.col("sign") * F.col("checksum")).alias("drift"),
    )
    if mismatch := balance.filter("surplus != 0 or drift != 0").first():
        record_type = "payments" if mismatch.side == PAY_SIDE else "receipts"
        raise UnbalancedLedgerError(
            f"the ledger's {record_type} differ from the log's ({mismatch.surplus:+d} rows)"
        )


def _read_status_tables(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.parquet(*(f"{version_dir}/{status}" for status in STATUSES))
