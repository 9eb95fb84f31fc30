"""Reports over the typed order log and receipt log.

A *payment* is any row of the order log that has a timestamp and a transaction ID, including refunds.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import null_if_empty, is_non_empty, unknown_if_empty
from eventlens.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    micros,
    micros_between,
    add_duration,
)
from eventlens.operators import matching
from eventlens.operators.timeline import add_range_totals, with_next_match
from eventlens.plans.orders.reports import PAYMENT_DEADLINE, first_payments
from eventlens.scratch import materialize

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
STATUSES = (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)

# Maximum time between a payment and a receipt, for one-to-one matching and interval joins respectively.
MATCH_TOLERANCE = 5 * SECOND
PAIR_TOLERANCE = 30 * SECOND

SWEEP_TOLERANCES = (SECOND, MATCH_TOLERANCE, PAIR_TOLERANCE, 5 * MINUTE, HOUR)

PAY_SIDE = matching.LEFT
RECEIPT_SIDE = matching.RIGHT
PAIR_COLUMNS = (
    "tx_id",
    "pay_seq",
    "order_id",
    "pay_ts",
    "receipt_seq",
    "pay_channel",
    "receipt_ts",
)


def payments(orders: DataFrame) -> DataFrame:
    return drop_null_rows(orders.filter(is_non_empty("tx_id")), "ts")


def union_payments_and_receipts(
    payment_events: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Union payments and receipts, tagging each record with its ``side``. Supports streaming."""
    left = payment_events.drop("event_type").withColumn("side", F.lit(PAY_SIDE))
    return left.unionByName(
        receipts.withColumn("side", F.lit(RECEIPT_SIDE)), allowMissingColumns=True
    )


def records(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    return union_payments_and_receipts(payments(orders), drop_null_rows(receipts, "ts"))


def pair_off(events: DataFrame, tolerances: Sequence[timedelta]) -> DataFrame:
    return matching.match_one_to_one(_with_join_key(events), "transaction", tolerances)


def to_match_results(paired: DataFrame) -> DataFrame:
    """Flatten the output of ``pair_off`` into payment columns, receipt columns and a ``status``."""

    def get_side_column(side: int, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column)).otherwise(
            F.col("partner")[column]
        )

    status = (
        F.when(F.col("partner").isNotNull(), MATCHED)
        .when(F.col("side") == PAY_SIDE, UNMATCHED_PAY)
        .otherwise(UNMATCHED_RECEIPT)
    )
    payment_columns = (
        get_side_column(PAY_SIDE, column) for column in ("seq", "order_id", "ts")
    )
    receipt_columns = (
        get_side_column(RECEIPT_SIDE, column) for column in ("seq", "pay_channel", "ts")
    )
    return paired.select("tx_id", *payment_columns, *receipt_columns, status).toDF(
        *PAIR_COLUMNS, "status"
    )


def reconcile(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Match payments and receipts one-to-one. Each appears in exactly one row, matched or unmatched."""
    return to_match_results(pair_off(records(orders, receipts), [tolerance]))


def sweep_tolerances(
    orders: DataFrame,
    receipts: DataFrame,
    tolerances: Sequence[timedelta] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Count the matches and unmatched records ``reconcile`` would produce at each tolerance, sorting only once."""
    is_unmatched = F.col("partner").isNull()
    conditions = {
        "matches": ~is_unmatched,
        "unmatched_pays": is_unmatched & (F.col("side") == PAY_SIDE),
        "unmatched_receipts": is_unmatched & (F.col("side") == RECEIPT_SIDE),
    }

    def count_outcomes(tolerance: timedelta) -> Column:
        is_for_tolerance = F.col("wait_micros") == micros(tolerance)
        counts = (
            F.count_if(is_for_tolerance & condition).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(
            F.lit(tolerance // SECOND).cast("bigint").alias("wait_s"), *counts
        )

    outcome_counts = pair_off(records(orders, receipts), tolerances).agg(
        F.array(*map(count_outcomes, tolerances)).alias("tallies")
    )
    return outcome_counts.select(F.inline("tallies"))


def interval_join_receipts(
    payment_events: DataFrame,
    receipts: DataFrame,
    before: timedelta,
    after: timedelta,
    time_columns: tuple[str, str] = ("pay_ts", "receipt_ts"),
) -> DataFrame:
    """Join payments on ``tx_id`` to receipts in ``[pay_ts - before, pay_ts + after]``. Supports streaming."""
    left = payment_events.withColumnsRenamed({"seq": "pay_seq", "ts": "pay_ts"})
    right = receipts.withColumnsRenamed({"seq": "receipt_seq", "ts": "receipt_ts"})
    return matching.interval_join(
        left, right, "tx_id", time_columns, -before, after
    ).select(*PAIR_COLUMNS)


def interval_match(
    orders: DataFrame,
    receipts: DataFrame,
    before: timedelta = PAIR_TOLERANCE,
    after: timedelta = PAIR_TOLERANCE,
) -> DataFrame:
    """Return all payment-receipt pairs with the same transaction ID within the time interval (many-to-many)."""
    return interval_join_receipts(payments(orders), receipts, before, after)


def explain_unmatched(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return records with no counterpart within ``tolerance``, and whether the nearest is earlier, later or missing."""
    offset_micros = micros_between("ts", "nearest.ts")
    reason = (
        F.when(offset_micros < 0, "partner_earlier")
        .when(offset_micros > 0, "partner_later")
        .otherwise("no_partner")
    )
    with_nearest = matching.with_nearest_match(
        _with_join_key(records(orders, receipts)), "transaction"
    )
    return with_nearest.filter(
        offset_micros.isNull() | (F.abs(offset_micros) > micros(tolerance))
    ).select(
        F.when(F.col("side") == PAY_SIDE, "pay").otherwise("receipt").alias("side"),
        "seq",
        "tx_id",
        "ts",
        F.col("nearest.seq").alias("nearest_seq"),
        F.col("nearest.ts").alias("nearest_ts"),
        reason.alias("reason"),
    )


def channel_health(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = PAIR_TOLERANCE
) -> DataFrame:
    """Compute the receipt match rate and mean payment-to-receipt lag per hour and payment channel."""
    valid_receipts = drop_null_rows(receipts, "ts")
    with_totals = add_range_totals(
        valid_receipts.filter(is_non_empty("tx_id")),
        payments(orders),
        ["tx_id"],
        tolerance,
        tolerance,
    )
    all_receipts = with_totals.unionByName(
        valid_receipts.filter(~is_non_empty("tx_id")), allowMissingColumns=True
    ).fillna(0, "in_range")
    matched_count = F.count_if(F.col("in_range") > 0)
    pair_count = F.sum("in_range")
    hour = floor_time("ts", HOUR).alias("window_start")
    channel = unknown_if_empty("pay_channel").alias("pay_channel")
    return all_receipts.groupBy(hour, channel).agg(
        F.count("*").alias("receipt_count"),
        matched_count.alias("matched_receipts"),
        (matched_count / F.count("*")).alias("match_rate"),
        pair_count.alias("pairs"),
        F.try_divide(
            F.sum("lag_micros").cast("double") / micros(SECOND), pair_count
        ).alias("mean_lag_s"),
    )


def settlement_status(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: timedelta = PAIR_TOLERANCE,
    deadline: timedelta = PAYMENT_DEADLINE,
) -> DataFrame:
    """Return each order with its first payment, that payment's first matching receipt and its settlement status."""
    order_payments = materialize(first_payments(orders))
    charged_orders = order_payments.filter(is_non_empty("tx_id")).withColumn(
        "ts", add_duration("pay_ts", -tolerance)
    )
    candidate_receipts = drop_null_rows(
        receipts.filter(is_non_empty("tx_id")), "ts"
    ).select("tx_id", "ts", "seq", "pay_channel")
    status = (
        F.when(F.col("pay_ts").isNull(), "unpaid")
        .when(F.col("match").isNull(), "no_receipt")
        .when(F.col("pay_ts") >= add_duration("create_ts", deadline), "settled_late")
        .otherwise("settled")
    )
    with_receipt = with_next_match(
        charged_orders, candidate_receipts, ["tx_id"], 2 * tolerance
    )
    return with_receipt.unionByName(
        order_payments.filter(~is_non_empty("tx_id")), allowMissingColumns=True
    ).select(
        "order_id",
        "create_ts",
        "pay_ts",
        "tx_id",
        F.col("match.ts").alias("receipt_ts"),
        "match.pay_channel",
        status.alias("status"),
    )


def _with_join_key(events: DataFrame) -> DataFrame:
    """Add a ``transaction`` join key where empty IDs are null and never match, preserving ``tx_id`` for output."""
    return events.withColumn("transaction", null_if_empty("tx_id"))
