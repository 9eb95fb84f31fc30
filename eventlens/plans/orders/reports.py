"""Reports over the typed order log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import null_if_empty, is_non_empty
from eventlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    seconds_between,
    add_duration,
    utc_date,
)
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.graphs import find_shared_groups
from eventlens.operators.ranking import summarize_histogram
from eventlens.operators.running import with_running_aggregates, sum_before
from eventlens.operators.sequences import followed_by

CREATE = "create"
PAY = "pay"

SUCCESS = "success"
TIMEOUT = "timeout"

# Maximum time from order creation to payment (exclusive).
PAYMENT_DEADLINE = 15 * MINUTE


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def payment_status(
    orders: DataFrame, deadline: timedelta = PAYMENT_DEADLINE
) -> DataFrame:
    """Match each create event to its order's earliest payment before the deadline, as ``success`` or ``timeout``."""
    events = _filter_create_and_pay_events(orders)
    with_payment = followed_by(
        events.filter(is_event_type(CREATE)),
        events.filter(is_event_type(PAY)),
        ["order_id"],
        deadline,
    )
    return with_payment.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        F.col("closed_ts").alias("pay_ts"),
        F.when(F.col("closed_ts").isNull(), TIMEOUT).otherwise(SUCCESS).alias("status"),
    )


def first_payments(orders: DataFrame) -> DataFrame:
    """Return each order's earliest create event and the first payment at or after it, if any.

    The output columns are ``order_id, create_ts, pay_ts, tx_id``.
    """
    events = _filter_create_and_pay_events(orders)
    first_creates = (
        events.filter(is_event_type(CREATE))
        .groupBy("order_id")
        .agg(F.min("ts").alias("create_ts"))
    )
    is_valid_payment = is_event_type(PAY) & (F.col("ts") >= F.col("create_ts"))
    return (
        join_skewed_lookup(events, first_creates, ["order_id"])
        .groupBy("order_id", "create_ts")
        .agg(
            F.min(F.when(is_valid_payment, F.col("ts"))).alias("pay_ts"),
            F.min_by("tx_id", F.when(is_valid_payment, F.struct("ts", "seq"))).alias(
                "tx_id"
            ),
        )
    )


def timeout_rates(
    orders: DataFrame, deadline: timedelta = PAYMENT_DEADLINE
) -> DataFrame:
    """Compute the timeout rate and exact wait time percentiles of on-time payments, per order creation hour."""
    wait_times = first_payments(orders).select(
        floor_time("create_ts", HOUR).alias("window_start"),
        F.when(
            _is_paid_before_deadline(deadline), seconds_between("create_ts", "pay_ts")
        ).alias("wait"),
    )
    timeout_count = F.sum(F.when(F.col("wait").isNull(), F.col("rows")).otherwise(0))
    return summarize_histogram(
        wait_times,
        ["window_start"],
        "wait",
        {"p50_wait_s": 50, "p95_wait_s": 95},
        F.sum("rows").alias("order_count"),
        timeout_count.alias("timeouts"),
        (timeout_count / F.sum("rows")).alias("timeout_rate"),
    )


def pay_wait_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate daily percentiles of the seconds from order to payment, with rank error at most ``1 / accuracy``."""
    wait_seconds = seconds_between("create_ts", "pay_ts")
    daily_stats = (
        drop_null_rows(first_payments(orders), "pay_ts")
        .groupBy(utc_date("create_ts").alias("event_date"))
        .agg(
            F.count("*").alias("paid_orders"),
            F.percentile_approx(
                wait_seconds, [pct / 100 for pct in percentiles], accuracy
            ).alias("waits"),
        )
    )
    percentile_columns = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "waits")
    ).alias("pct", "wait_s")
    return daily_stats.select("event_date", "paid_orders", percentile_columns).select(
        "event_date", "pct", "paid_orders", "wait_s"
    )


def backlog(orders: DataFrame, deadline: timedelta = PAYMENT_DEADLINE) -> DataFrame:
    """Count the orders opened, paid and expired in each minute, and those ``still_open`` at its end."""
    outcome = F.when(_is_paid_before_deadline(deadline), "paid").otherwise("expired")
    close_ts = F.least("pay_ts", add_duration("create_ts", deadline))
    changes = F.stack(F.lit(2), F.lit("opened"), "create_ts", outcome, close_ts).alias(
        "change", "ts"
    )
    change_types = ["opened", "paid", "expired"]
    minute_counts = (
        first_payments(orders)
        .select(changes)
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"))
        .agg(
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in change_types
            )
        )
    )
    net_change = F.col("opened") - F.col("paid") - F.col("expired")
    running_totals = with_running_aggregates(
        minute_counts,
        [],
        ["minute_start"],
        [period_number("minute_start", DAY)],
        before=sum_before(net_change),
    )
    return running_totals.select(
        "minute_start",
        *change_types,
        (F.col("before") + net_change).alias("still_open")
    )


def detect_anomalies(orders: DataFrame) -> DataFrame:
    """Return ``order_id, anomaly`` for each deviation from the expected single create followed by a single charge."""
    events = _filter_create_and_pay_events(orders)
    create_ts = F.when(is_event_type(CREATE), F.col("ts"))
    pay_tx_id = F.when(is_event_type(PAY), null_if_empty("tx_id"))
    rules = {
        "pay_without_create": F.min(create_ts).isNull(),
        "pay_before_create": F.min("ts") < F.min(create_ts),
        "repeated_create": F.min(create_ts) < F.max(create_ts),
        "pay_without_tx": F.bool_or(is_event_type(PAY) & ~is_non_empty("tx_id")),
        "double_charge": F.min(pay_tx_id) < F.max(pay_tx_id),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    order_anomalies = (
        events.groupBy("order_id")
        .agg(violations.alias("broken"))
        .select("order_id", F.explode("broken").alias("anomaly"))
    )

    charges = drop_null_rows(
        events.select(F.col("order_id").alias("member"), pay_tx_id.alias("group")),
        "group",
    )
    return order_anomalies.union(
        find_shared_groups(charges).select("member", F.lit("shared_tx")).distinct()
    )


def order_states(orders: DataFrame) -> DataFrame:
    """Return each order's first create and pay times and its latest event and transaction. Supports streaming."""
    sort_key = F.struct("ts", "seq")
    return (
        drop_null_rows(orders, "order_id", "ts")
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_event_type(CREATE), F.col("ts"))).alias("create_ts"),
            F.min(F.when(is_event_type(PAY), F.col("ts"))).alias("pay_ts"),
            F.max_by("event_type", sort_key).alias("last_event_type"),
            F.max("ts").alias("last_ts"),
            F.max_by("tx_id", F.when(is_non_empty("tx_id"), sort_key)).alias("tx_id"),
            F.count("*").alias("event_count"),
        )
    )


def _filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    return drop_null_rows(orders.filter(is_event_type(CREATE, PAY)), "order_id", "ts")


def _is_paid_before_deadline(deadline: timedelta) -> Column:
    return F.col("pay_ts") < add_duration("create_ts", deadline)
