"""Alerts over typed login events. Each user's events are processed in ``(ts, seq)`` order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import null_if_empty, is_non_empty
from eventlens.functions.times import HOUR, MICROSECOND, MINUTE, SECOND, ZERO
from eventlens.operators.bursts import DeadlinePolicy, BurstDetector
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.ranking import top
from eventlens.operators.sequences import find_adjacent_pairs, find_chains
from eventlens.operators.sliding import SlidingWindow
from eventlens.operators.timeline import add_range_totals, with_neighbours
from eventlens.plans.behavior import BUY, is_behavior
from eventlens.scratch import materialize

FAIL = "fail"
SUCCESS = "success"

# Failures at this rate are too fast to come from manual typing.
BURST_DURATION = 2 * SECOND
BURST_FAILURES = 2

SPRAYING_WINDOWS = SlidingWindow(size=10 * MINUTE, slide=MINUTE)


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def attempts(logins: DataFrame) -> DataFrame:
    """Return successful and failed logins with a non-null user and timestamp, adding a ``failed`` flag."""
    return drop_null_rows(
        logins.filter(is_event_type(FAIL, SUCCESS)), "user_id", "ts"
    ).withColumn("failed", is_event_type(FAIL))


def failure_bursts(
    logins: DataFrame,
    duration: timedelta = BURST_DURATION,
    min_failures: int = BURST_FAILURES,
    arm: DeadlinePolicy = DeadlinePolicy.FIRST,
) -> DataFrame:
    """Return failure bursts not reset by a success by their deadline, as ``user_id, first_ts, last_ts, failures``."""
    return BurstDetector(("user_id",), duration, min_failures, arm).find(
        attempts(logins)
    )


def failure_pairs(
    logins: DataFrame, gap_threshold: timedelta = BURST_DURATION
) -> DataFrame:
    """Find each user's pairs of failures less than ``gap_threshold`` apart, with no event of any type between them."""
    return find_adjacent_pairs(
        drop_null_rows(logins, "user_id", "ts"),
        ["user_id"],
        is_event_type(FAIL),
        gap_threshold,
    )


def failure_incidents(
    logins: DataFrame, gap_threshold: timedelta = BURST_DURATION
) -> DataFrame:
    """Return one row per chain of overlapping ``failure_pairs``, with its count of distinct IP addresses."""
    return (
        find_chains(
            drop_null_rows(logins, "user_id", "ts"),
            ["user_id"],
            is_event_type(FAIL),
            gap_threshold,
        )
        .groupBy(
            "user_id",
            F.col("head.seq").alias("first_seq"),
            F.col("head.ts").alias("first_ts"),
        )
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("failures"),
            F.count_distinct(null_if_empty("ip")).alias("addresses"),
        )
    )


def password_spraying(
    logins: DataFrame, min_accounts: int = 10, windows: SlidingWindow = SPRAYING_WINDOWS
) -> DataFrame:
    """Find windows in which an IP address had failed logins on at least ``min_accounts`` distinct accounts."""
    failures = drop_null_rows(
        logins.filter(is_event_type(FAIL) & is_non_empty("ip")), "user_id", "ts"
    )
    account_spans = windows.distinct_spans(
        failures, ["ip"], "user_id"
    ).withColumnRenamed("cnt", "accounts")
    failure_spans = windows.spans(failures, ["ip"]).withColumnRenamed("cnt", "failures")
    spans = account_spans.unionByName(failure_spans, allowMissingColumns=True).fillna(0)
    totals = windows.totals(spans, ["ip"], ["accounts", "failures"])
    return totals.filter(F.col("accounts") >= min_accounts).drop("window_start")


def account_takeovers(
    logins: DataFrame,
    behavior: DataFrame,
    min_failures: int = 3,
    lookback: timedelta = MINUTE,
    purchase_window: timedelta = HOUR,
) -> DataFrame:
    """Find successful logins directly preceded by ``min_failures`` consecutive failures, all within ``lookback``.

    ``new_address`` is true if the user had no earlier successful login from that IP address. ``purchases``
    counts their purchases in the ``purchase_window`` starting at the login.
    """
    login_attempts = attempts(logins)
    lag_offsets = {f"back_{lag}": -lag for lag in range(1, min_failures + 1)}
    suspicious_logins = with_neighbours(
        login_attempts, ["user_id"], ["failed"], lookback, **lag_offsets
    ).filter(~F.col("failed"))
    for lag_col in lag_offsets:
        suspicious_logins = suspicious_logins.filter(F.col(f"{lag_col}.failed"))
    suspicious_logins = materialize(
        suspicious_logins.select("seq", "user_id", "ip", "ts")
    )

    join_keys = ["user_id", "ip"]
    successes = join_skewed_lookup(
        login_attempts.filter(~F.col("failed")),
        suspicious_logins.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    first_successes = top(successes, join_keys, ["ts", "seq"], 1).select(
        *join_keys, F.col("seq").alias("first_seq")
    )
    purchases = drop_null_rows(behavior.filter(is_behavior(BUY)), "user_id", "ts")
    with_purchase_counts = add_range_totals(
        suspicious_logins, purchases, ["user_id"], ZERO, purchase_window - MICROSECOND
    )
    return join_skewed_lookup(
        with_purchase_counts, first_successes, join_keys, "left"
    ).select(
        *suspicious_logins.columns,
        (F.coalesce("first_seq", "seq") == F.col("seq")).alias("new_address"),
        F.col("in_range").alias("purchases"),
    )
