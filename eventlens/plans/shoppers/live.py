"""Streaming shopper analytics over typed behaviour events."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from eventlens.functions.times import MILLISECOND, MINUTE, ZERO, interval, add_duration
from eventlens.operators.sequences import followed_by
from eventlens.plans.behavior import BUY, CART, VIEW, VISIT_GAP, is_behavior
from eventlens.scratch import materialize
from eventlens.sources.feeds import BEHAVIOR_EVENTS
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import (
    clamp_event_time,
    run_in_time_order,
    with_row_watermark,
    with_watermark,
)
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch

CART_DEADLINE = 15 * MINUTE

_YEAR_ONE_TO_EPOCH = date(1970, 1, 1) - date.min


def cart_abandonment(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    deadline: timedelta = CART_DEADLINE
) -> None:
    """Append cart items not purchased by the deadline to ``abandoned`` once the watermark reaches that deadline."""
    join_keys = ["user_id", "item_id"]

    def process_batch(batch: MicroBatch) -> None:
        carts = batch.with_carried("open_carts", batch.rows.filter(is_behavior(CART)))
        with_purchase = followed_by(
            carts, batch.rows.filter(is_behavior(BUY)), join_keys, deadline
        )
        unpurchased = materialize(
            with_purchase.filter(F.col("closed_ts").isNull()).drop("closed_ts")
        )
        deadline_ts = add_duration("ts", deadline)
        abandoned = unpurchased.filter(deadline_ts <= batch.watermark).select(
            "seq", *join_keys, "ts", deadline_ts
        )
        batch.emit(
            "abandoned",
            abandoned.toDF("cart_seq", *join_keys, "cart_ts", "deadline_ts"),
        )
        batch.carry("open_carts", unpurchased.filter(deadline_ts > batch.watermark))

    is_relevant = (
        is_behavior(CART, BUY)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
    )
    events = job.read(source, BEHAVIOR_EVENTS).drop("category_id")
    run_in_time_order(
        job, with_row_watermark(job, events, wait, keep=is_relevant), process_batch
    )


def sessions(
    job: Job, source: Source, *, wait: timedelta = ZERO, gap: timedelta = VISIT_GAP
) -> None:
    """Append a summary of each session to ``sessions`` once its user has been inactive for more than ``gap``."""
    # Spark drops sessions that end before the epoch, so sessionize on timestamps shifted to count from year 1.
    # The extra millisecond keeps a session open for an event exactly ``gap`` after the previous one.
    events = job.read(source, BEHAVIOR_EVENTS).withColumn(
        "clock", clamp_event_time("ts", ahead=_YEAR_ONE_TO_EPOCH)
    )
    watermarked = with_watermark(
        job,
        events,
        wait + MILLISECOND,
        keep=F.col("user_id").isNotNull(),
        column="clock",
    )
    session_summaries = watermarked.groupBy(
        "user_id", F.session_window("clock", interval(gap))
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("event_count"),
        F.count_if(is_behavior(VIEW)).alias("page_views"),
        F.count_if(is_behavior(BUY)).alias("purchases"),
    )
    job.write("sessions", session_summaries.drop("session_window"))
