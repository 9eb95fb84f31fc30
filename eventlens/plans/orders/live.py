"""Streaming jobs that track order status."""

from datetime import timedelta

from pyspark.sql import functions as F

from eventlens.functions.times import add_duration
from eventlens.plans.orders import reports
from eventlens.plans.orders.reports import (
    CREATE,
    PAY,
    PAYMENT_DEADLINE,
    SUCCESS,
    TIMEOUT,
    is_event_type,
)
from eventlens.plans.waits import ORDER_WATERMARK_DELAY
from eventlens.scratch import materialize
from eventlens.sources.feeds import ORDER_EVENTS, ORDER_LINES
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import run_in_time_order, with_row_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def order_timeouts(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ORDER_WATERMARK_DELAY,
    deadline: timedelta = PAYMENT_DEADLINE
) -> None:
    """Stream the raw order log and append each create event to ``paid`` on payment or ``timed_out`` at its deadline."""

    def process_batch(batch: MicroBatch) -> None:
        statuses = materialize(
            reports.payment_status(
                batch.with_carried("open_orders", batch.rows), deadline
            )
        )
        unpaid = statuses.filter(F.col("status") == TIMEOUT)
        is_expired = add_duration("create_ts", deadline) <= batch.watermark
        batch.emit("paid", statuses.filter(F.col("status") == SUCCESS))
        batch.emit("timed_out", unpaid.filter(is_expired))
        open_orders = unpaid.filter(~is_expired).select(
            "create_seq", "order_id", F.lit(CREATE), "create_ts"
        )
        batch.carry(
            "open_orders", open_orders.toDF("seq", "order_id", "event_type", "ts")
        )

    order_events = job.read(source, ORDER_LINES).drop("tx_id")
    run_in_time_order(
        job,
        with_row_watermark(job, order_events, wait, keep=is_event_type(CREATE, PAY)),
        process_batch,
    )


def order_states(job: Job, source: Source) -> None:
    """Upsert each order's current state into ``orders`` by ``order_id``, from typed events arriving in any order."""
    job.upsert(
        "orders", reports.order_states(job.read(source, ORDER_EVENTS)), key=["order_id"]
    )
