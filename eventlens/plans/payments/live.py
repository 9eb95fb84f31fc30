"""Streaming matching of payments and receipts. The watermark advances with the slower of the two inputs."""

from datetime import timedelta

from pyspark.sql import functions as F

from eventlens.functions.text import is_non_empty
from eventlens.functions.times import ZERO, add_duration
from eventlens.plans.payments import reports
from eventlens.plans.payments.reports import MATCH_TOLERANCE, PAIR_TOLERANCE, STATUSES
from eventlens.scratch import materialize
from eventlens.sources.feeds import ORDER_LINES, RECEIPT_LINES
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import run_in_time_order, with_row_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def reconciliation(
    job: Job,
    orders: Source,
    receipts: Source,
    *,
    wait: timedelta = ZERO,
    within: timedelta = MATCH_TOLERANCE,
) -> None:
    """Match order and receipt lines one to one, into ``matched``, ``unmatched_pay`` and ``unmatched_receipt``."""

    def process_batch(batch: MicroBatch) -> None:
        paired = materialize(
            reports.pair_off(batch.with_carried("waiting", batch.rows), [within])
        )
        is_pending = (
            F.col("is_last")
            & is_non_empty("tx_id")
            & (add_duration("ts", within) >= batch.watermark)
        )
        finalized = reports.to_match_results(paired.filter(~is_pending))
        for status in STATUSES:
            batch.emit(status, finalized.filter(F.col("status") == status))
        batch.carry("waiting", paired.filter(is_pending).select(*batch.rows.columns))

    payment_stream = with_row_watermark(
        job,
        job.read(orders, ORDER_LINES),
        wait,
        keep=is_non_empty("tx_id"),
        input_name="orders",
    )
    receipt_stream = with_row_watermark(
        job, job.read(receipts, RECEIPT_LINES), wait, input_name="receipts"
    )
    run_in_time_order(
        job,
        reports.union_payments_and_receipts(payment_stream, receipt_stream),
        process_batch,
    )


def interval_match(
    job: Job,
    orders: Source,
    receipts: Source,
    *,
    wait: timedelta = ZERO,
    before: timedelta = PAIR_TOLERANCE,
    after: timedelta = PAIR_TOLERANCE,
) -> None:
    """Interval-join payments to receipts on transaction ID and append the matches to ``pairs``."""
    payment_stream = with_row_watermark(
        job,
        job.read(orders, ORDER_LINES),
        wait,
        is_non_empty("tx_id"),
        "pay_tick",
        "orders",
    )
    receipt_stream = with_row_watermark(
        job,
        job.read(receipts, RECEIPT_LINES),
        wait,
        is_non_empty("tx_id"),
        "receipt_tick",
        "receipts",
    )
    job.write(
        "pairs",
        reports.interval_join_receipts(
            payment_stream, receipt_stream, before, after, ("pay_tick", "receipt_tick")
        ),
    )
