"""Streaming alerts on failed logins."""

from datetime import timedelta

from pyspark.sql import functions as F

from eventlens.functions.times import add_duration
from eventlens.operators.bursts import DeadlinePolicy, BurstDetector
from eventlens.operators.ranking import top
from eventlens.plans.logins import reports
from eventlens.plans.logins.reports import (
    BURST_FAILURES,
    BURST_DURATION,
    FAIL,
    SUCCESS,
    is_event_type,
)
from eventlens.plans.waits import LOGIN_WATERMARK_DELAY
from eventlens.scratch import materialize
from eventlens.sources.feeds import LOGIN_LINES
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import run_in_time_order, with_row_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def failure_bursts(
    job: Job,
    source: Source,
    *,
    wait: timedelta = LOGIN_WATERMARK_DELAY,
    within: timedelta = BURST_DURATION,
    at_least: int = BURST_FAILURES,
    arm: DeadlinePolicy = DeadlinePolicy.FIRST,
) -> None:
    """Stream the raw login log and append each failure burst to ``alerts`` once its deadline has passed."""
    detector = BurstDetector(("user_id",), within, at_least, arm)

    def process_batch(batch: MicroBatch) -> None:
        attempts = reports.attempts(batch.rows)
        pending_bursts = batch.carried("open_bursts")
        updated_state = materialize(
            detector.advance(attempts, pending_bursts, until=batch.watermark_micros)
        )
        batch.emit("alerts", detector.alerts(updated_state))
        batch.carry("open_bursts", detector.pending(updated_state))

    logins = job.read(source, LOGIN_LINES).drop("ip")
    run_in_time_order(
        job,
        with_row_watermark(job, logins, wait, keep=is_event_type(FAIL, SUCCESS)),
        process_batch,
    )


def failure_pairs(
    job: Job,
    source: Source,
    *,
    wait: timedelta = LOGIN_WATERMARK_DELAY,
    under: timedelta = BURST_DURATION,
) -> None:
    """Stream the raw login log and append pairs of consecutive failures less than ``under`` apart to ``alerts``."""

    def process_batch(batch: MicroBatch) -> None:
        logins = batch.with_carried("last_events", batch.rows)
        batch.emit("alerts", reports.failure_pairs(logins, under))
        recent_logins = logins.filter(add_duration("ts", under) > batch.watermark)
        batch.carry(
            "last_events",
            top(recent_logins, ["user_id"], [F.desc("ts"), F.desc("seq")], 1).drop(
                "rank"
            ),
        )

    run_in_time_order(
        job,
        with_row_watermark(job, job.read(source, LOGIN_LINES).drop("ip"), wait),
        process_batch,
    )
