"""Streaming jobs built on the click-fraud rate limit for the ad feed."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from eventlens.functions.times import ZERO
from eventlens.operators.caps import RateLimit, ResetPolicy
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.ads import reports
from eventlens.plans.ads.reports import CLICK_LIMIT, PROVINCE_WINDOWS
from eventlens.scratch import materialize
from eventlens.sources.feeds import AD_CLICK_LINES, AD_CLICKS
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import (
    run_in_time_order,
    emit_closed_spans,
    with_row_watermark,
)
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch

_OPEN_PERIODS = "open_periods"


def province_ranking(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    limit: int = CLICK_LIMIT,
    reset: ResetPolicy = ResetPolicy.ROLLING,
    windows: SlidingWindow = PROVINCE_WINDOWS,
) -> None:
    """Rate-limit ad click lines, append ``warnings``, and append each closed window's province ``ranking``."""

    def emit_results(batch: MicroBatch, labelled_clicks: DataFrame) -> None:
        batch.emit("warnings", reports.warnings(labelled_clicks, limit))
        closed_spans = emit_closed_spans(
            batch,
            windows,
            materialize(reports.province_count_spans(labelled_clicks, windows)),
        )
        batch.emit("ranking", windows.ranking(closed_spans, "province", None))

    _run_click_cap(job, source, wait, reports.click_cap(limit, reset), emit_results)


def blacklist_warnings(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    limit: int = CLICK_LIMIT,
    reset: ResetPolicy = ResetPolicy.ROLLING,
) -> None:
    """Read ad click lines and append to ``warnings`` as soon as a user exceeds the limit for an ad."""

    def emit_results(batch: MicroBatch, labelled_clicks: DataFrame) -> None:
        batch.emit("warnings", reports.warnings(labelled_clicks, limit))

    _run_click_cap(job, source, wait, reports.click_cap(limit, reset), emit_results)


def click_cap(
    job: Job,
    source: Source,
    *,
    history: Source | None = None,
    wait: timedelta = ZERO,
    limit: int = CLICK_LIMIT,
    reset: ResetPolicy = ResetPolicy.ROLLING,
) -> None:
    """Append every ad click line to the ``clicks`` table, with its rate limit period and status.

    On its first run, the job bootstraps its open-period state from the typed clicks in ``history``.
    """
    rate_limit = reports.click_cap(limit, reset)
    if history is not None:
        job.start_from(
            _OPEN_PERIODS,
            lambda: rate_limit.usage(
                reports.filter_valid_clicks(history.read(job.spark, AD_CLICKS.schema))
            ),
        )
    _run_click_cap(
        job,
        source,
        wait,
        rate_limit,
        lambda batch, labelled_clicks: batch.emit("clicks", labelled_clicks),
    )


def _run_click_cap(
    job: Job,
    source: Source,
    wait: timedelta,
    rate_limit: RateLimit,
    emit_results: Callable[[MicroBatch, DataFrame], None],
) -> None:
    def process_batch(batch: MicroBatch) -> None:
        labelled_clicks, usage = rate_limit.advance(
            batch.rows, batch.recall(_OPEN_PERIODS, batch.rows.select(*rate_limit.keys))
        )
        emit_results(batch, labelled_clicks)
        batch.revise(
            _OPEN_PERIODS,
            usage,
            rate_limit.keys,
            keep=rate_limit.is_open_at(batch.watermark),
        )

    run_in_time_order(
        job,
        with_row_watermark(job, job.read(source, AD_CLICK_LINES), wait),
        process_batch,
    )
