"""Streaming counts of app marketing events."""

from datetime import timedelta

from pyspark.sql import DataFrame

from eventlens.functions.times import ZERO
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.behavior import is_behavior
from eventlens.plans.marketing.reports import CHANNEL_KEYS, CHANNEL_WINDOWS, UNINSTALL
from eventlens.sources.feeds import MARKETING_EVENTS
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import run_on_closed_windows, with_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def channel_counts(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ZERO,
    windows: SlidingWindow = CHANNEL_WINDOWS,
    exclude: tuple[str, ...] = (UNINSTALL,),
) -> None:
    """Stream marketing events and append each closed window's counts by behaviour and channel to ``counts``."""
    events = with_watermark(
        job, job.read(source, MARKETING_EVENTS), wait, keep=~is_behavior(*exclude)
    )

    def emit_counts(batch: MicroBatch, spans: DataFrame) -> None:
        batch.emit("counts", windows.totals(spans, CHANNEL_KEYS))

    run_on_closed_windows(job, events, windows, CHANNEL_KEYS, emit_counts)
