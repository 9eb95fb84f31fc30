"""Streaming top-N item ranking."""

from datetime import timedelta

from pyspark.sql import DataFrame

from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.behavior import VIEW, is_behavior
from eventlens.plans.items.reports import HOT_ITEM_COUNT, HOT_ITEM_WINDOWS
from eventlens.plans.waits import HOT_ITEMS_WATERMARK_DELAY
from eventlens.sources.feeds import BEHAVIOR_LINES
from eventlens.sources.locations import Source
from eventlens.streaming.event_time import run_on_closed_windows, with_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch


def hot_items(
    job: Job,
    source: Source,
    *,
    wait: timedelta = HOT_ITEMS_WATERMARK_DELAY,
    windows: SlidingWindow = HOT_ITEM_WINDOWS,
    n: int = HOT_ITEM_COUNT,
) -> None:
    """Read behaviour lines and append each closed window's most-viewed items to the ``ranking`` table."""
    page_views = with_watermark(
        job, job.read(source, BEHAVIOR_LINES), wait, keep=is_behavior(VIEW)
    )

    def emit_ranking(batch: MicroBatch, spans: DataFrame) -> None:
        batch.emit("ranking", windows.ranking(spans, "item_id", n))

    run_on_closed_windows(job, page_views, windows, ["item_id"], emit_ranking)
