"""Streaming URL ranking with late-data updates, and a side output for requests beyond the allowed lateness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventlens.functions.times import MINUTE, seconds_between, add_duration
from eventlens.operators.sliding import SlidingWindow, clip
from eventlens.plans.waits import ACCESS_LOG_WATERMARK_DELAY
from eventlens.plans.web.reports import HOT_URL_COUNT, HOT_URL_WINDOWS
from eventlens.scratch import materialize
from eventlens.sources.feeds import ACCESS_LINES
from eventlens.sources.locations import Source
from eventlens.streaming.arrival import ArrivalBatch, run_in_arrival_order
from eventlens.streaming.job import Job
from eventlens.streaming.micro_batch import MicroBatch

ALLOWED_LATENESS = MINUTE
RANKING_KEY = ("window_end", "rank")


def hot_urls(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ACCESS_LOG_WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
    windows: SlidingWindow = HOT_URL_WINDOWS,
    n: int = HOT_URL_COUNT,
) -> None:
    """Read the access log and upsert each window's most-requested URLs into the ``ranking`` table.

    A window is emitted once event time is ``wait`` past its end. For a further ``lateness``, late requests
    are still counted and cause the window's full ranking to be re-emitted. Counts never decrease, so the new
    ranking overwrites every rank of the previous one.
    """

    def first_pending_window(event_time: Column) -> Column:
        return windows.first_ending_after(add_duration(event_time, -wait))

    def first_open_window(event_time: Column) -> Column:
        return windows.first_ending_after(add_duration(event_time, -wait - lateness))

    def upsert_ranking(batch: MicroBatch, arrivals: ArrivalBatch) -> None:
        accepted = clip(
            windows.with_span(arrivals.rows), first=first_open_window(F.col("clock"))
        )
        new_spans = accepted.groupBy("url", "first", "last").agg(
            F.count("*").alias("cnt")
        )
        observation = Observation()
        spans = batch.with_carried(
            "open_spans",
            materialize(new_spans.observe(observation, F.min("first").alias("n"))),
        )
        batch.carry("open_spans", clip(spans, first=first_open_window(arrivals.after)))

        first_changed_window = F.least(
            F.lit(observation.get["n"]), first_pending_window(arrivals.before)
        )
        spans_to_emit = clip(
            spans, first_changed_window, first_pending_window(arrivals.after) - 1
        )
        batch.emit("ranking", windows.ranking(spans_to_emit, "url", n), key=RANKING_KEY)

    run_in_arrival_order(job, _read_requests(job, source), upsert_ranking)


def late_requests(
    job: Job,
    source: Source,
    *,
    wait: timedelta = ACCESS_LOG_WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
    windows: SlidingWindow = HOT_URL_WINDOWS,
) -> None:
    """Append requests that ``hot_urls`` drops from at least one window to the ``late_requests`` table."""

    def emit_late_requests(batch: MicroBatch, arrivals: ArrivalBatch) -> None:
        last_closed_window = (
            windows.first_ending_after(add_duration("clock", -wait - lateness)) - 1
        )
        out_of_order = windows.with_span(
            arrivals.rows.filter(F.col("clock") > F.col("ts"))
        )
        late_rows = clip(out_of_order, last=last_closed_window).select(
            "seq",
            "url",
            "ts",
            seconds_between("ts", "clock").alias("seconds_behind"),
            (F.col("last") - F.col("first") + 1).alias("windows_missed"),
        )
        batch.emit("late_requests", late_rows)

    run_in_arrival_order(job, _read_requests(job, source), emit_late_requests)


def _read_requests(job: Job, source: Source) -> DataFrame:
    return job.read(source, ACCESS_LINES, positions=True).drop("ip", "method")
