"""Streaming job results are unaffected by micro-batch boundaries, restarts and crashes."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from eventlens.operators.bursts import DeadlinePolicy
from eventlens.plans import catalog
from eventlens.plans.definitions import load_sql_definition
from eventlens.plans.payments.reports import STATUSES
from eventlens.plans.traffic.reports import combine_on_time_and_late_views
from eventlens.sources.feeds import AD_CLICKS, LINE_FEEDS
from eventlens.streaming.job import Job
from tests import awkward_data, brute_force
from tests.support import LandingZone, rows, fetch_sql_rows

NUM_INPUT_BATCHES = 3
WATERMARK_SETTINGS = {"wait": awkward_data.MAX_DELAY + timedelta(seconds=1)}


def make_append_reader(*outputs: str) -> Callable[[Job], DataFrame]:
    return lambda job: job.rows(*outputs)


def make_upsert_reader(output: str, *key_cols: str) -> Callable[[Job], DataFrame]:
    return lambda job: job.table(output).current(key_cols)


@dataclass
class RestartCase:
    job: str
    inputs: list[str]
    result: Callable[[Job], DataFrame]
    settings: dict = field(default_factory=WATERMARK_SETTINGS.copy)


CASES = {
    "hot_items_job": RestartCase(
        "hot_items", ["behavior_lines"], make_append_reader("ranking")
    ),
    "hot_urls_job": RestartCase(
        "hot_urls",
        ["access_lines"],
        make_upsert_reader("ranking", "window_end", "rank"),
        {},
    ),
    "late_requests_stream": RestartCase(
        "late_requests", ["access_lines"], make_append_reader("late_requests"), {}
    ),
    "page_views_job": RestartCase(
        "page_views", ["behavior_lines"], make_append_reader("page_views")
    ),
    "page_views_sliding_stream": RestartCase(
        "sliding_page_views", ["behavior_lines"], make_append_reader("page_views")
    ),
    "page_views_on_time_stream": RestartCase(
        "page_views_on_time",
        ["behavior_lines"],
        lambda job: combine_on_time_and_late_views(
            job.rows("on_time"), job.rows("late_views")
        ),
        {},
    ),
    "unique_visitors_job": RestartCase(
        "unique_visitors", ["behavior_lines"], make_append_reader("visitors")
    ),
    "unique_visitors_bitmap_job": RestartCase(
        "unique_visitors_bitmap",
        ["behavior_lines"],
        make_upsert_reader("visitors", "window_end"),
    ),
    "unique_visitors_running_stream": RestartCase(
        "running_visitors",
        ["behavior_lines"],
        make_upsert_reader("visitors", "minute_start"),
    ),
    "channel_counts_job": RestartCase(
        "channel_counts", ["marketing_events"], make_append_reader("counts")
    ),
    "ad_province_ranking_job": RestartCase(
        "province_ranking", ["ad_click_lines"], make_append_reader("ranking")
    ),
    "ad_blacklist_warnings_stream": RestartCase(
        "blacklist_warnings", ["ad_click_lines"], make_append_reader("warnings")
    ),
    "ad_click_cap_handover_stream": RestartCase(
        "click_cap",
        ["ad_click_lines"],
        lambda job: job.rows("clicks").drop("province", "city"),
    ),
    "login_failure_bursts_job": RestartCase(
        "failure_bursts", ["login_lines"], make_append_reader("alerts")
    ),
    "login_failure_pairs_job": RestartCase(
        "failure_pairs", ["login_lines"], make_append_reader("alerts")
    ),
    "order_timeout_job": RestartCase(
        "order_timeouts", ["order_lines"], make_append_reader("paid", "timed_out")
    ),
    "order_state_upsert_stream": RestartCase(
        "order_states", ["order_events"], make_upsert_reader("orders", "order_id"), {}
    ),
    "payment_reconciliation_job": RestartCase(
        "reconciliation",
        ["order_lines", "receipt_lines"],
        make_append_reader(*STATUSES),
    ),
    "payment_interval_match_job": RestartCase(
        "interval_match", ["order_lines", "receipt_lines"], make_append_reader("pairs")
    ),
    "ingest_behavior_lines": RestartCase(
        "ingest", ["behavior_lines"], make_append_reader("events"), {}
    ),
    "behavior_resend_filter_stream": RestartCase(
        "resend_filter", ["behavior_events"], make_append_reader("events"), {}
    ),
    "feed_health_stream": RestartCase(
        "feed_health",
        [feed.name for feed in LINE_FEEDS],
        make_upsert_reader("health", "feed", "minute_start"),
        {},
    ),
    "cart_abandonment_stream": RestartCase(
        "cart_abandonment", ["behavior_events"], make_append_reader("abandoned")
    ),
    "visitor_sessions_stream": RestartCase(
        "sessions", ["behavior_events"], make_append_reader("sessions")
    ),
}


class CrashingJob(Job):
    """A job that fails in the first micro-batch with output, after all writes but before Spark commits the batch."""

    wrote = False

    def emit(self, *args):
        super().emit(*args)
        self.wrote = True

    def write_partitioned(self, *args):
        self.wrote = True
        super().write_partitioned(*args)

    def run(self, stream, process_batch, mode="append"):
        def process_and_crash(batch):
            process_batch(batch)
            if self.wrote:
                raise RuntimeError("simulated crash")

        with pytest.raises(StreamingQueryException, match="simulated crash"):
            super().run(stream, process_and_crash, mode)


def run_with_restarts(
    spark, case: RestartCase, base_dir: Path, **extra_settings
) -> DataFrame:
    """Run a job once per input batch and return its result. The second run crashes and the last one drains."""
    run_job = catalog.get_streaming_jobs()[case.job]
    landing_zones = {name: LandingZone(base_dir / name) for name in case.inputs}
    sources = [landing_zone.source for landing_zone in landing_zones.values()]
    for batch_index in range(NUM_INPUT_BATCHES):
        for name, landing_zone in landing_zones.items():
            table = awkward_data.tables()[name]
            batch_size = table.num_rows // NUM_INPUT_BATCHES + 1
            landing_zone.add_table(table.slice(batch_index * batch_size, batch_size))
        job_class = CrashingJob if batch_index == 1 else Job
        job = job_class(
            spark,
            f"{base_dir}/output",
            f"{base_dir}/checkpoint",
            drain=batch_index == NUM_INPUT_BATCHES - 1,
        )
        run_job(job, *sources, **case.settings, **extra_settings)
    return case.result(job)


def test_visitor_estimates_survive_restarts(spark, awkward_dir, tmp_path):
    case = RestartCase(
        "estimated_visitors",
        ["behavior_events"],
        make_upsert_reader("visitors", "window_start"),
    )
    # With so few users per hour the sketch is exact.
    assert rows(run_with_restarts(spark, case, tmp_path)) == fetch_sql_rows(
        awkward_dir,
        """SELECT date_trunc('hour', ts), count(*), count(DISTINCT user_id) FROM behavior_events
           WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1""",
    )


def test_repeat_alert_failures_and_deadlines_survive_restarts(
    spark, awkward_dir, tmp_path
):
    case = RestartCase("failure_bursts", ["login_lines"], make_append_reader("alerts"))
    attempts = fetch_sql_rows(
        awkward_dir,
        f"""SELECT seq, user_id, ts, event_type = 'fail' FROM ({load_sql_definition("valid_logins")})
            WHERE event_type IN ('fail', 'success')""",
    )
    expected = brute_force.detect_bursts(
        attempts, timedelta(seconds=2), 2, on_repeat=True
    )
    assert (
        expected
        and rows(run_with_restarts(spark, case, tmp_path, arm=DeadlinePolicy.REPEAT))
        == expected
    )


def test_consumer_max_event_time_survives_restarts(spark, awkward_dir, tmp_path):
    case = RestartCase(
        "consume_topic", ["behavior_lines"], make_append_reader("records"), {}
    )
    assert rows(
        run_with_restarts(spark, case, tmp_path), "topic_offset", "seconds_behind"
    ) == fetch_sql_rows(
        awkward_dir,
        f"SELECT seq, date_diff('second', ts, max(ts) OVER (ORDER BY seq)) FROM ({load_sql_definition('valid_behavior')})",
    )


def test_every_streaming_job_is_covered():
    covered_jobs = {case.job for case in CASES.values()} | {
        "estimated_visitors",
        "consume_topic",
    }
    assert covered_jobs == set(catalog.get_streaming_jobs())
