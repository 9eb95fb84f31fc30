"""Tests for streaming job output timing and operational behavior. All malformed lines are synthetic."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, MILLISECOND, MINUTE
from eventlens.operators.caps import ResetPolicy
from eventlens.plans.ads import live as ads
from eventlens.plans.ingestion import live as ingestion
from eventlens.plans.items import live as items
from eventlens.plans.logins import live as logins
from eventlens.plans.orders import live as orders
from eventlens.plans.payments import live as payments
from eventlens.plans.shoppers import live as shoppers
from eventlens.plans.traffic import live as traffic
from eventlens.plans.web import live as web
from eventlens.sources.feeds import BEHAVIOR_EVENTS
from eventlens.sources.locations import ParquetFolder, TextFolder
from eventlens.streaming.job import CONSOLE, Job
from tests.support import LandingZone, at, to_epoch_seconds, rows


@pytest.fixture
def job(spark, tmp_path):
    """Return a factory for job runs that share the same output and checkpoint locations."""
    return partial(Job, spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint")


@pytest.fixture
def feed(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "feed")


def view(seconds: int, user: int = 1, behavior: str = "pv") -> str:
    return f"{user},10,1,{behavior},{to_epoch_seconds(seconds)}"


def make_access_log_line(seconds: int, url: str) -> str:
    return f"192.0.2.1 - - {at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


def test_any_event_type_closes_window_and_late_views_are_dropped(job, feed, caplog):
    feed.add(view(0), view(3600, behavior="cart"), "broken")
    traffic.page_views(job(), feed.source)
    assert rows(job().rows("page_views")) == [(at(0), at(3600), 1)]

    feed.add(view(3599), view(3600))
    traffic.page_views(job(drain=True), feed.source)
    assert rows(job().rows("page_views"), "window_end", "pv") == [
        (at(3600), 1),
        (at(7200), 1),
    ]
    assert rows(job().rows("quarantine/behavior_lines")) == [
        (2, "broken", "missing_field")
    ]
    assert "at least 1 rows came too late" in caplog.text

    with pytest.raises(RuntimeError, match="was drained"):
        traffic.page_views(job(), feed.source)


def test_new_checkpoint_cannot_reuse_existing_output(spark, job, feed, tmp_path):
    feed.add(view(0))
    traffic.unique_visitors_bitmap(job(), feed.source)
    with pytest.raises(RuntimeError, match="another restart location"):
        traffic.unique_visitors_bitmap(
            Job(spark, job().output, f"{tmp_path}/fresh"), feed.source
        )


def test_strict_mode_fails_on_malformed_line_before_writing(job, feed):
    feed.add(view(0), "1,10,1,cart,soon")
    with pytest.raises(
        StreamingQueryException, match="invalid record in behavior_lines"
    ):
        items.hot_items(job(strict=True, drain=True), feed.source)
    assert job().table("ranking").batch_ids() == []


def test_request_up_to_one_minute_late_updates_full_ranking(job, feed):
    def run_and_get_first_window():
        web.hot_urls(job(), feed.source)
        return [
            row[1:]
            for row in rows(job().table("ranking").current(web.RANKING_KEY))
            if row[0] == at(5)
        ]

    feed.add(make_access_log_line(1, "/b"), make_access_log_line(5, "/x"))
    assert run_and_get_first_window() == []
    feed.add(make_access_log_line(6, "/x"))
    assert run_and_get_first_window() == [(1, "/b", 1)]
    feed.add(
        make_access_log_line(65, "/x"),
        make_access_log_line(2, "/a"),
        make_access_log_line(66, "/x"),
        make_access_log_line(2, "/b"),
    )
    assert run_and_get_first_window() == [(1, "/a", 1), (2, "/b", 1)]


def test_burst_is_emitted_when_other_users_advance_watermark_past_deadline(job, feed):
    feed.add(
        f"1,a,fail,{to_epoch_seconds(0)}",
        f"1,a,fail,{to_epoch_seconds(1)}",
        f"2,a,success,{to_epoch_seconds(8)}",
    )
    logins.failure_bursts(job(), feed.source)
    assert rows(job().rows("alerts")) == []

    feed.add(f"1,a,fail,{to_epoch_seconds(2)}", f"2,a,logout,{to_epoch_seconds(9)}")
    logins.failure_bursts(job(), feed.source)
    assert rows(job().rows("alerts")) == [(1, at(0), at(2), 3)]


def test_order_times_out_without_further_events_for_its_key(job, feed):
    feed.add(
        f"1,create,,{to_epoch_seconds(0)}",
        f"2,create,,{to_epoch_seconds(1)}",
        f"3,create,,{to_epoch_seconds(9)}",
        f"3,pay,t,{to_epoch_seconds(10)}",
    )
    feed.add(f"4,modify,,{to_epoch_seconds(905)}")
    orders.order_timeouts(job(), feed.source)
    assert rows(job().rows("timed_out"), "order_id") == [(1,)]
    assert rows(job().rows("paid"), "order_id") == [(3,)]


def test_payment_stays_pending_until_both_streams_pass_deadline(job, feed, tmp_path):
    receipts = LandingZone(tmp_path / "receipts")
    feed.add(
        f"1,pay,slow,{to_epoch_seconds(0)}",
        f"2,pay,lost,{to_epoch_seconds(0)}",
        f"3,create,,{to_epoch_seconds(500)}",
    )
    receipts.add(f"other,card,{to_epoch_seconds(5)}")
    payments.reconciliation(job(), feed.source, receipts.source)
    assert rows(job().rows("unmatched_pay")) == []

    receipts.add(
        f"slow,card,{to_epoch_seconds(5)}", f"another,card,{to_epoch_seconds(6)}"
    )
    payments.reconciliation(job(), feed.source, receipts.source)
    assert rows(job().rows("matched"), "tx_id") == [("slow",)]
    assert rows(job().rows("unmatched_pay"), "tx_id") == [("lost",)]


def test_interval_match_evicts_expired_join_state(spark, job, feed, tmp_path):
    receipts = LandingZone(tmp_path / "receipts")
    feed.add(
        f"1,pay,old,{to_epoch_seconds(0)}",
        f"2,pay,new,{to_epoch_seconds(970)}",
        f"3,create,,{to_epoch_seconds(1000)}",
    )
    receipts.add(
        f"old,card,{to_epoch_seconds(30)}", f"newest,card,{to_epoch_seconds(1000)}"
    )
    payments.interval_match(job(), feed.source, receipts.source)
    for side, retained_key in [("left", "new"), ("right", "newest")]:
        state = (
            spark.read.format("statestore")
            .option("joinSide", side)
            .load(f"{tmp_path}/checkpoint/queries/main")
        )
        assert rows(state.select("key.field0").distinct()) == [(retained_key,)]


@pytest.mark.parametrize(
    ("reset", "warned_at"),
    [
        (ResetPolicy.ROLLING, [10]),
        (ResetPolicy.CALENDAR_DAY, [10, 86411]),
        (ResetPolicy.NEVER, [10]),
    ],
)
def test_warning_is_emitted_immediately_and_once_per_period(
    job, feed, reset, warned_at
):
    def process_clicks(*times):
        feed.add(
            *(f"1,7,north,port,{to_epoch_seconds(seconds)}" for seconds in times),
            f"2,7,north,port,{to_epoch_seconds(times[-1] + 1)}",
        )
        ads.blacklist_warnings(job(), feed.source, limit=2, reset=reset)
        return rows(job().rows("warnings"), "warned_ts")

    assert process_clicks(5, 5, 10) == [(at(10),)]
    assert process_clicks(11, 86400, 86410, 86411) == [
        (at(seconds),) for seconds in warned_at
    ]


def test_visitor_counts_are_upserted_while_hourly_window_is_open(job, feed):
    def run_and_get_minute_counts():
        traffic.running_visitors(job(), feed.source)
        return rows(
            job().table("visitors").current(["minute_start"]), "minute_start", "uv"
        )

    feed.add(view(60, user=1), view(120, user=2))
    assert run_and_get_minute_counts() == [(at(60), 1), (at(120), 2)]
    feed.add(view(0, user=2), view(180, user=1))
    assert run_and_get_minute_counts() == [
        (at(0), 1),
        (at(60), 2),
        (at(120), 2),
        (at(180), 2),
    ]


def test_session_includes_event_exactly_at_gap_boundary(job, tmp_path):
    events = LandingZone(tmp_path / "events", BEHAVIOR_EVENTS.schema)
    events.add((1, 1, 1, "pv", at(0)), (2, 1, 1, "pv", at(60)))
    shoppers.sessions(job(), events.source, gap=MINUTE)
    events.add((1, 1, 1, "buy", at(60)), (3, 1, 1, "pv", at(121)))
    shoppers.sessions(job(), events.source, gap=MINUTE)
    assert rows(job().rows("sessions")) == [
        (1, at(0), at(60), 2, 1, 1),
        (2, at(60), at(60), 1, 1, 0),
    ]


def test_resend_filter_deduplicates_with_bounded_state_retention(job, tmp_path):
    events = LandingZone(tmp_path / "events", BEHAVIOR_EVENTS.schema)
    for _ in range(2):
        events.add(*((None, 1, 1, "pv", at(seconds)) for seconds in (0, 0, 3600, 7200)))
        ingestion.resend_filter(job(), events.source, remember=HOUR)
    assert rows(job().rows("events"), "ts") == [(at(0),), (at(3600),), (at(7200),)]


def test_text_files_are_sequenced_in_arrival_order_and_ingested_once(job, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for name, lines in [
        ("b.csv", [view(9), "broken"]),
        ("a.csv", [view(86400), view(3)]),
    ]:
        (landing_dir / name).write_text("\n".join(lines))
        ingestion.ingest(job(), TextFolder(str(landing_dir)))
    assert rows(job().rows("events"), "seq", "ts") == [
        (0, at(9)),
        (2, at(86400)),
        (3, at(3)),
    ]
    assert len(list(tmp_path.glob("output/events/event_date=*"))) == 2


def test_drain_waits_for_rate_limited_source(job, feed):
    for hour in range(3):
        feed.add(view(3600 * hour))
    traffic.page_views(
        job(drain=True), ParquetFolder(feed.source.path, batch_limit=1), wait=3 * HOUR
    )
    assert rows(job().rows("page_views"), "pv") == [(1,)] * 3


def test_drain_works_with_no_data_batches_disabled_and_is_idempotent(
    spark, feed, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    feed.add(f"1,create,,{to_epoch_seconds(0)}")
    for _ in range(2):
        job = Job(session, f"{tmp_path}/output", f"{tmp_path}/checkpoint", drain=True)
        orders.order_timeouts(job, feed.source)
        assert rows(job.rows("timed_out"), "order_id") == [(1,)]


def test_console_output(spark, feed, tmp_path, capsys):
    feed.add(view(0), "broken")
    traffic.page_views(
        Job(spark, CONSOLE, str(tmp_path / "checkpoint"), drain=True), feed.source
    )
    stdout = capsys.readouterr().out
    assert "page_views, batch 1" in stdout and "|pv" in stdout and "broken" in stdout


def test_console_sink_outputs_same_rows_as_table_sink(
    spark, job, feed, tmp_path, capsys
):
    feed.add(*(view(600 * n) for n in range(40)))
    traffic.sliding_page_views(
        Job(spark, CONSOLE, str(tmp_path / "printing"), drain=True), feed.source
    )
    console_lines = capsys.readouterr().out.splitlines()[2:]
    traffic.sliding_page_views(job(drain=True), feed.source)
    table_df = job().rows("page_views")
    expected = rows(
        table_df.select(*(F.col(name).cast("string") for name in table_df.columns))
    )
    assert (
        len(console_lines) == 4800
        and [tuple(line.strip("|").split("|")) for line in console_lines] == expected
    )


def test_rows_with_far_future_timestamps_are_retained(spark, tmp_path):
    micros = F.lit(
        [to_epoch_seconds(0) * 10**6, to_epoch_seconds(0) * 10**9, 9 * 10**18 + 1]
    )[F.col("seq").cast("int")]
    columns = {
        "user_id": F.col("seq"),
        "item_id": F.col("seq"),
        "ts": F.timestamp_micros(micros),
    }
    carts = (
        spark.range(3).toDF("seq").withColumns(columns | {"behavior": F.lit("cart")})
    )
    carts.write.parquet(f"{tmp_path}/events")
    for run, output in [
        (shoppers.sessions, "sessions"),
        (shoppers.cart_abandonment, "abandoned"),
    ]:
        for drain in (False, True):
            job = Job(
                spark,
                f"{tmp_path}/{output}",
                f"{tmp_path}/restart-{output}",
                drain=drain,
            )
            run(job, ParquetFolder(f"{tmp_path}/events"))
        assert rows(job.rows(output), "user_id") == [(0,), (1,), (2,)]


def test_idle_feed_does_not_block_health_metrics_of_other_feeds(job, feed, tmp_path):
    feed.add("broken", view(70), view(60))
    ingestion.feed_health(
        job(), behavior=feed.source, logins=LandingZone(tmp_path / "silent").source
    )
    health = job().table("health").current(["feed", "minute_start"])
    assert [row[2:] for row in rows(health)] == [(1, 1, 0, None), (2, 0, 1, 10)]


def run_stream_until(
    streaming_job: Job, run: Callable, *sources, until: Callable[[], object]
) -> None:
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(run, streaming_job, *sources)
        deadline = time.monotonic() + 120
        while not (until() or future.done() or time.monotonic() > deadline):
            time.sleep(0.2)
        streaming_job.stop()
        future.result()


def test_faster_input_watermark_survives_restart_of_long_running_job(
    job, feed, tmp_path
):
    receipts = LandingZone(tmp_path / "receipts")
    feed.add(f"2,pay,lost,{to_epoch_seconds(0)}", f"3,create,,{to_epoch_seconds(500)}")
    receipts.add(f"other,card,{to_epoch_seconds(5)}")
    sources = (feed.source, receipts.source)
    second_batch_commit = tmp_path / "checkpoint/queries/main/commits/1"
    run_stream_until(
        job(every=200 * MILLISECOND),
        payments.reconciliation,
        *sources,
        until=second_batch_commit.exists,
    )
    receipts.add(f"another,card,{to_epoch_seconds(6)}")
    payments.reconciliation(job(), *sources)
    assert rows(job().rows("unmatched_pay"), "tx_id") == [("lost",)]


def test_long_running_job_picks_up_new_files(spark, job, feed):
    Timer(1, feed.add, [view(0, user=1), view(1, user=2)]).start()
    streaming_job = job(every=200 * MILLISECOND)
    run_stream_until(
        streaming_job,
        traffic.unique_visitors_bitmap,
        feed.source,
        until=job().table("visitors").batch_ids,
    )
    assert not spark.streams.active
    assert rows(job().table("visitors").current(["window_end"]), "uv") == [(2,)]


def test_rocksdb_state_store_is_used_even_for_small_input(job, feed, tmp_path):
    feed.add(view(0, user=1), view(1, user=2))
    traffic.unique_visitors(job(), feed.source)
    feed.add(view(2, user=2), view(3, user=3))
    traffic.unique_visitors(job(drain=True), feed.source)
    assert rows(job().rows("visitors"), "uv") == [(3,)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint/queries/main/offsets/0").read_text()
    )
