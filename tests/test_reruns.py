"""Reruns on changed input match a fresh run, even after a crash. All malformed lines here are synthetic."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.files import SharedPath
from eventlens.plans import catalog
from eventlens.plans.ingestion import live, repair
from eventlens.plans.ingestion.loading import LoadedTables
from eventlens.plans.logins.corrections import PublishedAlerts
from eventlens.sinks import compaction
from eventlens.sinks.compaction import compact
from eventlens.sources import feeds
from eventlens.streaming.job import Job
from tests.support import (
    LandingZone,
    make_arrow_table,
    at,
    to_epoch_seconds,
    make_df,
    add_sequence_numbers,
    rows,
    rows_moved,
)

SECONDS_PER_DAY = 86_400


def create_data_dir(data_dir: Path, **table_data: list) -> str:
    """Write every input table with the given lines or records, leaving unspecified tables empty."""
    data_dir.mkdir()
    for table in (*feeds.LINE_FEEDS, *feeds.HISTORY_TABLES):
        records = (
            record if isinstance(record, tuple) else (record,)
            for record in table_data.get(table.name, [])
        )
        pq.write_table(
            make_arrow_table(table.schema, add_sequence_numbers(records)),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def crash_at_each_rename(
    monkeypatch,
    action: Callable[[], object],
    on_crash: Callable[[], None] = lambda: None,
):
    """Retry ``action`` until it completes, injecting a crash at its first rename, then its second, and so on."""
    original_rename = SharedPath.rename
    for max_renames in count():
        rename_counter = count()

        def failing_rename(source, target):
            if next(rename_counter) >= max_renames:
                raise InterruptedError
            original_rename(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(SharedPath, "rename", failing_rename)
            try:
                return action()
            except InterruptedError:
                on_crash()


def make_access_log_line(seconds: int) -> str:
    return f"192.0.2.1 - - {at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET /"


VIEWS = [(1, 1, 1, "pv", at(0)), (1, 1, 1, "pv", at(2 * SECONDS_PER_DAY - 1))]
UPDATED_VIEWS = [VIEWS[0], (1, 1, 1, "cart", at(2 * SECONDS_PER_DAY - 1))]
LOGIN_FAILURES = [
    (1, "a", "fail", at(seconds))
    for seconds in (0, 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 1)
]
INPUT_CHANGE_CASES = {
    "hot_items_backfill": ("behavior_events", VIEWS, UPDATED_VIEWS),
    "category_reach_summaries": ("behavior_events", VIEWS, UPDATED_VIEWS),
    "hot_urls_backfill": (
        "access_lines",
        [make_access_log_line(0), make_access_log_line(900)],
        [make_access_log_line(5)],
    ),
    "login_failure_bursts_backfill": (
        "login_events",
        LOGIN_FAILURES,
        [*LOGIN_FAILURES, (1, "a", "success", at(2))],
    ),
    "order_timeout_backfill": (
        "order_events",
        [(1, "create", None, at(0))],
        [(1, "modify", None, at(0))],
    ),
    "ingest_access_lines": (
        "access_lines",
        [make_access_log_line(0), "broken"],
        [make_access_log_line(SECONDS_PER_DAY), make_access_log_line(SECONDS_PER_DAY)],
    ),
    "ingest_csv_feeds": (
        "login_lines",
        ["1,a,fail,5", "broken"],
        [f"1,a,fail,{to_epoch_seconds(5)}", f"2,a,fail,{to_epoch_seconds(5)}"],
    ),
    "rejected_lines": ("login_lines", ["broken"], [f"2,a,fail,{to_epoch_seconds(5)}"]),
    "quarantine_repair_replay": (
        "login_lines",
        ["1;a;fail;5", "broken"],
        [f"1,a,fail,{to_epoch_seconds(5)}"],
    ),
}


@pytest.mark.parametrize("name", INPUT_CHANGE_CASES)
def test_rerun_on_changed_input_matches_fresh_run(
    spark, tmp_path, side_by_side, request, name
):
    def check(name: str) -> None:
        query, (table, *versions) = catalog.queries()[name], INPUT_CHANGE_CASES[name]
        old_dir, new_dir = (
            create_data_dir(tmp_path / f"{name}{n}", **{table: records})
            for n, records in enumerate(versions)
        )
        initial_rows = rows(query(spark, old_dir, f"{tmp_path}/{name}"))
        assert (
            initial_rows
            != rows(query(spark, new_dir, f"{tmp_path}/{name}"))
            == rows(query(spark, new_dir))
        )

    side_by_side(request, check)


@pytest.mark.parametrize(
    ("name", "first", "second", "warned_at"),
    [
        (
            "ad_click_cap_rolling",
            [9] * 100 + [SECONDS_PER_DAY],
            [9] * 101 + [SECONDS_PER_DAY],
            [(at(9),)],
        ),
        (
            "ad_click_cap_calendar_day",
            [9] * 101 + [SECONDS_PER_DAY] * 101,
            [9] * 100 + [SECONDS_PER_DAY] * 101,
            [(at(SECONDS_PER_DAY),)],
        ),
    ],
)
def test_click_cap_rerun_retracts_stale_warning(
    spark, tmp_path, name, first, second, warned_at
):
    for run, click_times in enumerate([first, second]):
        data_dir = create_data_dir(
            tmp_path / str(run),
            ad_clicks=[(1, 7, "north", "port", at(t)) for t in click_times],
        )
        catalog.queries()[name](spark, data_dir, f"{tmp_path}/output")
    assert (
        rows(spark.read.parquet(f"{tmp_path}/output/warnings"), "warned_ts")
        == warned_at
    )
    assert list(tmp_path.glob("output/warnings/_retired/*/old/event_date=*/*.parquet"))


def test_incremental_merge_deduplicates_overlapping_deliveries(spark, tmp_path):
    early_line = f"2,1,1,pv,{to_epoch_seconds(5)}"
    late_line = f"3,1,1,pv,{to_epoch_seconds(5)}"
    for run, (lines, totals) in enumerate(
        [
            ([early_line], (2, 2)),
            ([late_line], (3, 3)),
            ([late_line, late_line], (4, 3)),
        ]
    ):
        data_dir = create_data_dir(
            tmp_path / str(run), behavior_events=VIEWS[:1], behavior_lines=lines
        )
        assert rows(
            catalog.queries()["hourly_traffic_merge"](
                spark, data_dir, f"{tmp_path}/out"
            )
        ) == [(at(0), *totals)]


def test_interrupted_quarantine_replay_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    tables = LoadedTables(spark, str(tmp_path))
    login_feeds = [feeds.LOGIN_LINES]
    for delivery_id, lines in [
        (
            "10:00",
            [
                f"1,a,fail,{to_epoch_seconds(0)}",
                f'"2";a;fail; {to_epoch_seconds(1)}999 ;x',
            ],
        ),
        ("11:00", ["?"] * 2),
    ]:
        tables.load(
            {
                feeds.LOGIN_LINES: make_df(
                    spark, feeds.LINE_SCHEMA, add_sequence_numbers(zip(lines))
                )
            },
            delivery_id,
        )
    for _ in range(2):
        crash_at_each_rename(
            monkeypatch, lambda: repair.replay_quarantine(tables, login_feeds)
        )
        assert rows(repair.get_line_statuses(tables, login_feeds).drop("feed")) == [
            (0, "loaded", at(0), None),
            (0, "quarantined", None, None),
            (1, "quarantined", None, None),
            (1, "repaired", at(1), f"2,a,fail,{to_epoch_seconds(1)},x"),
        ]


def test_corrections_are_applied_and_recorded_once(spark, tmp_path, monkeypatch):
    late_events = [
        (1, "a", "success", at(2)),
        (1, "a", "fail", at(SECONDS_PER_DAY + 2)),
        *[(2, "a", "fail", at(2 * SECONDS_PER_DAY))] * 2,
    ]
    logins = make_df(
        spark,
        feeds.LOGIN_EVENTS.schema,
        add_sequence_numbers(
            [*LOGIN_FAILURES, (3, "a", "logout", at(3 * SECONDS_PER_DAY)), *late_events]
        ),
    )
    published = PublishedAlerts(spark, str(tmp_path))
    for expected_alert_times in (
        [at(0), at(SECONDS_PER_DAY)],
        [at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY)],
    ):
        published.publish(logins)
        assert rows(published.alerts(), "first_ts") == list(zip(expected_alert_times))
        crash_at_each_rename(monkeypatch, lambda: published.correct(logins))
        assert rows(published.alerts(), "first_ts", "failures") == [
            (at(SECONDS_PER_DAY), 3),
            (at(2 * SECONDS_PER_DAY), 2),
        ]
        assert [row[2] for row in rows(published.corrections())] == [
            "retracted",
            "revised",
            "added",
        ]


@pytest.fixture
def scattered(spark, tmp_path) -> str:
    """Return the path of a table with three date partitions (one null) of four files each."""
    date = F.date_from_unix_date(F.nullif(F.col("id") % 3, F.lit(0)).cast("int"))
    events = spark.range(12_000, numPartitions=4).withColumns(
        {"noise": F.xxhash64("id"), "event_date": date}
    )
    events.write.partitionBy("event_date").parquet(path := f"{tmp_path}/a table")
    return path


def test_compaction_reports_each_partition_and_skips_compacted_partitions(
    spark, scattered
):
    original_rows = rows(spark.read.parquet(scattered))
    table_path = SharedPath(spark, scattered)
    target_bytes = int(2.5 * max(table_path.data_files().values()))
    assert [row[1:] for row in rows(compact(spark, scattered, target_bytes))] == [
        (4, 4000, 2, 4000)
    ] * 3
    compacted_files = table_path.data_files()
    compact(spark, scattered, target_bytes)
    assert table_path.data_files() == compacted_files
    assert rows(compact(spark, scattered), "files_after") == [(1,)] * 3
    assert rows(spark.read.parquet(scattered)) == original_rows


def test_interrupted_compaction_resumes_without_data_loss(
    spark, scattered, monkeypatch
):
    def assert_no_missing_rows() -> None:
        assert spark.read.parquet(scattered).distinct().count() == 12_000

    report = crash_at_each_rename(
        monkeypatch, lambda: compact(spark, scattered), assert_no_missing_rows
    )
    assert rows(report, "files_after", "rows_after") == [(1, 4000)] * 3


def test_compaction_keeps_original_files_on_checksum_mismatch(
    spark, scattered, monkeypatch
):
    original_files = SharedPath(spark, scattered).data_files()
    call_counter = count()
    monkeypatch.setattr(
        compaction, "checksum", lambda *_: F.count("*") + next(call_counter)
    )
    with pytest.raises(compaction.RowMismatchError):
        compact(spark, scattered)
    assert SharedPath(spark, scattered).data_files() == original_files


def test_compaction_counts_merges_and_validates_in_one_scan_each(spark, scattered):
    for expected_scans in (3, 1):
        with rows_moved(spark) as metrics:
            report = compact(spark, scattered)
        assert metrics["read"] == expected_scans * 12_000
        assert (
            rows(report, "rows_before", "files_after", "rows_after")
            == [(4000, 1, 4000)] * 3
        )


def test_compaction_keeps_original_files_when_read_drops_row(
    spark, scattered, monkeypatch
):
    original_files = SharedPath(spark, scattered).data_files()
    original_read = compaction._rows
    monkeypatch.setattr(
        compaction, "_rows", lambda *args: original_read(*args).filter("id != 7")
    )
    with pytest.raises(compaction.RowMismatchError):
        compact(spark, scattered)
    assert SharedPath(spark, scattered).data_files() == original_files


def test_compaction_keeps_original_files_when_write_corrupts_value(
    spark, scattered, monkeypatch
):
    original_files = SharedPath(spark, scattered).data_files()
    df_class = type(spark.range(0))
    # Simulate a writer that corrupts one value.
    original_write = df_class.write.fget
    corrupted_noise = F.when(F.col("id") != 7, F.col("noise"))
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: original_write(df.withColumn("noise", corrupted_noise))),
    )
    with pytest.raises(compaction.RowMismatchError):
        compact(spark, scattered)
    assert SharedPath(spark, scattered).data_files() == original_files


def test_compaction_preserves_nulls_and_duplicates_and_counts_empty_files(
    spark, tmp_path
):
    edge_cases = [(1, None), (1, None), (None, ""), (None, None), (2, " A ")]
    table_path = tmp_path / "a+b c"
    files_by_day = {
        "1": [edge_cases, edge_cases, []],
        "2": [[], []],
        "3": [[]],
        "4 %2F+": [edge_cases],
    }
    assert rows(compact(spark, str(table_path))) == []
    for day, files in files_by_day.items():
        partition = LandingZone(table_path / f"day={day}")
        for records in files:
            partition.add_table(make_arrow_table("id bigint, text string", records))
    expected_report = [
        ("day=1", 3, 10, 1, 10),
        ("day=3", 1, 0, 1, 0),
        ("day=4 %2F+", 1, 5, 1, 5),
    ]
    original_rows = rows(spark.read.parquet(str(table_path)))
    assert rows(compact(spark, str(table_path))) == expected_report
    assert rows(spark.read.parquet(str(table_path))) == original_rows


def test_compaction_returns_empty_report_when_all_files_are_empty(spark, tmp_path):
    partition = LandingZone(tmp_path / "day=1")
    partition.add()
    partition.add()
    assert rows(compact(spark, str(tmp_path))) == []


def test_file_added_during_compaction_is_merged_and_reported(
    spark, tmp_path, monkeypatch
):
    partition = LandingZone(tmp_path / "day=1")
    late_lines = ["c"]
    original_merge = compaction._merge
    partition.add("a")
    partition.add("b")

    def merge_with_late_file(*args):
        if late_lines:
            partition.add(late_lines.pop())
        return original_merge(*args)

    monkeypatch.setattr(compaction, "_merge", merge_with_late_file)
    assert rows(compact(spark, str(tmp_path))) == [("day=1", 2, 2, 1, 3)]


def test_stream_resumes_after_output_is_compacted(spark, tmp_path):
    feed = LandingZone(tmp_path / "feed")
    for seconds in range(3):
        feed.add(f"1,1,1,pv,{to_epoch_seconds(seconds)}")
        live.ingest(
            job := Job(spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint"),
            feed.source,
        )
        assert rows(compact(spark, f"{tmp_path}/output/events"), "files_after") == [
            (1,)
        ]
    assert rows(job.rows("events"), "seq") == [(0,), (1,), (2,)]
