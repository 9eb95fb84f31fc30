"""Test table writes under reruns and failures. All malformed lines here are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens import scratch
from eventlens.plans.ads.queries import (
    ad_blacklist_warnings_stream,
    ad_click_cap_rolling,
)
from eventlens.plans.ingestion import loading
from eventlens.plans.payments import ledger
from eventlens.plans.traffic.hourly_table import HourlyTraffic
from eventlens.sinks.batches import BatchTable
from eventlens.sinks.compaction import compact
from eventlens.sinks.partitioned import StagedCommit, overwrite_date_partitions
from eventlens.sources import feeds
from eventlens.sources.locations import TextFolder
from tests.support import at, to_epoch_seconds, make_df, add_sequence_numbers, rows


def views(spark, *visits: tuple):
    return make_df(
        spark,
        feeds.BEHAVIOR_EVENTS.schema,
        add_sequence_numbers((user, 1, 1, "pv", at(t)) for user, t in visits),
    )


def lines(spark, *texts: str):
    return make_df(spark, feeds.LINE_SCHEMA, add_sequence_numbers(zip(texts)))


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    for records in ([(at(86399), 1), (at(86400), 1)], [(at(90000), 2)]):
        events = make_df(spark, "ts timestamp, run int", records)
        table = overwrite_date_partitions(events, str(tmp_path), "ts", events)
    assert rows(table) == [(at(86399), 1), (at(90000), 2)]
    assert {path.name for path in tmp_path.glob("event_date=*")} == {
        "event_date=2024-01-01",
        "event_date=2024-01-02",
    }


def test_batch_add_is_idempotent_and_current_returns_latest_row_per_key(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    schema = "key string, rank int"
    assert table.add(9, make_df(spark, schema, [("a", 1), ("b", 1)]))
    assert table.add(10, make_df(spark, schema, [("a", 2)]))
    assert not table.add(10, make_df(spark, schema, [("a", 3)]))
    assert rows(table.rows()) == [("a", 1), ("a", 2), ("b", 1)]
    assert rows(table.current(["key"])) == [("a", 2), ("b", 1)]


def test_current_reads_snapshot_instead_of_earlier_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id, key in enumerate("abab"):
        table.add(
            batch_id, make_df(spark, "key string, version int", [(key, batch_id)])
        )
        table.snapshot(["key"], every=3)
        assert dict(rows(table.current(["key"]))) == dict(
            zip("abab", range(batch_id + 1))
        )
    assert {Path(file).parent.name for file in table.current(["key"]).inputFiles()} == {
        "rows",
        "batch=3",
    }
    assert table.rows().count() == 4


def test_retire_deletes_only_state_versions_written_by_current_run(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).add(0, spark.range(1))
    state_table = BatchTable(spark, str(tmp_path))
    for batch_id in (1, 2, 4):
        state_table.add(batch_id, spark.range(batch_id))
    state_table.retire(before=2)
    assert state_table.batch_ids() == [2, 4]
    assert [path.name for path in tmp_path.glob("_retired/*")] == ["batch=0"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scope():
        scoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert outer_file.exists() and not scoped_file.exists()


def test_job_preserves_caller_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    ad_blacklist_warnings_stream(session, awkward_dir)
    assert session.conf.getAll == original_conf


def test_load_is_idempotent_and_new_delivery_appends_to_partition(spark, tmp_path):
    first_delivery = {
        feeds.LOGIN_LINES: lines(spark, f"1,a,fail,{to_epoch_seconds(0)}", "broken")
    }
    tables = loading.LoadedTables(spark, str(tmp_path))
    tables.load(first_delivery, "monday")
    tables.load(
        {feeds.LOGIN_LINES: lines(spark, f"2,a,fail,{to_epoch_seconds(1)}")}, "tuesday"
    )
    tables.load(first_delivery, "monday")
    assert rows(tables.events(feeds.LOGIN_LINES), "user_id") == [(1,), (2,)]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine"), "feed", "line") == [
        ("login_lines", "broken")
    ]


def test_strict_load_writes_nothing_if_any_feed_has_invalid_line(spark, tmp_path):
    delivery = {
        feeds.LOGIN_LINES: lines(spark, f"1,a,fail,{to_epoch_seconds(0)}"),
        feeds.RECEIPT_LINES: lines(spark, "t,card,soon"),
    }
    with pytest.raises(loading.InvalidLineError, match="receipt_lines line 0"):
        loading.LoadedTables(spark, str(tmp_path)).load(delivery, "monday", strict=True)
    assert not list(tmp_path.iterdir())


def test_publish_round_trips_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    valid_rows = [
        (1, -2, 3, "pv", at(5)),
        (1, -2, 3, "pv", at(5)),
        (2**63 - 1, 2, 3, None, at(6)),
    ]
    invalid_rows = [
        (None, 2, 3, "pv", at(5)),
        (1, 2, 3, "pv", None),
        (1, 2, 3, "a,b", at(5)),
        (1, 2, 3, "a\nb", at(5)),
    ]
    topic = TextFolder(f"{tmp_path}/topic")
    behavior = make_df(
        spark,
        feeds.BEHAVIOR_EVENTS.schema,
        add_sequence_numbers(valid_rows + invalid_rows),
    )
    assert loading.publish_behavior(behavior, topic, f"{tmp_path}/held") == (3, 4)
    assert (
        rows(
            feeds.BEHAVIOR_LINES.events(
                topic.read(spark, feeds.LINE_SCHEMA), strict=True
            ).drop("seq")
        )
        == valid_rows
    )
    reasons = [
        reason for (reason,) in rows(spark.read.parquet(f"{tmp_path}/held"), "reason")
    ]
    assert reasons == ["missing_value"] * 2 + ["separator_in_text"] * 2


def test_hourly_traffic_merge_is_idempotent_and_atomic(spark, tmp_path):
    table = HourlyTraffic(spark, str(tmp_path))
    table.merge(views(spark, (1, 0), (2, 10), (1, 3600)), "history")
    original_rows = rows(table.read())
    late_views = views(spark, (2, 20), (3, 30), (None, 7200))

    with pytest.raises(PySparkException, match="stopped"):
        table.merge(
            late_views.withColumn(
                "user_id", F.raise_error(F.lit("stopped")).cast("bigint")
            ),
            "late",
        )
    assert rows(table.read()) == original_rows

    assert table.merge(late_views, "late") and not table.merge(late_views, "late")
    assert rows(table.read()) == [(at(0), 4, 3), (at(3600), 1, 1), (at(7200), 1, 0)]
    assert rows(spark.read.parquet(f"{tmp_path}/edition-2/hours"), "window_start") == [
        (at(0),),
        (at(7200),),
    ]


def test_late_receipt_reconciles_previously_unmatched_payment(spark, tmp_path):
    orders = make_df(spark, feeds.ORDER_EVENTS.schema, [(1, 9, "pay", "t", at(0))])
    receipts = make_df(spark, feeds.RECEIPTS.schema, [(1, "t", "card", at(2))])
    assert rows(
        ledger.write_ledger(orders, receipts.limit(0), str(tmp_path)), "status"
    ) == [("unmatched_pay",)]
    ledger.write_ledger(orders, receipts, str(tmp_path))
    entries = ledger.read_ledger(spark, str(tmp_path))
    assert rows(entries, "status") == [("matched",)]

    for corrupted_entries in (
        entries.union(entries),
        entries.limit(0),
        entries.withColumn("pay_seq", F.lit(2).cast("bigint")),
    ):
        with pytest.raises(ledger.UnbalancedLedgerError):
            ledger.check_balance(corrupted_entries, orders, receipts)


def test_click_cap_writes_accepted_clicks_and_warnings_to_separate_tables(
    spark, awkward_dir, tmp_path
):
    labeled_clicks = ad_click_cap_rolling(spark, awkward_dir, str(tmp_path))
    for table, status in [("accepted", "accepted"), ("warnings", "warned")]:
        output = spark.read.parquet(f"{tmp_path}/{table}")
        assert rows(output, "seq") == rows(
            labeled_clicks.filter(F.col("status") == status), "seq"
        )


def test_compaction_writes_each_output_file_in_separate_task(
    spark, tmp_path, monkeypatch
):
    events = spark.range(0, 240, numPartitions=2).withColumn(
        "day", (F.col("id") % 12).cast("int")
    )
    events.write.partitionBy("day").parquet(table_path := f"{tmp_path}/events")
    original_bring_in = StagedCommit.bring_in
    task_ids = []

    def bring_in_spy(commit, staged_path, target_path):
        task_ids.append(Path(staged_path).name.split("-")[1])
        return original_bring_in(commit, staged_path, target_path)

    monkeypatch.setattr(StagedCommit, "bring_in", bring_in_spy)
    compact(spark, table_path)
    assert len(task_ids) == len(set(task_ids)) == 12
    assert rows(spark.read.parquet(table_path)) == rows(events)
