"""Tests that streaming state size and write volume scale with new rows rather than job uptime."""

import os
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans.ads import live as ads
from eventlens.plans.ingestion import live as ingestion
from eventlens.plans.orders import live as orders
from eventlens.plans.payments.queries import payment_reconciliation_job
from eventlens.plans.traffic import live as traffic
from eventlens.sinks.batches import BatchTable
from eventlens.sources.feeds import BEHAVIOR_EVENTS, LINE_SCHEMA, ORDER_LINES
from eventlens.sources.locations import ParquetFolder
from eventlens.streaming.job import Job
from eventlens.streaming.replay import (
    BYTES_PER_TASK,
    FILES_PER_BATCH,
    compute_lateness_bound,
    replay,
    run_once,
)
from tests import awkward_data
from tests.support import (
    LandingZone,
    make_arrow_table,
    assert_matches_reference_sql,
    at,
    to_epoch_seconds,
    make_df,
    add_sequence_numbers,
    rows,
)


@pytest.fixture
def job(spark, tmp_path):
    return partial(Job, spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint")


def write_landing_files(table: pa.Table, landing_dir, arrival_order: list[int]) -> None:
    """Split a table into Parquet files whose modification times follow ``arrival_order``."""
    landing_dir.mkdir()
    rows_per_file = -(-table.num_rows // len(arrival_order))
    for arrival_index, part in enumerate(arrival_order):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            file := landing_dir / f"{part}.parquet",
        )
        os.utime(
            file, (to_epoch_seconds(arrival_index), to_epoch_seconds(arrival_index))
        )


def test_click_cap_writes_only_changed_keys_of_large_state(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    columns = {
        "user_id": F.col("seq"),
        "ad_id": F.lit(7).cast("bigint"),
        "ts": F.lit(at(0)),
    }
    session.range(10**6).toDF("seq").withColumns(columns).write.parquet(
        f"{tmp_path}/history"
    )
    feed = LandingZone(tmp_path / "feed")
    feed.add(
        *(f"{user % 5},7,north,port,{to_epoch_seconds(5)}" for user in range(10)),
        f"1,7,north,port,{to_epoch_seconds(6)}",
    )

    job = Job(session, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    ads.click_cap(
        job, feed.source, history=ParquetFolder(f"{tmp_path}/history"), limit=2
    )
    assert rows(job.rows("clicks").groupBy("status").count()) == [
        ("accepted", 5),
        ("warned", 5),
    ]
    state_updates = job.state("open_periods").changes().filter("batch >= 0")
    assert rows(state_updates, "user_id", "used") == [(user, 3) for user in range(5)]


def test_running_visitors_writes_only_changed_state_and_cleans_up_previous_runs(
    job, tmp_path
):
    feed = LandingZone(tmp_path / "feed")
    for users in (range(500), [1000], [1001]):
        feed.add(*(f"{user},1,1,pv,{to_epoch_seconds(0)}" for user in users))
        traffic.running_visitors(job(), feed.source)
    assert rows(job().table("visitors").current(["minute_start"]), "uv") == [(502,)]
    assert rows(
        job().state("first_seen").changes().groupBy("batch").count(), "count"
    ) == [(2,), (2,), (501,)]
    assert len(job().state("minutes").batch_ids()) == 2


def test_upsert_table_bounds_directory_count_and_deletes_only_its_own(spark, tmp_path):
    for run_batch_ids in (range(2), range(2, 12)):
        table = BatchTable(spark, str(tmp_path))
        for batch_id in run_batch_ids:
            table.add(
                batch_id,
                make_df(spark, "key int, version int", [(min(batch_id, 1), batch_id)]),
            )
            table.snapshot(["key"], every=2)
            assert len(table.batch_ids()) <= 4
    assert rows(table.current(["key"])) == [(0, 0), (1, 11)]
    assert rows(table.changes(before=11), "version") == [(0,), (9,), (10,)]
    assert {path.name for path in tmp_path.glob("_retired/*")} == {
        "batch=0",
        "batch=1",
        "_snapshot-1",
    }


def test_replay_of_many_files_keeps_state_bounded(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH, 4)
    lines = [
        f"{order},create,,{to_epoch_seconds(order - 30 * (order % 7 == 0))}"
        for order in range(4000)
    ]
    write_landing_files(
        make_arrow_table(LINE_SCHEMA, add_sequence_numbers(zip(lines))),
        tmp_path / "order_lines.parquet",
        list(range(40)),
    )
    assert compute_lateness_bound(session, tmp_path, ORDER_LINES) < timedelta(
        seconds=130
    )

    job = replay(session, tmp_path, orders.order_timeouts, ORDER_LINES)
    assert rows(job.rows("timed_out"), "order_id") == list(zip(range(4000)))
    state_reader = session.read.format("statestore").option(
        "path", f"{job.checkpoint}/queries/main"
    )
    assert (
        0
        < max(
            state_reader.option("batchId", batch_id).load().count()
            for batch_id in (0, 4, 9)
        )
        < 600
    )


def test_replay_drops_no_rows_when_files_arrive_out_of_order(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH, 2)
    write_landing_files(
        awkward_data.tables()["order_lines"],
        tmp_path / "order_lines.parquet",
        [0, 4, 5, 3, 2, 1],
    )
    write_landing_files(
        awkward_data.tables()["receipt_lines"],
        tmp_path / "receipt_lines.parquet",
        [2, 0, 1],
    )
    assert_matches_reference_sql(
        payment_reconciliation_job(session, tmp_path),
        "payment_reconciliation_job",
        awkward_dir,
    )


def test_state_partitions_scale_with_input_size_regardless_of_session_config(
    spark, tmp_path
):
    events = [(user, 1, None, "pv", at(user)) for user in range(2000)]
    feed = LandingZone(tmp_path / "feed", BEHAVIOR_EVENTS.schema)
    feed.add(*events, *events)
    session = spark.newSession()
    session.conf.set(
        BYTES_PER_TASK, (tmp_path / "feed" / "0001.parquet").stat().st_size // 20 + 1
    )

    job = run_once(session, ingestion.resend_filter, feed.source, drain=False)
    state_metadata = session.read.format("state-metadata").load(
        f"{job.checkpoint}/queries/main"
    )
    assert rows(state_metadata, "numPartitions") == [(20,)]
    assert rows(job.rows("events")) == events
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_drained_replay_matches_reference_with_small_tasks(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(
        BYTES_PER_TASK, (awkward_dir / "order_lines.parquet").stat().st_size // 9
    )
    result = payment_reconciliation_job(session, awkward_dir)
    assert (
        assert_matches_reference_sql(result, "payment_reconciliation_job", awkward_dir)
        > 0
    )
