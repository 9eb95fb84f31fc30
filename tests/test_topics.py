"""Tests for publishing to and streaming from a topic, using a fake Kafka connector that needs no broker."""

import os
from collections import defaultdict
from itertools import count, cycle
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventlens.plans.ingestion.live import consume_topic
from eventlens.plans.ingestion.loading import publish_behavior
from eventlens.plans.items import live, reports
from eventlens.plans.web import live as web
from eventlens.plans.web.reports import hot_urls
from eventlens.sources.feeds import ACCESS_LINES, BEHAVIOR_EVENTS, LINE_SCHEMA
from eventlens.sources.locations import TOPIC_SCHEMA, KafkaTopic, TopicFolder
from eventlens.streaming.job import Job
from eventlens.streaming.replay import run_once
from tests.support import (
    make_arrow_table,
    at,
    to_epoch_seconds,
    make_df,
    add_sequence_numbers,
    rows,
)

PARTITION_ASSIGNMENTS = [0, 0, 0, 0, 1, 1, 2]
ACCESS_LOG_LINES = [
    f"192.0.2.1 - - {at(n):%d/%m/%Y:%H:%M:%S} +0000 GET /{n * n % 17}"
    for n in range(3600)
]


def make_file_backed_connector(topics_dir: Path) -> type[DataSource]:
    """Build a data source that stores each topic in one file and reads it as three skewed topic partitions.

    The classes are defined locally so that they are pickled by value and shipped to the Python workers.
    """

    def read_records(topic: str) -> list[tuple]:
        offsets = defaultdict(count)
        values = (topics_dir / topic).read_bytes().splitlines()
        return [
            (partition, next(offsets[partition]), value)
            for partition, value in zip(cycle(PARTITION_ASSIGNMENTS), values)
        ]

    class TopicBatchReader(DataSourceReader):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            return iter(read_records(self.topic))

    class TopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = read_records(self.topic)
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.topic)[start["offset"] : end["offset"]])

    class TopicWriter(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, iterator):
            with (topics_dir / self.topic).open("a") as topic_file:
                topic_file.write("".join(f"{value}\n" for (value,) in iterator))
            return WriterCommitMessage()

    class FileBackedTopics(DataSource):
        def schema(self):
            return "partition int, offset bigint, value binary"

        def reader(self, schema):
            return TopicBatchReader(self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return TopicStreamReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return TopicWriter(self.options["topic"])

    return FileBackedTopics


@pytest.fixture
def topic(spark, tmp_path, monkeypatch) -> KafkaTopic:
    connector = make_file_backed_connector(tmp_path)
    spark.dataSource.register(connector)
    monkeypatch.setattr(KafkaTopic, "connector", connector.name())
    return KafkaTopic("broker.invalid:9092", "behavior")


def test_streaming_ranking_of_published_events_matches_batch(spark, topic, tmp_path):
    page_views = [
        (1, 10, 1, "pv", at(0)),
        (2, 20, 1, "pv", at(400)),
        (2, 20, 1, "pv", at(400)),
    ]
    behavior_df = make_df(
        spark, BEHAVIOR_EVENTS.schema, add_sequence_numbers(page_views)
    )
    assert publish_behavior(behavior_df, topic, f"{tmp_path}/held").published == 3
    assert rows(topic.values(spark)) == [
        (f"1,10,1,pv,{to_epoch_seconds(0)}",),
        *[(f"2,20,1,pv,{to_epoch_seconds(400)}",)] * 2,
    ]

    job = Job(spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint", drain=True)
    live.hot_items(job, topic)
    assert rows(job.rows("ranking")) == rows(reports.hot_items(behavior_df))


def test_in_order_feed_on_skewed_partitions_has_no_late_requests(
    spark, topic, tmp_path
):
    (tmp_path / topic.topic).write_text("\n".join(ACCESS_LOG_LINES))
    assert run_once(spark, web.late_requests, topic).rows("late_requests").isEmpty()


@pytest.mark.parametrize("batch_limit", [None, 1, 3])
def test_partition_lag_does_not_affect_ranking(spark, tmp_path, batch_limit):
    records_by_partition = defaultdict(list)
    for partition, line in zip(cycle(PARTITION_ASSIGNMENTS), ACCESS_LOG_LINES):
        records_by_partition[partition].append(
            (partition, len(records_by_partition[partition]), line.encode())
        )
    fast, medium, slow = records_by_partition.values()
    for file_index, records in enumerate(
        [fast[:1500] + medium[:9] + slow[:1], fast[1500:], slow[1:], medium[9:]]
    ):
        pq.write_table(
            make_arrow_table(TOPIC_SCHEMA, records),
            file_path := tmp_path / f"{file_index}.parquet",
        )
        os.utime(
            file_path, (to_epoch_seconds(file_index), to_epoch_seconds(file_index))
        )

    source = TopicFolder(str(tmp_path), batch_limit)
    ranking_df = (
        run_once(spark, web.hot_urls, source).table("ranking").current(web.RANKING_KEY)
    )
    assert rows(ranking_df) == rows(
        hot_urls(ACCESS_LINES.events(source.read(spark, LINE_SCHEMA)))
    )
    assert (
        run_once(spark, web.late_requests, source, drain=False)
        .rows("late_requests")
        .isEmpty()
    )


def test_lateness_is_per_partition_and_quarantined_records_keep_partition_and_offset(
    spark, tmp_path
):
    def encode_page_view(seconds: int) -> bytes:
        return f"1,2,3,pv,{to_epoch_seconds(seconds)}".encode()

    (topic_dir := tmp_path / "topic").mkdir()
    batches = [
        [(0, 0, encode_page_view(100)), (0, 1, None)],
        [
            (0, 2, encode_page_view(98)),
            (40, 0, encode_page_view(5)),
            (40, 1, encode_page_view(4)),
        ],
    ]
    for file_index, records in enumerate(batches):
        pq.write_table(
            make_arrow_table(TOPIC_SCHEMA, records), topic_dir / f"{file_index}.parquet"
        )
        consume_topic(
            job := Job(spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint"),
            TopicFolder(str(topic_dir)),
        )
    position_columns = "topic_partition", "topic_offset"
    lateness_rows = rows(
        job.rows("records"), *position_columns, "seconds_behind", "is_late"
    )
    assert lateness_rows == [
        (0, 0, 0, False),
        (0, 2, 2, True),
        (40, 0, 0, False),
        (40, 1, 1, False),
    ]
    assert rows(job.rows("quarantine/behavior_lines"), *position_columns, "reason") == [
        (0, 1, "blank")
    ]
