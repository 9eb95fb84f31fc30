"""Test line parsing and the text file and Kafka sources. All malformed text here is synthetic."""

import os
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens.functions import fields
from eventlens.sources.feeds import BEHAVIOR_LINES, LINE_SCHEMA
from eventlens.sources.locations import (
    TOPIC_SCHEMA,
    KafkaTopic,
    ParquetFolder,
    TextFolder,
    source_at,
    topic_records_to_lines,
)
from tests.support import at, to_epoch_seconds, make_df, add_sequence_numbers, rows


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bigint_accepts_only_ascii_digits_with_optional_sign_and_padding(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = {
        "".join(chars)
        for chars in product(["", *"07+-.eL_ \x00\x1f\x7f\x85\xa0\u2003７"], repeat=3)
    }
    texts |= {
        str(sign * 2**63 + offset) for sign in (-1, 1) for offset in (-1, 0)
    } | {"0" * 40 + "1", "0x1F"}

    def parse_bigint_reference(text: str) -> int | None:
        match = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*", text)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    parsed = make_df(session, "text string", zip(texts)).withColumn(
        "number", fields.bigint(F.col("text"))
    )
    assert dict(rows(parsed)) == {text: parse_bigint_reference(text) for text in texts}


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    lines = [
        f" +01 ,2,3,\t,{to_epoch_seconds(5)}\r,extra",
        None,
        "x,2,3,pv",
        "1,2,2147483648,pv,never",
        "1,2,3,pv,",
    ]
    raw_lines = make_df(spark, LINE_SCHEMA, add_sequence_numbers(zip(lines)))
    assert rows(BEHAVIOR_LINES.events(raw_lines)) == [(0, 1, 2, 3, None, at(5))]
    assert [row[2] for row in rows(BEHAVIOR_LINES.rejects(raw_lines))] == [
        "blank",
        "missing_field",
        "bad_id",
        "bad_time",
    ]


def test_strict_parsing_fails_even_if_downstream_filter_would_drop_line(spark):
    events = BEHAVIOR_LINES.events(
        make_df(spark, LINE_SCHEMA, [(7, "1,2,3,buy,never")]), strict=True
    )
    with pytest.raises(PySparkException, match=r"behavior_lines \(bad_time\).*never"):
        events.filter("behavior = 'pv' and ts is not null").select("user_id").count()


def test_text_lines_are_numbered_in_arrival_order_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(600)]
    for file_index, name in enumerate(["z.log", "a.log", "m.log"]):
        (tmp_path / name).write_text(
            "\n".join(lines[200 * file_index : 200 * (file_index + 1)])
        )
        os.utime(
            tmp_path / name,
            (to_epoch_seconds(file_index), to_epoch_seconds(file_index)),
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert rows(TextFolder(str(tmp_path)).read(session, LINE_SCHEMA)) == list(
        enumerate(lines)
    )


def test_parses_source_uris():
    assert source_at("/data/lines") == ParquetFolder("/data/lines")
    assert source_at("text:s3a://bucket/in?limit=8") == TextFolder("s3a://bucket/in", 8)
    assert source_at("kafka://one:9092,two:9092/views") == KafkaTopic(
        "one:9092,two:9092", "views"
    )
    with pytest.raises(ValueError, match="SERVERS/TOPIC"):
        source_at("kafka://one:9092")


def test_kafka_starts_from_earliest_offsets_unless_overridden():
    assert KafkaTopic("one:9092", "views", 500).consumer_options() == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "views",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    topic = KafkaTopic("one:9092", "views", options={"startingOffsets": "latest"})
    assert topic.consumer_options()["startingOffsets"] == "latest"


def test_kafka_records_get_unique_sequence_numbers_in_offset_order(spark):
    records = [(0, 1, b"third"), (1, 0, b"second"), (0, 0, b"first")]
    lines = rows(
        topic_records_to_lines(spark.createDataFrame(records, TOPIC_SCHEMA)),
        "seq",
        "line",
    )
    assert list(dict(lines).values()) == ["first", "second", "third"]
