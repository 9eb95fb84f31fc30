"""Record sources: directories of Parquet or text files, and topics."""

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventlens.files import SharedPath
from eventlens.operators.running import with_running_aggregates, sum_before
from eventlens.scratch import materialize
from eventlens.sources.feeds import LINE_SCHEMA

PARTITION, OFFSET = POSITION = ("topic_partition", "topic_offset")
TOPIC_SCHEMA = "partition int, offset bigint, value binary"

_MAX_TOPIC_PARTITIONS = 1 << 18


@dataclass(frozen=True)
class ParquetFolder:
    """Parquet files with the table's schema. ``batch_limit`` is the maximum number of files per micro-batch."""

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        return (
            _file_stream_reader(spark, self.batch_limit)
            .schema(schema)
            .parquet(_to_stream_path(spark, self.path))
        )


@dataclass(frozen=True)
class TextFolder:
    """Text files with one record per line. ``batch_limit`` is the maximum number of files per micro-batch.

    Text files have no ``seq``, so lines are numbered in file arrival order.
    """

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        _require_line_schema(schema)
        return number_lines(
            materialize(with_row_ids(_with_origin(spark.read.text(self.path))))
        )

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream lines with their source file split, so they can be numbered in each micro-batch."""
        _require_line_schema(schema)
        return _with_origin(
            _file_stream_reader(spark, self.batch_limit).text(
                _to_stream_path(spark, self.path)
            )
        )

    def values(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.path)

    def publish(self, df: DataFrame) -> None:
        df.select("value").write.mode("append").text(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless text records. ``batch_limit`` is the maximum number of records per micro-batch.

    Requires Spark's ``spark-sql-kafka-0-10`` package; ``options`` are passed through to the connector.
    """

    connector: ClassVar[str] = "kafka"

    servers: str
    topic: str
    batch_limit: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        _require_line_schema(schema)
        return topic_records_to_lines(
            spark.read.format(self.connector).options(**self.consumer_options()).load()
        ).drop(*POSITION)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        _require_line_schema(schema)
        return topic_records_to_lines(
            spark.readStream.format(self.connector)
            .options(**self.consumer_options())
            .load()
        )

    def values(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, LINE_SCHEMA).select(F.col("line").alias("value"))

    def publish(self, df: DataFrame) -> None:
        """Write the ``value`` column to the topic. The write fails if the brokers do not acknowledge a record."""
        df.select("value").write.format(self.connector).options(
            **self.producer_options()
        ).save(mode="append")

    def consumer_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        subscription = {"subscribe": self.topic, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **rate_limit,
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
        } | self.options


@dataclass(frozen=True)
class TopicFolder:
    """A file-backed topic: Parquet files with ``TOPIC_SCHEMA``, where each partition's records arrive in offset order.

    ``batch_limit`` is the maximum number of files per micro-batch.
    """

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        _require_line_schema(schema)
        return topic_records_to_lines(
            ParquetFolder(self.path).read(spark, TOPIC_SCHEMA)
        ).drop(*POSITION)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        _require_line_schema(schema)
        return topic_records_to_lines(
            ParquetFolder(self.path, self.batch_limit).stream(spark, TOPIC_SCHEMA)
        )


Source = ParquetFolder | TextFolder | KafkaTopic | TopicFolder
Topic = KafkaTopic | TextFolder


def source_at(address: str) -> Source:
    """The source for ``kafka://SERVERS/TOPIC``, ``topic:FOLDER``, ``text:FOLDER``, or the path of Parquet files.

    The ending ``?limit=N`` sets its ``batch_limit``.
    """
    address, _, limit = address.partition("?limit=")
    batch_limit = int(limit) if limit else None
    if address.startswith("kafka://"):
        servers, _, topic = address.removeprefix("kafka://").partition("/")
        if not (servers and topic):
            raise ValueError(f"expected kafka://SERVERS/TOPIC, not {address}")
        return KafkaTopic(servers, topic, batch_limit)
    if address.startswith("topic:"):
        return TopicFolder(address.removeprefix("topic:"), batch_limit)
    if address.startswith("text:"):
        return TextFolder(address.removeprefix("text:"), batch_limit)
    return ParquetFolder(address, batch_limit)


def topic_records_to_lines(records: DataFrame) -> DataFrame:
    """Convert Kafka records to lines with partition and offset. ``seq`` is unique, but ordered only per partition."""
    seq = F.col("offset") * _MAX_TOPIC_PARTITIONS + F.col("partition")
    return records.select(
        seq, F.col("value").cast("string"), "partition", "offset"
    ).toDF("seq", "line", *POSITION)


def with_position(records: DataFrame) -> DataFrame:
    """Add partition and offset columns if missing. File records use partition 0, with ``seq`` as the offset."""
    return (
        records
        if OFFSET in records.columns
        else records.withColumns({PARTITION: F.lit(0), OFFSET: F.col("seq")})
    )


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add row IDs that are consecutive within each file split. Materialize the result before reusing it."""
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def number_lines(lines: DataFrame, start: int = 0) -> DataFrame:
    """Convert ``origin`` and ``row_id`` to a gapless ``seq`` beginning at ``start``, without sorting the lines."""
    splits_df = lines.groupBy("origin").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("lines")
    )
    split_offsets_df = with_running_aggregates(
        splits_df,
        [],
        ["origin"],
        [F.col("origin.landed")],
        earlier=sum_before(F.col("lines")),
    )
    seq = F.col("earlier") + F.col("row_id") - F.col("first_id") + start
    return lines.join(materialize(split_offsets_df), "origin").select(
        seq.alias("seq"), "line"
    )


def _require_line_schema(schema: str) -> None:
    if schema != LINE_SCHEMA:
        raise ValueError(f"typed rows ({schema}) can only be read from Parquet files")


def _with_origin(text_df: DataFrame) -> DataFrame:
    origin = F.struct(
        F.col("_metadata.file_modification_time").alias("landed"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
    )
    return text_df.select(origin.alias("origin"), F.col("value").alias("line"))


def _file_stream_reader(
    spark: SparkSession, batch_limit: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", batch_limit) if batch_limit else reader


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, as file streams require a directory or glob."""
    if not SharedPath(spark, path).is_file():
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
