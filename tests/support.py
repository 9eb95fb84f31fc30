"""Helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.definitions import load_sql_definition
from eventlens.sources.feeds import LINE_SCHEMA
from eventlens.sources.locations import ParquetFolder

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_epoch_seconds(seconds: int) -> int:
    """Return ``at(seconds)`` as epoch seconds, the format used in raw feed lines."""
    return int(START.timestamp()) + seconds


def make_arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    fields = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, record, strict=True)) for record in records], fields
    )


def make_df(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def add_sequence_numbers(records: Iterable[Sequence]) -> list[tuple]:
    """Prepend a ``seq`` value to each record, in input order."""
    return [(seq, *record) for seq, record in enumerate(records)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows ``read`` from storage and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def fetch_sql_rows(data_dir: Path, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return _to_sorted_rows(pa.table(connection.sql(statement)))


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: Path) -> int:
    return assert_matches_sql(result, load_sql_definition(name), data_dir)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: Path) -> int:
    """Assert that column names, types and rows match the DuckDB query result. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = _cast_timestamps_to_utc(pa.table(connection.sql(statement)))
    actual = _cast_timestamps_to_utc(result.toArrow())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    return actual.num_rows


class LandingZone:
    """A landing directory that simulates file arrivals for a feed."""

    def __init__(self, folder: Path, schema: str = LINE_SCHEMA):
        folder.mkdir(parents=True)
        self.source = ParquetFolder(str(folder))
        self._folder = folder
        self._schema = schema
        self._next_seq = 0

    def add_table(self, table: pa.Table) -> None:
        pq.write_table(table, staging_path := self._folder / "_landing")
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir())):04}.parquet"
        )

    def add(self, *records: str | tuple) -> None:
        """Write raw lines or typed records as one file, assigning ``seq`` automatically."""
        tuples = (
            record if isinstance(record, tuple) else (record,) for record in records
        )
        self.add_table(
            make_arrow_table(
                self._schema,
                [(seq, *values) for seq, values in enumerate(tuples, self._next_seq)],
            )
        )
        self._next_seq += len(records)


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = (
        _ARROW_TYPES["timestamp"] if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sorted_table = _cast_timestamps_to_utc(table).sort_by(
        [(name, "ascending") for name in table.column_names]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))
