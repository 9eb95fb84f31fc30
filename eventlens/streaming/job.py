"""Shared streaming job runtime: parsing with quarantine, named outputs, checkpoint recovery and draining."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import timedelta
from functools import cache, partial
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens import scratch
from eventlens.files import SharedPath
from eventlens.functions.times import interval
from eventlens.operators.combine import union_all
from eventlens.session import defaults, overrides, streaming_defaults
from eventlens.sinks.batches import BatchTable, publish_once
from eventlens.sinks.console import print_rows
from eventlens.sinks.partitioned import PartitionedTable
from eventlens.sources.feeds import Feed, Table
from eventlens.sources.locations import (
    POSITION,
    ParquetFolder,
    Source,
    TextFolder,
    number_lines,
    with_position,
    with_row_ids,
)
from eventlens.streaming.micro_batch import MicroBatch
from eventlens.streaming.signals import Signals

_log = logging.getLogger(__name__)

CONSOLE = "console"
QUARANTINE = "quarantine"

_JOB_ID_FILE = "_job-id"
# A query copies the session config on startup, so jobs in other threads must not restore the config until it is done.
_start_lock = Lock()

Step = Callable[[MicroBatch], None]


class Job:
    """A single run of a streaming job.

    output: the output directory, with one table per named output, or ``"console"``.
    checkpoint: the checkpoint location. A later run with the same location resumes where this one stopped.
    strict: fail on an invalid record instead of writing it to ``<output>/quarantine/<feed>``.
    every: the trigger interval for a long-running job. If omitted, the run processes the available data
        and returns, leaving open windows for the next run.
    drain: treat the input as complete, closing all windows and firing all timeouts. This is irreversible.
    state_partitions: the number of state partitions in the first run, unless the session sets shuffle partitions.
    tuning: Spark config for this job's queries, which takes precedence over the session config.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        strict: bool = False,
        every: timedelta | None = None,
        drain: bool = False,
        state_partitions: int | None = None,
        tuning: Mapping[str, str] | None = None,
    ):
        if drain and every is not None:
            raise ValueError("a job cannot both keep running and drain")
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint
        self.strict = strict
        self.every = every
        self.drain = drain
        self.signals = Signals(spark, f"{checkpoint}/signals")
        self._feeders: list[DataStreamWriter] = []
        self._companions: list[DataStreamWriter] = []
        self._table_at = cache(partial(BatchTable, spark))
        self._settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        self._tuning = tuning or {}
        self._reviewed: dict[str, int] = {}
        self._sources: list[Source] = []
        self._stopping = Event()

    def read(self, source: Source, table: Table, positions: bool = False) -> DataFrame:
        """Read a table as a stream. For a raw feed, return its valid records parsed into typed rows.

        With ``positions``, include each record's source partition and offset.
        """
        raw_df = self.records(source, table)
        if not isinstance(table, Feed):
            return raw_df
        if not self.strict:
            self._companions.append(
                self._appender(f"{QUARANTINE}/{table.name}", table.rejects(raw_df))
            )
        if positions:
            return table.events(with_position(raw_df), self.strict, keep=POSITION)
        return table.events(raw_df, self.strict)

    def records(self, source: Source, table: Table) -> DataFrame:
        """Read a source as a stream of raw, unparsed records."""
        if isinstance(source, TextFolder):
            source = self._numbered(source.stream(self.spark, table.schema), table.name)
        self._sources.append(source)
        return source.stream(self.spark, table.schema)

    def run(self, stream_df: DataFrame, batch_fn: Step, mode: str = "append") -> None:
        """Call ``batch_fn`` for each micro-batch of the stream, blocking until the run ends."""
        self._run(self._stepper("main", stream_df, batch_fn).outputMode(mode))

    def write(self, output: str, stream_df: DataFrame, mode: str = "append") -> None:
        """Append the stream to an output, blocking until the run ends."""
        self.run(stream_df, self._passing_on(output), mode)

    def upsert(self, output: str, aggregated_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert the updated rows of a streaming aggregation into an output, blocking until the run ends."""
        self.run(aggregated_df, self._passing_on(output, key), mode="update")

    def write_partitioned(
        self, output: str, stream_df: DataFrame, *partition_by: str
    ) -> None:
        """Append the stream to a table partitioned by the given columns, blocking until the run ends."""
        if self.output == CONSOLE:
            self.write(output, stream_df)
        else:
            table = PartitionedTable(
                self.spark, f"{self.output}/{output}", *partition_by
            )
            self.run(stream_df, lambda batch: batch.pass_to(table.append))

    def stop(self) -> None:
        """Request shutdown from another thread or a signal handler. The next run retries any unfinished batch."""
        self._stopping.set()

    def table(self, output: str) -> BatchTable:
        return self._table_at(f"{self.output}/{output}")

    def rows(self, *outputs: str) -> DataFrame:
        """Return the union of all rows appended to the given outputs so far."""
        return union_all(self.table(output).rows() for output in outputs)

    def emit(
        self, output: str, batch_id: int, df: DataFrame, key: Sequence[str] = ()
    ) -> bool:
        """Write a batch to an output idempotently. Return False if an earlier attempt already wrote it."""
        if self.output == CONSOLE:
            print_rows(
                f"{output}, batch {batch_id}",
                scratch.materialize(df, reader=self.spark),
            )
            return True
        was_written = self.table(output).add(batch_id, df)
        if key:
            self.table(output).snapshot(key)
        return was_written

    def state(self, name: str) -> BatchTable:
        """Return the table that persists the state ``name`` across micro-batches."""
        return self._table_at(f"{self.checkpoint}/carried/{name}")

    def start_from(self, name: str, initial_state_fn: Callable[[], DataFrame]) -> None:
        """Initialize the state ``name`` for the first micro-batch. This is a no-op on restart."""
        if not self.state(name).batch_ids() and not self._query_folder("main").exists():
            self.state(name).add(-1, initial_state_fn())

    def _passing_on(self, output: str, key: Sequence[str] = ()) -> Step:
        return lambda batch: batch.pass_to(
            lambda batch_id, df: self.emit(output, batch_id, df, key)
        )

    def _query_folder(self, query_name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.checkpoint}/queries/{query_name}")

    def _stepper(
        self, query_name: str, stream_df: DataFrame, batch_fn: Step
    ) -> DataStreamWriter:
        checkpoint_dir = self._query_folder(query_name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(self, batch_df, batch_id, checkpoint_dir / "offsets")
            with scratch.scope():
                batch_fn(batch)
                batch.finish()

        return stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", str(checkpoint_dir)
        )

    def _appender(self, output: str, stream_df: DataFrame) -> DataStreamWriter:
        if self.output == CONSOLE:
            return self._stepper(output, stream_df, self._passing_on(output))
        sink_options = {
            "path": str(self.table(output).path),
            "checkpointLocation": str(self._query_folder(output)),
        }
        return stream_df.writeStream.format("parquet").options(**sink_options)

    def _numbered(self, text_df: DataFrame, feed_name: str) -> ParquetFolder:
        """Register an upstream query that assigns a sequence number (``seq``) to each line of text."""
        numbered_table = BatchTable(
            self.spark, f"{self.checkpoint}/numbered/{feed_name}"
        )
        numbered_table.path.make_folder()
        counter_name = f"{feed_name}_count"

        def assign_sequence_numbers(batch: MicroBatch) -> None:
            lines_df = batch.stored(with_row_ids)
            start_seq = batch.noted(counter_name, 0)
            numbered_table.add(batch.id, number_lines(lines_df, start_seq))
            batch.note(counter_name, start_seq + lines_df.count())

        self._feeders.append(
            self._stepper(f"numbering/{feed_name}", text_df, assign_sequence_numbers)
        )
        return ParquetFolder(str(numbered_table.folder("*")))

    def _claim_output(self) -> None:
        """Bind the output to this checkpoint. With a different one, new batches would be skipped as already written."""
        checkpoint = SharedPath(self.spark, self.checkpoint)
        output = SharedPath(self.spark, self.output)
        publish_once(
            checkpoint,
            _JOB_ID_FILE,
            lambda temp_path: temp_path.write_text(uuid.uuid4().hex),
        )
        job_id = (checkpoint / _JOB_ID_FILE).read_text()
        publish_once(
            output, _JOB_ID_FILE, lambda temp_path: temp_path.write_text(job_id)
        )
        if (output / _JOB_ID_FILE).read_text() != job_id:
            raise RuntimeError(
                f"{output} was written under another restart location; a fresh run needs a new output"
            )

    def _run(self, main_writer: DataStreamWriter) -> None:
        upstream_writers = self._feeders
        writers = [main_writer, *self._companions]
        self._feeders, self._companions = [], []
        if self.output != CONSOLE:
            self._claim_output()
        if self.signals.input_has_ended() and not self.drain:
            raise RuntimeError(
                f"the job at {self.checkpoint} was drained; all further rows would be late"
            )
        self.signals.restore_clocks()
        if self.every is not None:
            self._await(upstream_writers + writers)
            return
        self._await(upstream_writers)
        if self.drain:
            self._drain(writers)
        else:
            self._await(writers)

    def _drain(self, writers: list[DataStreamWriter]) -> None:
        if any(source.batch_limit for source in self._sources):
            # Process the backlog first so the end-of-input signal is not read before rate-limited records.
            self._await(writers)
        if self._stopping.is_set():
            return
        self.signals.end_input()
        last_progress = self._await(writers)[0].lastProgress
        # A watermark takes effect in the batch after the one that advanced it. Spark usually runs a no-data
        # micro-batch for that, but not for every source or config.
        if (
            last_progress
            and last_progress.numInputRows
            and "watermark" in last_progress.eventTime
        ):
            self.signals.end_input()
            self._await(writers)

    def _await(self, writers: list[DataStreamWriter]) -> list[StreamingQuery]:
        """Run queries concurrently until all have terminated. If one fails, stop the others."""
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": interval(self.every)}
        )
        with ExitStack() as stack:
            queries = []
            with (
                _start_lock,
                streaming_defaults(self.spark),
                defaults(self.spark, self._settings),
                overrides(self.spark, self._tuning),
            ):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(self._review, queries[-1])
                    stack.callback(queries[-1].stop)
            active_queries = queries
            while active_queries and not self._stopping.is_set():
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                for query in active_queries:
                    self._review(query)
        return queries

    def _review(self, query: StreamingQuery) -> None:
        """Log late row counts and save each input's max event time for batches completed since the last call."""
        last_seen_batch_id = self._reviewed.get(query.id, -1)
        last_progress = query.lastProgress
        if last_progress is None:
            return
        for progress in (
            [last_progress]
            if last_progress.batchId <= last_seen_batch_id + 1
            else query.recentProgress
        ):
            if (
                progress.batchId > last_seen_batch_id
                and "addBatch" in progress.durationMs
            ):
                self._reviewed[query.id] = progress.batchId
                self.signals.remember_clocks(progress.observedMetrics)
                if late_count := sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ):
                    _log.warning(
                        "batch %d: at least %d rows came too late for the wait",
                        progress.batchId,
                        late_count,
                    )
