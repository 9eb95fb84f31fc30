"""Access to a micro-batch's input rows, outputs and cross-batch state."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.files import SharedPath
from eventlens.functions.times import MAX_EPOCH_MICROS, micros
from eventlens.scratch import materialize
from eventlens.sinks.batches import latest
from eventlens.streaming.signals import MAX_CLOCK_MICROS

if TYPE_CHECKING:
    from eventlens.streaming.job import Job


class MicroBatch:
    """The context passed to a job's batch function. Writes are idempotent, keyed by batch ID.

    A batch only reads state written by earlier batches, so a retry after a failure starts from the same rows.
    """

    def __init__(
        self, job: Job, rows: DataFrame, batch_id: int, offsets_dir: SharedPath
    ):
        self.id = batch_id
        self._job = job
        self._input = rows
        self._computed = False
        self._offsets = offsets_dir

    @cached_property
    def rows(self) -> DataFrame:
        """The batch's input rows, materialized for reuse across actions."""
        return self.stored(lambda rows: rows)

    def stored(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Materialize the transformed batch and read it back in the job's session, where AQE is enabled."""
        self._computed = True
        return materialize(transform(self._input), reader=self._job.spark)

    def pass_to(self, write_fn: Callable[[int, DataFrame], bool]) -> None:
        """Pass the batch to a sink without materializing it. ``write_fn`` returns whether it evaluated the rows."""
        self._computed = write_fn(self.id, self._input)

    def finish(self) -> None:
        """Force evaluation of an unconsumed batch, as Spark does not commit its state store otherwise."""
        if not self._computed:
            self._input.write.format("noop").mode("append").save()

    @cached_property
    def watermark_micros(self) -> int:
        """The event-time watermark in epoch microseconds, or the maximum timestamp once the input has ended."""
        return (
            MAX_EPOCH_MICROS
            if self._follows_end_of_input
            else self._planned_watermark(self.id)
        )

    @property
    def watermark(self) -> Column:
        return F.timestamp_micros(F.lit(self.watermark_micros))

    def ends_a_period(self, period: timedelta) -> bool:
        """Return whether the watermark has reached a new multiple of ``period`` since the previous batch."""
        previous_watermark = self._planned_watermark(self.id - 1) if self.id else 0
        return self._planned_watermark(self.id) // micros(
            period
        ) > previous_watermark // micros(period)

    def emit(self, output: str, rows: DataFrame, key: Sequence[str] = ()) -> None:
        """Append rows to an output, or upsert them by ``key``."""
        self._job.emit(output, self.id, rows, key)

    def carry(self, name: str, rows: DataFrame) -> None:
        """Replace the state ``name`` with ``rows`` (e.g. open orders) for later batches to read."""
        if not self._follows_end_of_input:
            self._job.state(name).add(self.id, rows)
            self._retire_superseded(name)

    def carried(self, name: str) -> DataFrame | None:
        """Return the latest state that an earlier batch saved under ``name`` with ``carry``, or None."""
        version = self._last_version(name)
        return None if version is None else self._job.state(name).batch(version)

    def with_carried(self, name: str, rows: DataFrame) -> DataFrame:
        state_df = self.carried(name)
        return rows if state_df is None else rows.unionByName(state_df)

    def note(self, name: str, value: object) -> None:
        """Replace the state ``name`` with a small JSON-serializable value for later batches to read."""
        self._job.state(name).add_text(self.id, json.dumps(value))
        self._retire_superseded(name)

    def noted(self, name: str, default: object):
        version = self._last_version(name)
        return (
            default
            if version is None
            else json.loads(self._job.state(name).folder(version).read_text())
        )

    def revise(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        keep: Column | str = "true",
    ) -> None:
        """Upsert ``rows`` into keyed state. Rows that do not satisfy ``keep`` may be evicted.

        Unlike ``carry``, this writes only the changed rows, which suits large state with few updates per batch.
        """
        if not self._follows_end_of_input:
            self._job.state(name).add(self.id, rows)
            self._job.state(name).snapshot(key, keep=keep)

    def recall(self, name: str, keys: DataFrame) -> DataFrame | None:
        """Look up the latest rows upserted by ``revise`` for the given keys. Other keys are scanned but skipped."""
        if (changes_df := self._job.state(name).changes(before=self.id)) is None:
            return None
        return materialize(
            latest(
                changes_df.join(keys.distinct(), keys.columns, "semi"), keys.columns
            ).drop("batch")
        )

    @cached_property
    def _follows_end_of_input(self) -> bool:
        return self._job.drain and self._planned_watermark(self.id) > MAX_CLOCK_MICROS

    def _last_version(self, name: str) -> int | None:
        return max(
            (
                version
                for version in self._job.state(name).batch_ids()
                if version < self.id
            ),
            default=None,
        )

    def _retire_superseded(self, name: str) -> None:
        if (recovery_version := self._last_version(name)) is not None:
            self._job.state(name).retire(before=recovery_version)

    def _planned_watermark(self, batch_id: int) -> int:
        """Read a batch's watermark from the offset log, in epoch microseconds.

        ``foreachBatch`` does not expose the watermark, but the checkpoint records it before the batch runs.
        """
        _version, metadata, *_offsets = (
            (self._offsets / str(batch_id)).read_text().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"] * 1000
