"""Advance a job's watermarks without new events.

Spark advances a watermark only when a row with a later event time arrives. Signals are synthetic rows that
do this, read from small files in the job's checkpoint location. They have two uses:

- An end-of-input signal with a far-future timestamp closes all windows once the input is complete.
- Spark checkpoints only a query's minimum watermark. A job whose two inputs receive data in different runs
  would stall indefinitely, so each run saves a signal with the max event time of each input.
"""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.files import SharedPath
from eventlens.sinks.batches import publish_once

# In epoch microseconds. Real events never advance a watermark past MAX_CLOCK_MICROS, while _END_OF_TIME_MICROS
# exceeds it even after subtracting the largest watermark delay.
MAX_CLOCK_MICROS = 4 * 10**18
_END_OF_TIME_MICROS = 9 * 10**18

_END_OF_INPUT = "end-of-input"
# The file stream source ignores names that start with an underscore.
_SAVED_CLOCKS = "_clocks"


class Signals:
    def __init__(self, spark: SparkSession, signals_dir: str):
        self._spark = spark
        self._folder = SharedPath(spark, signals_dir)
        self._clocks: dict[str, int] = {}
        self._clock_file: SharedPath | None = None

    def mixed_into(
        self, stream_df: DataFrame, time_column: str, input_name: str | None = None
    ) -> DataFrame:
        """Union the stream with its signal rows, which populate only ``time_column`` and ``is_signal``.

        Pass ``input_name`` to identify the stream when the query has multiple inputs.
        """
        self._folder.make_folder()
        signals_df = (
            self._spark.readStream.json(
                str(self._folder), "input string, micros bigint"
            )
            .filter(F.col("input").isNull() | (F.col("input") == input_name))
            .select(
                F.timestamp_micros("micros").alias(time_column),
                F.lit(True).alias("is_signal"),
            )
        )
        combined_df = stream_df.withColumn("is_signal", F.lit(False)).unionByName(
            signals_df, allowMissingColumns=True
        )
        if input_name is None:
            return combined_df
        return combined_df.observe(
            input_name, F.max(F.unix_micros(time_column)).alias("micros")
        )

    def input_has_ended(self) -> bool:
        return any(
            filename.startswith(_END_OF_INPUT) for filename in self._folder.names()
        )

    def end_input(self) -> None:
        """Publish the end-of-input signal. Publishing it again triggers one more micro-batch."""
        self._write(_END_OF_INPUT, {None: _END_OF_TIME_MICROS})

    def remember_clocks(self, metrics: Mapping) -> None:
        """Save each named input's max event time for the next run, using a micro-batch's observed metrics."""
        updates = {
            name: row.micros
            for name, row in metrics.items()
            if (row.micros or 0) > self._clocks.get(name, 0)
        }
        if updates:
            self._clocks |= updates
            previous_file, self._clock_file = self._clock_file, self._write(
                _SAVED_CLOCKS, self._clocks
            )
            if previous_file is not None:
                previous_file.remove()

    def restore_clocks(self) -> None:
        """Publish the event times saved by earlier runs as signals."""
        for filename in self._folder.names():
            if filename.startswith(_SAVED_CLOCKS):
                (self._folder / filename).rename(self._folder / filename.lstrip("_"))

    def _write(self, prefix: str, event_times: Mapping[str | None, int]) -> SharedPath:
        content = "".join(
            json.dumps({"input": name, "micros": micros}) + "\n"
            for name, micros in event_times.items()
        )
        filename = f"{prefix}-{uuid.uuid4().hex}.json"
        publish_once(
            self._folder, filename, lambda temp_path: temp_path.write_text(content)
        )
        return self._folder / filename
