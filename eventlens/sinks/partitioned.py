"""Plain partitioned Parquet tables in which a rerun overwrites only the partitions it covers."""

import json
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.files import SharedPath
from eventlens.functions.times import ZERO, add_duration, utc_date
from eventlens.sinks.batches import RETIRED, publish_once

FileMove = tuple[str, str]

_MOVES_MANIFEST = "moves.json"


class StagedCommit:
    """A crash-recoverable change to a table's files. Only one commit per ``name`` may run at a time.

    New files are staged in a hidden directory of the table, with a manifest of the renames that commit them. A run
    interrupted before the manifest exists changes nothing, and one interrupted later is completed by the next run.
    Files removed from the table are never deleted; they are archived in its ``_retired`` directory.
    """

    def __init__(self, table: SharedPath, name: str):
        self._table = table
        self._name = f"_{name}"
        self._folder = table / self._name
        self._is_own = False

    def bring_in(self, staged_path: str, target: str | None = None) -> FileMove:
        return f"{self._name}/new/{staged_path}", target or staged_path

    def take_out(self, existing_path: str) -> FileMove:
        return existing_path, f"{self._name}/old/{existing_path}"

    def run(self, stage: Callable[[SharedPath], list[FileMove]]) -> bool:
        """Call ``stage`` with a staging directory to write to, then apply the moves it returns.

        If this commit was already staged but not closed, apply only its remaining moves and return False.
        """

        def write(staging_path: SharedPath) -> None:
            (staging_path / _MOVES_MANIFEST).write_text(
                json.dumps(stage(staging_path / "new"))
            )

        is_new = publish_once(self._table, self._name, write)
        self._move()
        self._is_own = is_new
        return is_new

    def close(self) -> None:
        """Complete the pending commit, if any, and release its name."""
        if not self._folder.exists():
            return
        if not self._is_own:
            self._move()
        if self._is_own and not (self._folder / "old").exists():
            self._folder.remove()
        else:
            self._folder.rename(
                self._table
                / RETIRED
                / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
            )
        self._is_own = False

    def _move(self) -> None:
        for move in json.loads((self._folder / _MOVES_MANIFEST).read_text()):
            source, target = (self._table / name for name in move)
            if not target.exists() and source.exists():
                source.rename(target)


class PartitionedTable:
    """A table with Hive-style partitioning on the ``partition_by`` columns."""

    def __init__(self, spark: SparkSession, path: str, *partition_by: str):
        self._path = SharedPath(spark, path)
        self._partition_by = partition_by
        self._replacement = StagedCommit(self._path, "replacement")
        self._last_batch: StagedCommit | None = None

    def read(self, schema: StructType | str) -> DataFrame:
        return self._path.spark.read.schema(schema).parquet(str(self._path))

    def recover(self) -> None:
        """Complete an interrupted ``replace``. Writers must call this before relying on the table's contents."""
        self._replacement.close()

    def replace(
        self, df: DataFrame, covers: Callable[..., bool] = lambda *values: False
    ) -> None:
        """Overwrite the partitions present in ``df``, and remove any others for which ``covers`` returns True.

        ``covers`` is called with the partition values as strings.
        """
        commit = self._replacement

        def stage(staging_path: SharedPath) -> list[FileMove]:
            df.write.partitionBy(*self._partition_by).parquet(str(staging_path))
            staged = set(self._partitions(staging_path))
            existing = set(self._partitions(self._path))
            moves = []
            for partition in sorted(staged | existing):
                if partition in existing and (
                    partition in staged or covers(*_parse_partition_values(partition))
                ):
                    moves.append(commit.take_out(partition))
                if partition in staged:
                    moves.append(commit.bring_in(partition))
            return moves

        self.recover()
        commit.run(stage)
        commit.close()

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Append the next micro-batch, unless the previous attempt did. Return whether this call computed it."""
        commit = StagedCommit(self._path, f"batch-{batch_id}")

        def stage(staging_path: SharedPath) -> list[FileMove]:
            df.write.partitionBy(*self._partition_by).parquet(str(staging_path))
            return list(map(commit.bring_in, staging_path.data_files()))

        # The emptied staging directory is the batch's commit marker, and is needed until a later batch arrives.
        is_new = commit.run(stage)
        if self._last_batch is not None:
            self._last_batch.close()
        self._last_batch = commit
        return is_new

    def _partitions(self, root: SharedPath) -> list[str]:
        partitions = [[]]
        for column in self._partition_by:
            children = (
                (parts, name)
                for parts in partitions
                for name in (root / "/".join(parts)).names()
            )
            partitions = [
                [*parts, name]
                for parts, name in children
                if name.startswith(f"{column}=")
            ]
        return list(map("/".join, partitions))


def overwrite_date_partitions(
    df: DataFrame,
    path: str,
    time_column: str,
    events: DataFrame,
    max_time_offset: timedelta = ZERO,
) -> DataFrame:
    """Write ``df`` partitioned by the UTC date of ``time_column``, and return the full table.

    ``df`` is derived from ``events``, so dates that occur in their ``ts`` but have no rows in ``df`` are cleared too.
    ``max_time_offset``, at most one day, is how far a result row's timestamp can fall after its event.
    Rebalancing avoids small files while still splitting a large date partition across many tasks.
    """

    @cache
    def get_covered_dates() -> set[str]:
        dates_df = events.select(
            F.explode(
                F.array(utc_date("ts"), utc_date(add_duration("ts", max_time_offset)))
            ).alias("date")
        )
        return {
            date
            for (date,) in dates_df.distinct()
            .select(F.col("date").cast("string"))
            .collect()
        }

    output_df = df.withColumn("event_date", utc_date(time_column)).hint(
        "rebalance", "event_date"
    )
    table = PartitionedTable(df.sparkSession, path, "event_date")
    table.replace(output_df, covers=lambda date: date in get_covered_dates())
    return table.read(output_df.schema).select(*df.columns)


def _parse_partition_values(partition: str) -> list[str]:
    return [unquote(part.partition("=")[2]) for part in partition.split("/")]
