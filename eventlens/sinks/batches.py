"""Tables with one directory per batch, each written atomically and idempotently."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.files import SharedPath
from eventlens.operators.combine import union_all
from eventlens.session import table_defaults

BATCHES_PER_SNAPSHOT = 100

RETIRED = "_retired"
"""Archive directory for obsolete files from earlier runs. Readers ignore it, and the table owner may empty it."""

_BATCH_PREFIX = "batch="
_SNAPSHOT_PREFIX = "_snapshot-"


def publish_once(
    parent: SharedPath, name: str, write: Callable[[SharedPath], None]
) -> bool:
    """Create ``parent/name`` by calling ``write``, unless it exists. Return whether it was created.

    The content is written to a hidden staging path and then renamed, so readers never see a partial write.
    """
    target = parent / name
    if target.exists():
        return False
    staging_path = parent / f"_draft-{uuid.uuid4().hex}"
    try:
        with table_defaults(parent.spark):
            write(staging_path)
        staging_path.rename(target)
    except BaseException:
        staging_path.remove()
        raise
    return True


def latest(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("batch")))
    return (
        changes.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")
    )


class BatchTable:
    """A Parquet table partitioned by ``batch``. Adding an existing batch is a no-op.

    ``rows`` reads it as an append-only table. ``current`` reads it as a change log of upserts
    (merge-on-read), so an upsert only has to write the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = SharedPath(spark, path)
        self._own: set[str] = set()

    def add(self, batch_id: int, df: DataFrame) -> bool:
        return self._publish(
            f"{_BATCH_PREFIX}{batch_id}",
            lambda staging_path: df.write.parquet(str(staging_path)),
        )

    def add_text(self, batch_id: int, text: str) -> bool:
        """Write a batch as a small text file instead of a Parquet directory."""
        return self._publish(
            f"{_BATCH_PREFIX}{batch_id}",
            lambda staging_path: staging_path.write_text(text),
        )

    def batch_ids(self) -> list[int]:
        return _parse_batch_ids(self.path.names(), _BATCH_PREFIX)

    def folder(self, batch_id: int | str) -> SharedPath:
        return self.path / f"{_BATCH_PREFIX}{batch_id}"

    def batch(self, batch_id: int, schema: StructType | None = None) -> DataFrame:
        return self._spark.read.load(str(self.folder(batch_id)), "parquet", schema)

    def rows(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._spark.read.parquet(str(self.path)).drop("batch")

    def changes(self, before: float = math.inf) -> DataFrame | None:
        """Return the rows, with their ``batch``, needed to rebuild the state prior to batch ``before``, or None."""
        snapshot_id, delta_ids = self._since_snapshot(before)
        dfs = (
            []
            if snapshot_id is None
            else [
                self._spark.read.parquet(
                    f"{self.path}/{_SNAPSHOT_PREFIX}{snapshot_id}/rows"
                )
            ]
        )
        if delta_ids:
            batch_paths = (
                f"{self.path}/{_BATCH_PREFIX}{batch_id}" for batch_id in delta_ids
            )
            dfs.append(
                self._spark.read.option("basePath", str(self.path)).parquet(
                    *batch_paths
                )
            )
        return union_all(dfs) if dfs else None

    def current(self, key: Sequence[str]) -> DataFrame:
        """Return the latest row for each key."""
        if (changes := self.changes()) is None:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return latest(changes, key).drop("batch")

    def snapshot(
        self,
        key: Sequence[str],
        every: int = BATCHES_PER_SNAPSHOT,
        keep: Column | str = "true",
    ) -> None:
        """Snapshot the current rows matching ``keep`` once ``every`` batches have been added since the last snapshot.

        Data superseded by the previous snapshot is then retired. This bounds the table at about ``2 * every``
        directories however long a job runs, and gives in-flight readers ``every`` batches to finish.
        """
        previous_snapshot_id, delta_ids = self._since_snapshot()
        if len(delta_ids) < every:
            return
        current_df = latest(self.changes(), key).filter(keep)
        self._publish(
            f"{_SNAPSHOT_PREFIX}{delta_ids[-1]}",
            lambda staging_path: current_df.write.parquet(f"{staging_path}/rows"),
        )
        if previous_snapshot_id is not None:
            self.retire(before=previous_snapshot_id)

    def retire(self, before: int) -> None:
        """Retire batches and snapshots older than ``before``: delete those this instance wrote, archive the rest."""
        names = self.path.names()
        for name in (
            f"{prefix}{n}"
            for prefix in (_BATCH_PREFIX, _SNAPSHOT_PREFIX)
            for n in _parse_batch_ids(names, prefix)
            if n < before
        ):
            if name in self._own:
                self._own.remove(name)
                (self.path / name).remove()
            else:
                (self.path / name).rename(self.path / RETIRED / name)

    def _publish(self, name: str, write: Callable[[SharedPath], None]) -> bool:
        if created := publish_once(self.path, name, write):
            self._own.add(name)
        return created

    def _since_snapshot(self, before: float = math.inf) -> tuple[int | None, list[int]]:
        """Return the batch ID of the latest snapshot, if any, and the IDs of the batches after it."""
        names = self.path.names()
        snapshot_id = max(
            (n for n in _parse_batch_ids(names, _SNAPSHOT_PREFIX) if n < before),
            default=None,
        )
        return snapshot_id, [
            n
            for n in _parse_batch_ids(names, _BATCH_PREFIX)
            if n < before and (snapshot_id is None or n > snapshot_id)
        ]


def _parse_batch_ids(names: list[str], prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )
