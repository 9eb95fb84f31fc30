"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing a result down cuts its lineage, survives the loss of any executor, and tells the optimizer its
true size, so that it is broadcast only if it really is small.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.files import SharedPath
from eventlens.session import defaults, is_single_machine, table_defaults

_TASKS_PER_SUMMARY_FILE = 32
# A table's shuffle files are not needed once it is written, so clean them up to free disk space for later shuffles.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "scratch_tables", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path on shared storage."""
    return f"{_shared_root(spark).rstrip('/')}/eventlens/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using the ``reader`` session if given."""
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, "scratch")
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append(SharedPath(spark, path))
    with table_defaults(df.sparkSession), defaults(
        df.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a result that is much smaller than its input.

    Repartitions first to avoid writing one small file per task, keeping each original partition's rows together.
    """
    spark = df.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_files = max(
        spark.sparkContext.defaultParallelism, num_tasks // _TASKS_PER_SUMMARY_FILE
    )
    return materialize(
        df.withColumn("_task", F.spark_partition_id())
        .repartitionById(num_files, "_task")
        .drop("_task")
    )


@contextmanager
def scope() -> Iterator[None]:
    """Track the tables materialized inside the block and delete them on exit.

    Tables created outside any scope are retained, because a DataFrame returned to the caller may still read them.
    """
    tracked_paths: list[SharedPath] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in tracked_paths:
            path.remove()


@contextmanager
def temporary(df: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete it on exit. Unlike ``scope``, this retains other tables created in the block."""
    outer_scope_paths = _scratch_paths.get()
    with scope():
        materialized = materialize(df, partition_by=partition_by)
        _scratch_paths.set(outer_scope_paths)
        yield materialized


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="eventlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()
