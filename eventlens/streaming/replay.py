"""Replay stored feeds through a streaming job to compute its final result."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens.files import SharedPath
from eventlens.functions.times import DAY, MICROSECOND, MILLISECOND, period_number
from eventlens.operators.running import max_before, with_running_aggregates
from eventlens.scratch import new_scratch_path
from eventlens.session import defaults
from eventlens.sources.feeds import Feed, Table
from eventlens.sources.locations import KafkaTopic, Source
from eventlens.sources.warehouse import table_location, stored
from eventlens.streaming.job import Job
from eventlens.streaming.signals import MAX_CLOCK_MICROS

FILES_PER_BATCH = "spark.eventlens.replay.filesPerBatch"
"""Config key for the number of files a replay reads from a table per micro-batch. Defaults to one per core."""

BYTES_PER_TASK = "spark.eventlens.replay.bytesPerTask"
"""Config key for the on-disk bytes of a micro-batch that a replay assigns to each task. Defaults to 4 MiB."""

_DEFAULT_BYTES_PER_TASK = 4 << 20
# With changelog checkpointing, each of the many state partitions would keep recent rows in memory after its task ends.
_NO_CHANGELOG_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}
_MAX_WATERMARK_DELAY = MAX_CLOCK_MICROS * MICROSECOND


def run_once(
    spark: SparkSession,
    job_fn: Callable[..., None],
    *sources,
    drain: bool = True,
    **job_kwargs,
) -> Job:
    """Run a job with fresh output and checkpoint locations. Jobs that buffer no rows do not need ``drain``.

    State is not reused after the run, so it is partitioned by the current core count, or more finely if a
    micro-batch is too large for that many tasks.
    """
    run_dir = new_scratch_path(spark, job_fn.__name__)
    cores = spark.sparkContext.defaultParallelism
    num_tasks = _tasks_per_batch(spark, sources)
    needs_more_partitions = num_tasks > int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or cores
    )
    tuning = (
        {"spark.sql.shuffle.partitions": str(num_tasks)} | _NO_CHANGELOG_CONF
        if needs_more_partitions
        else {}
    )
    job = Job(
        spark,
        f"{run_dir}/output",
        f"{run_dir}/checkpoint",
        drain=drain,
        state_partitions=cores,
        tuning=tuning,
    )
    # File splitting uses the live session config during each batch, not the query's copy of it.
    with defaults(
        spark,
        (
            {"spark.sql.files.minPartitionNum": str(num_tasks)}
            if num_tasks > cores
            else {}
        ),
    ):
        job_fn(job, *sources, **job_kwargs)
    return job


def replay(
    spark: SparkSession,
    data_dir: str,
    job_fn: Callable[..., None],
    *tables: Table,
    **job_kwargs,
) -> Job:
    """Replay tables from a data directory through ``run_once``, a few files per micro-batch.

    Uses the smallest watermark delay (``wait``) that drops no rows, so state size depends on how out of order
    the feeds are rather than on their length. Multiple tables are read at the same relative rate.
    """
    file_counts = [len(stored(spark, data_dir, table).inputFiles()) for table in tables]
    files_per_batch = int(
        spark.conf.get(FILES_PER_BATCH, None) or spark.sparkContext.defaultParallelism
    )
    num_batches = math.ceil(max(file_counts) / files_per_batch)
    sources = [table_location(data_dir, table) for table in tables]
    if num_batches <= 1:
        return run_once(
            spark, job_fn, *sources, wait=_MAX_WATERMARK_DELAY, **job_kwargs
        )
    rate_limited = (
        replace(source, batch_limit=math.ceil(n / num_batches))
        for source, n in zip(sources, file_counts)
    )
    return run_once(
        spark,
        job_fn,
        *rate_limited,
        wait=max(compute_lateness_bound(spark, data_dir, table) for table in tables),
        **job_kwargs,
    )


def compute_lateness_bound(
    spark: SparkSession, data_dir: str, table: Table
) -> timedelta:
    """Return a strict upper bound on the lateness of a table's rows.

    A row's lateness is how far it lags the max event time across files modified no later than its own file.
    """
    raw_df = stored(spark, data_dir, table).withColumn(
        "landed", F.col("_metadata.file_modification_time")
    )
    events_df = (
        table.events(raw_df, keep=["landed"]) if isinstance(table, Feed) else raw_df
    )
    ts_millis = F.unix_millis("ts")
    ranges_df = events_df.groupBy("landed").agg(
        F.min(ts_millis).alias("earliest"), F.max(ts_millis).alias("latest")
    )
    running_max_df = with_running_aggregates(
        ranges_df,
        [],
        ["landed"],
        [period_number("landed", DAY)],
        seen=max_before(F.col("latest")),
    )
    max_lag_millis = running_max_df.agg(
        F.max(F.greatest("seen", "latest") - F.col("earliest"))
    ).first()[0]
    return min(((max_lag_millis or 0) + 1) * MILLISECOND, _MAX_WATERMARK_DELAY)


def _tasks_per_batch(spark: SparkSession, sources: Sequence[Source]) -> int:
    """Estimate tasks per micro-batch from file sizes, as Spark does not adapt the parallelism of stateful queries."""
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK, None) or _DEFAULT_BYTES_PER_TASK
    )
    return math.ceil(
        sum(_max_batch_bytes(spark, source) for source in sources) / bytes_per_task
    )


def _max_batch_bytes(spark: SparkSession, source: Source) -> int:
    """Return the maximum total file size, in bytes, that one micro-batch can read from a source."""
    if isinstance(source, KafkaTopic):
        return 0
    file_sizes = SharedPath(spark, source.path).data_files().values()
    return sum(sorted(file_sizes, reverse=True)[: source.batch_limit])
