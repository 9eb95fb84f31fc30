"""Spark session configuration used by the jobs."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SMALL_QUERY_CONF = {
    # Micro-batches run the same few plans repeatedly. These settings reuse generated code and Python
    # workers across batches, and skip capturing a Python call site for every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TABLE_CONF = {
    # Use standard Parquet timestamps. Spark's default INT96 is slower and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STREAMING_CONF = {
    # Merge session windows locally to reduce shuffle volume for high-activity users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the settings that must be set at startup. Other sessions work but are slightly slower."""
    return SparkSession.builder.config(map=_SMALL_QUERY_CONF)


def is_single_machine(spark: SparkSession) -> bool:
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.conf.get("spark.master", ""))
        is not None
    )


def table_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply default settings for tables written inside the block."""
    return defaults(spark, _TABLE_CONF)


def streaming_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply default settings, including the RocksDB state store, for streaming queries started inside the block."""
    return defaults(spark, _TABLE_CONF | _STREAMING_CONF)


@contextmanager
def overrides(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply default settings. Values already set by the cluster or the user take precedence."""
    with overrides(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    ):
        yield
