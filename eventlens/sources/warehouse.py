"""Readers for a data directory with one Parquet table per feed, at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.feeds import Feed, Table
from eventlens.sources.locations import ParquetFolder


def table_location(data_dir: str, table: Table) -> ParquetFolder:
    return ParquetFolder(f"{str(data_dir).rstrip('/')}/{table.name}.parquet")


def stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as stored, without decoding."""
    return table_location(data_dir, table).read(spark, table.schema)


def read_decoded_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a stored raw feed and return its valid records as typed rows."""
    return feed.events(stored(spark, data_dir, feed))
