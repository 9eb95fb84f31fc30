"""Small-file compaction for date-partitioned tables written by long-running streams."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection
from posixpath import dirname, join

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.files import SharedPath
from eventlens.functions.checksums import checksum, combine_checksums
from eventlens.session import defaults
from eventlens.sinks.partitioned import StagedCommit, FileMove

TARGET_BYTES = 128 << 20

_REPORT_SCHEMA = "partition string, files_before bigint, rows_before bigint, files_after bigint, rows_after bigint"
# A spare concurrent writer lets each task stream rows to its file, avoiding the default sort by partition column.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class RowMismatchError(RuntimeError):
    """Raised when compacted files do not contain the same rows as their source files."""


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each date's small Parquet files into files of up to about ``target_bytes``, preserving all rows.

    Returns before and after file and row counts for each top-level partition. Files too large to combine are left
    untouched, and subpartitions are compacted separately. New files are validated against the originals and moved in
    before those go to ``_retired``, so rows are never missing; duplicates left by an interrupted run are resolved by
    the next run. A stream may keep appending concurrently.
    """
    table = SharedPath(spark, path)
    if (table / "_spark_metadata").exists():
        raise ValueError(
            f"{path} is read through the log of Spark's file sink, which would not know the new files"
        )
    commit = StagedCommit(table, "compaction")
    commit.close()
    file_sizes, row_counts = table.data_files(), {}
    before = after = _count_files_and_rows(table, file_sizes, row_counts)
    # Compacted data compresses better, so the new files may be small enough to combine again.
    while file_groups := _bin_pack_files(file_sizes, target_bytes):
        commit.run(
            lambda folder: _merge(table, file_groups, folder, commit, row_counts)
        )
        commit.close()
        file_sizes = table.data_files()
        after = _count_files_and_rows(table, file_sizes, row_counts)
    return spark.createDataFrame(
        [(name, *before.get(name, (0, 0)), *after[name]) for name in sorted(after)],
        _REPORT_SCHEMA,
    )


def _bin_pack_files(sizes: dict[str, int], target_bytes: int) -> list[list[str]]:
    """Pack each directory's files, smallest first, into groups of two or more that fit within ``target_bytes``."""
    groups_by_dir = defaultdict(list)
    remaining_bytes = Counter()
    for name in sorted(sizes, key=sizes.get):
        directory = dirname(name)
        if not groups_by_dir[directory] or sizes[name] > remaining_bytes[directory]:
            groups_by_dir[directory].append([])
            remaining_bytes[directory] = target_bytes
        groups_by_dir[directory][-1].append(name)
        remaining_bytes[directory] -= sizes[name]
    return [
        group for groups in groups_by_dir.values() for group in groups if len(group) > 1
    ]


def _merge(
    table: SharedPath,
    bundles: list[list[str]],
    folder: SharedPath,
    exchange: StagedCommit,
    counts: dict[str, int],
) -> list[FileMove]:
    """Compact each file group into ``folder``, validate it, and add the new files' row counts to ``counts``."""
    spark = table.spark
    group_id_by_file = {
        name: group_id for group_id, group in enumerate(bundles) for name in group
    }
    file_groups_df = spark.createDataFrame(
        pa.table(
            {
                "_file": list(group_id_by_file),
                "_bundle": list(group_id_by_file.values()),
            }
        )
    )
    source_df = (
        _rows(table, group_id_by_file)
        .join(F.broadcast(file_groups_df), "_file")
        .drop("_file")
    )
    repartitioned_df = source_df.repartitionById(
        len(bundles), F.col("_bundle").cast("int")
    )
    observation = Observation()
    with defaults(spark, _UNSORTED_WRITE_CONF):
        # Observe after the shuffle; before it, a retried task would be counted twice.
        repartitioned_df.observe(
            observation, checksum(*source_df.columns).alias("sum")
        ).write.partitionBy("_bundle").parquet(str(folder))

    compacted_df = spark.read.schema(source_df.schema).parquet(str(folder))
    file_stats = (
        compacted_df.groupBy("_bundle", "_metadata.file_name")
        .agg(F.count("*"), checksum(*source_df.columns))
        .collect()
    )
    written_counts = {
        (group_id, name): row_count for group_id, name, row_count, _ in file_stats
    }
    if (
        combine_checksums(file_checksum for *_, file_checksum in file_stats)
        != observation.get["sum"]
    ):
        raise RowMismatchError(
            f"the merged files of {table} differ from the old ones, which stay in place"
        )

    moves = []
    for group_id, group in enumerate(bundles):
        compacted_counts = {
            name: written_counts.get((group_id, name), 0)
            for name in (folder / f"_bundle={group_id}").data_files()
        }
        if sum(compacted_counts.values()) != sum(counts[name] for name in group):
            raise RowMismatchError(
                f"the merged files of {table} have more or fewer rows than the old, which stay in place"
            )
        for name, row_count in compacted_counts.items():
            target = join(dirname(group[0]), f"merged-{uuid.uuid4().hex}.parquet")
            counts[target] = row_count
            moves.append(exchange.bring_in(f"_bundle={group_id}/{name}", target))
        moves += map(exchange.take_out, group)
    return moves


def _count_files_and_rows(
    table: SharedPath, names: Collection[str], counts: dict[str, int]
) -> dict[str, tuple[int, int]]:
    """Return the file count and row count of each top-level partition.

    Files are immutable, so ``counts`` caches their row counts; only uncached files are read and added to it.
    """
    if uncached_files := [name for name in names if name not in counts]:
        # With an empty schema, Spark reads only the Parquet footers.
        metadata_df = _read_files(
            table.spark.read.schema(StructType()), table, uncached_files
        )
        counts_df = (
            metadata_df.groupBy("_metadata.file_path")
            .count()
            .select(_name("file_path", uncached_files), "count")
        )
        counts |= dict.fromkeys(uncached_files, 0) | dict(counts_df.collect())
    counts_by_partition = defaultdict(list)
    for name in names:
        counts_by_partition[name.partition("/")[0]].append(counts[name])
    return {
        partition: (len(row_counts), sum(row_counts))
        for partition, row_counts in counts_by_partition.items()
    }


def _rows(table: SharedPath, names: Collection[str]) -> DataFrame:
    """Read the files' stored columns and add the relative path as ``_file``. All files must be at the same depth."""
    df = _read_files(table.spark.read.options(mergeSchema=True), table, names)
    return df.withColumn("_file", _name("_metadata.file_path", names))


def _read_files(
    reader: DataFrameReader, table: SharedPath, names: Collection[str]
) -> DataFrame:
    return reader.options(recursiveFileLookup=True).parquet(
        *(f"{table}/{name}" for name in names)
    )


def _name(url_column: str, names: Collection[str]) -> Column:
    """Extract the table-relative file path from ``url_column``. All ``names`` must be at the same depth."""
    path = F.url_decode(F.replace(url_column, F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, "/", -1 - next(iter(names)).count("/"))
