"""Pack related documents into training sequences using BM25 retrieval.

Each document is first linked to its top neighbour within its group. The corpus is then split into shards that keep
linked documents together, each with its own inverted index. A window starts with a seed document and is filled with
the seed's top unused neighbours in the shard. The document that overflows the window is split and its remainder seeds
the next one, so only the last window of a shard can be partially filled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import bm25, neighbours
from eventlens.llm.arrays import (
    slice_by_weight,
    find_equal_runs,
    lengths_to_offsets,
    pack_binary_array,
)
from eventlens.llm.encoding import TOKEN_ID_DTYPE, Encoder
from eventlens.llm.tasks import cache_per_worker, iter_text_chunks
from eventlens.scratch import materialize_summary

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, relevance double, ids binary"
_NUM_GROUPS = 1 << 14
_ROW_BYTES = 256
_ENCODE_BATCH_BYTES = 1 << 20
_SHARDS_PER_TASK = 32
_SHARDS_PER_BLOCK = 2
_BLOCKS_PER_RUN = 2
_RUNS_PER_PARTITION = 4
_BANDS_PER_DOUBLING = 2
_BRANCHES_PER_SHARD = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Each sequence holds ``window`` token ids, and ``end_id`` is appended to every document."""

    window: int = 1024
    end_id: int = 0
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.window, self.shard_bytes) < 1:
            raise ValueError("window and shard_bytes must be positive")


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    layout: PackingConfig = PackingConfig(),
    related_by: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Output columns are ``doc_id, start, length, doc_tokens, sequence_id, offset, relevance, ids``. A piece spans
    ``length`` tokens from ``start`` in its document and sits at ``offset`` in its sequence. ``ids`` holds the token
    ids as little-endian uint32, and ``relevance`` is the BM25 score the document was selected with. Every token is in
    exactly one piece. Documents with equal ``related_by`` values (null-safe) share shards; a large group spans as many
    shards as needed. Each document is co-located with its top neighbour in the whole group, unless a tree of such
    links has to be split across shards.

    Null or empty text yields only the end id, and long text spans as many sequences as needed. Duplicate rows are all
    packed, and end up adjacent because they are each other's best match, so deduplicate first. Ties between neighbours
    go to the lowest id. The result is independent of input partitioning.
    """
    spark = docs_df.sparkSession
    encoder = cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    statistics = cache_per_worker(
        spark, bm25.CorpusStatistics, *bm25.compute_corpus_statistics(docs_df)
    )
    partitioned_df = _partition_documents(
        docs_df, related_by, layout.shard_bytes, statistics
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "doc_id", "text")
    return sorted_df.mapInArrow(
        partial(_pack_shards, layout=layout, encoder=encoder, statistics=statistics),
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces without padding, returning ``sequence_id, length, doc_ids, ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        token_ids.alias("ids"),
    )


def fill_windows(
    lengths: list[int], score_fn: Callable[[int], np.ndarray], window_size: int
) -> dict[int, float]:
    """Fill windows greedily. Return each document's score against its window's seed, keyed in packing order."""
    selected: dict[int, float] = {}
    used_mask = np.zeros(len(lengths))
    seed, num_tokens = 0, 0
    while len(selected) < len(lengths):
        if num_tokens == 0:
            seed = int(used_mask.argmax())
            selected[seed], used_mask[seed], num_tokens = (
                0.0,
                -np.inf,
                lengths[seed] % window_size,
            )
            continue
        scores = score_fn(seed) + used_mask
        while num_tokens < window_size and len(selected) < len(lengths):
            seed = int(scores.argmax())
            selected[seed] = scores[seed]
            scores[seed] = used_mask[seed] = -np.inf
            num_tokens += lengths[seed]
        num_tokens %= window_size
    return selected


def _partition_documents(
    docs_df: DataFrame,
    related_by: Sequence[str],
    shard_bytes: int,
    statistics: Callable[[], bm25.CorpusStatistics],
) -> DataFrame:
    """Return ``shard, doc_id, text``, partitioned into equal shard ranges so a task's shards share most words."""
    group = F.pmod(F.xxhash64(F.lit(0), *related_by), F.lit(_NUM_GROUPS)).alias("group")
    keyed_df = docs_df.select(
        group, F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    row_bytes = F.octet_length("text") + _ROW_BYTES
    length_band = F.floor(F.log2(row_bytes) * _BANDS_PER_DOUBLING)
    keyed_df = keyed_df.withColumns(
        {"node": F.xxhash64("group", "doc_id", "text"), "band": length_band}
    )
    agg_exprs = (
        F.min("group").alias("group"),
        F.min("band").alias("band"),
        F.sum(row_bytes).alias("size"),
    )
    nodes_df = materialize_summary(keyed_df.groupBy("node").agg(*agg_exprs))
    band_sizes = (
        nodes_df.groupBy("group", "band").agg(F.sum("size").alias("size")).toArrow()
    )
    num_shards = int(band_sizes["size"].to_numpy().sum()) // shard_bytes + 1
    if num_shards == 1:
        assigned_df = keyed_df.withColumn("shard", F.lit(0).cast("long"))
    else:
        links_df = neighbours.best_links(
            _build_posting_blocks(
                keyed_df, band_sizes, _SHARDS_PER_BLOCK * shard_bytes, statistics
            )
        )
        assigned_df = keyed_df.join(
            _assign_shards(nodes_df.drop("band"), links_df, shard_bytes).hint(
                "shuffle_hash"
            ),
            "node",
        )
    num_partitions = max(
        int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_shards // _SHARDS_PER_TASK,
    )
    sharded_df = assigned_df.select("shard", "doc_id", "text")
    return sharded_df.repartitionById(
        num_partitions, (F.col("shard") * num_partitions / num_shards).cast("int")
    )


def _build_posting_blocks(
    docs_df: DataFrame,
    band_sizes: pa.Table,
    block_bytes: int,
    statistics: Callable[[], bm25.CorpusStatistics],
) -> DataFrame:
    """Build each group's postings in blocks covering about ``block_bytes`` of text. Duplicate rows are indexed once.

    Each block holds texts from adjacent length bands, so the search treats a term as common only if it is common at
    that length. Blocks are small because the search keeps several off-heap copies of two blocks. The search also
    distributes each partition across its tasks, so each partition holds several similar blocks.
    """

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, group), block_rows in groupby(
            _rows(batches, "block", "group", "node"), itemgetter(0, 1)
        ):
            yield neighbours.block(
                group, {node: text for *_, node, text in block_rows}, statistics()
            )

    band_offsets, num_blocks = _compute_band_offsets(band_sizes, block_bytes)
    byte_offset = F.col("begin") + F.pmod("node", "size")
    block_id = (
        (F.col("first_block") + F.floor(byte_offset / F.col("block_size")))
        .cast("int")
        .alias("block")
    )
    joined_df = docs_df.join(
        F.broadcast(docs_df.sparkSession.createDataFrame(band_offsets)),
        ["group", "band"],
    )
    num_runs = math.ceil(num_blocks / _BLOCKS_PER_RUN)
    run_id = (F.col("block") / _BLOCKS_PER_RUN).cast("int")
    partitioned_df = joined_df.select(
        block_id, "group", "node", "text"
    ).repartitionById(num_runs, run_id)
    blocks_df = partitioned_df.sortWithinPartitions("block", "node").mapInArrow(
        index_blocks, neighbours.BLOCK_SCHEMA
    )
    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.coalesce(max(num_cores, math.ceil(num_runs / _RUNS_PER_PARTITION)))


def _compute_band_offsets(
    band_sizes: pa.Table, block_bytes: int
) -> tuple[pa.Table, int]:
    """Return each band's offset within its group, with the group's block layout, and the total number of blocks."""
    band_sizes = band_sizes.sort_by([("group", "ascending"), ("band", "ascending")])
    offsets = lengths_to_offsets(band_sizes["size"].to_numpy())
    group_starts, band_counts = find_equal_runs(band_sizes["group"].to_numpy())
    group_bytes = offsets[group_starts + band_counts] - offsets[group_starts]
    block_counts = group_bytes // block_bytes + 1
    layout_cols = {
        "begin": offsets[:-1] - np.repeat(offsets[group_starts], band_counts),
        "first_block": np.repeat(lengths_to_offsets(block_counts)[:-1], band_counts),
        "block_size": np.repeat(group_bytes // block_counts + 1, band_counts),
    }
    return pa.table(
        dict(zip(band_sizes.column_names, band_sizes.columns)) | layout_cols
    ), int(block_counts.sum())


def _assign_shards(
    nodes_df: DataFrame, links_df: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return ``node, shard``. Link trees are split into subtrees only where a large branch starts, to cut few links.

    Subtrees (the ``family`` column) are laid out contiguously, with their members evenly spaced so that a very long
    text stays with some of its neighbours. Each subtree is assigned to the shard it starts in, except for any overflow
    beyond ``shard_bytes``.
    """
    linked_df = nodes_df.join(links_df, "node", "left").withColumn(
        "neighbour", F.coalesce("neighbour", "node")
    )
    trees_df = materialize_summary(
        nodes_df.join(neighbours.compute_tree_paths(linked_df), "node")
    )
    ancestors_df = trees_df.select(
        "node", "size", F.posexplode("path").alias("depth", "branch")
    )
    branches_df = ancestors_df.groupBy("branch").agg(F.sum("size").alias("size"))
    large_branches_df = branches_df.filter(
        F.col("size") > shard_bytes // _BRANCHES_PER_SHARD
    )
    depths_df = (
        ancestors_df.join(large_branches_df, "branch", "semi")
        .groupBy("node")
        .agg(F.max("depth").alias("depth"))
    )
    subtree_path = F.slice("path", 1, F.coalesce("depth", F.lit(0)) + 1)
    members_df = trees_df.join(depths_df, "node", "left").withColumn(
        "family", subtree_path
    )
    members_df = materialize_summary(
        _with_rank_and_offset(members_df, "group", "family", "path", "node")
    )
    subtrees_df = members_df.groupBy("family").agg(
        F.min("begin").alias("first"),
        F.min("rank").alias("first_rank"),
        F.avg("size").alias("spacing"),
    )
    local_offset = F.floor((F.col("rank") - F.col("first_rank")) * F.col("spacing"))
    global_offset = F.col("first") + F.when(local_offset < shard_bytes, 0).otherwise(
        local_offset
    )
    assignments_df = members_df.join(subtrees_df, "family").select(
        "node", F.floor(global_offset / shard_bytes).alias("shard")
    )
    return materialize_summary(assignments_df)


def _with_rank_and_offset(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add ``rank`` and ``begin``: the count and cumulative ``size`` of preceding rows, ordered by ``sort_cols``."""
    partitioned_df = materialize_summary(
        df.repartitionByRange(*sort_cols).withColumn("part", F.spark_partition_id())
    )
    agg_exprs = {"rank": F.count("*"), "begin": F.sum("size")}
    part_totals = (
        partitioned_df.groupBy("part")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .toArrow()
        .sort_by("part")
    )
    part_offsets = pa.table(
        {"part": part_totals["part"]}
        | {
            name: lengths_to_offsets(part_totals[name].to_numpy())[:-1]
            for name in agg_exprs
        }
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: F.col(name) + F.coalesce(expr.over(preceding_rows), F.lit(0))
        for name, expr in agg_exprs.items()
    }
    return partitioned_df.join(
        F.broadcast(df.sparkSession.createDataFrame(part_offsets)), "part"
    ).withColumns(running_totals)


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    layout: PackingConfig,
    encoder: Callable[[], Encoder],
    statistics: Callable[[], bm25.CorpusStatistics],
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([layout.end_id], TOKEN_ID_DTYPE).tobytes()
    for shard, rows in groupby(_rows(batches, "shard", "doc_id"), itemgetter(0)):
        next_sequence_id = shard << 32
        # A shard far exceeds its target size only if it has many duplicate rows. It is then packed in batches.
        while batch := _take_batch(rows, 2 * layout.shard_bytes):
            _, doc_ids, texts = map(list, zip(*batch))
            text_slices = slice_by_weight(list(map(len, texts)), _ENCODE_BATCH_BYTES)
            encoded_docs = [
                ids + end_token
                for text_slice in text_slices
                for ids in encoder().encode(texts[text_slice])
            ]
            pa.default_memory_pool().release_unused()
            pieces = _build_piece_batch(
                doc_ids,
                encoded_docs,
                bm25.InvertedIndex(texts, statistics()),
                layout.window,
                next_sequence_id,
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
    pa.default_memory_pool().release_unused()


def _rows(batches: Iterator[pa.RecordBatch], *key_cols: str) -> Iterator[tuple]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            yield from zip(
                *(batch[key][row_slice].to_pylist() for key in key_cols), texts
            )


def _take_batch(rows: Iterator[tuple], target_bytes: int) -> list[tuple]:
    """Take about ``target_bytes`` of rows. Each row's counted size is capped so one long text cannot fill the batch."""
    batch, remaining_bytes = [], target_bytes
    while remaining_bytes > 0 and (row := next(rows, None)):
        batch.append(row)
        remaining_bytes -= min(len(row[-1]), target_bytes // 4) + _ROW_BYTES
    return batch


def _build_piece_batch(
    doc_ids: list,
    encoded_docs: list[bytes],
    index: bm25.InvertedIndex,
    window_size: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    lengths = [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded_docs]
    selected = fill_windows(lengths, index.scores, window_size)
    doc_order = np.fromiter(selected, np.int64)
    doc_starts = lengths_to_offsets(np.array(lengths)[doc_order])
    boundaries = np.union1d(doc_starts, np.arange(0, doc_starts[-1], window_size))
    piece_starts = boundaries[:-1]
    doc_positions = np.searchsorted(doc_starts, piece_starts, "right") - 1
    token_ids = np.frombuffer(
        b"".join(encoded_docs[doc_index] for doc_index in selected), TOKEN_ID_DTYPE
    )
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_order[doc_positions]),
        "start": piece_starts - doc_starts[doc_positions],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_starts)[doc_positions],
        "sequence_id": first_sequence_id + piece_starts // window_size,
        "offset": piece_starts % window_size,
        "relevance": np.fromiter(selected.values(), np.float64)[doc_positions],
        "ids": pack_binary_array(boundaries, token_ids).cast(pa.binary()),
    }
    return pa.record_batch(columns)
