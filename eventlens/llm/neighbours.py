"""Find each document's top BM25 neighbour within its group, and a sort order that keeps linked documents together.

The search is exact: every pair of posting blocks in a group is compared, using all terms. Each task uses bounded
memory and emits only the top hit per document, but runtime is quadratic in the group size.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import bm25
from eventlens.scratch import materialize_summary, temporary
from eventlens.session import overrides

BLOCK_SCHEMA = "group long, first long, nodes binary, terms binary, holders binary, texts binary, weights binary"

_TASKS_PER_CORE = 5
_BUFFERED_BLOCKS = 8
_HELD_HITS = 1 << 21
# Spark would otherwise run a union of single-partition DataFrames as one task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def block(
    group: int, texts: dict[int, bytes], statistics: bm25.CorpusStatistics
) -> pa.RecordBatch:
    """Serialize the postings of ``texts``, which must be sorted by node, into one ``BLOCK_SCHEMA`` row."""
    nodes = np.fromiter(texts, np.int64)
    postings = bm25.Postings.of(list(texts.values()), statistics)
    arrays = {
        name: [getattr(postings, name).tobytes()]
        for name in ("terms", "holders", "texts", "weights")
    }
    return pa.record_batch(
        {"group": [group], "first": nodes[:1], "nodes": [nodes.tobytes()], **arrays}
    )


def best_links(blocks: DataFrame) -> DataFrame:
    """Return ``node, neighbour`` for each document that shares a term with another. Ties go to the lowest node id.

    Blocks are partitioned round-robin, and each task searches one pair of partitions. The partition count scales with
    the cluster rather than the corpus, and a document gets one hit per partition. Blocks are as large as their source
    text, so only the links stay materialized.
    """
    spark = blocks.sparkSession
    num_parts = math.ceil(
        math.sqrt(2 * _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    row_in_partition = F.monotonically_increasing_id() % (1 << 33)
    part_id = (F.spark_partition_id() + row_in_partition) % num_parts
    with temporary(
        blocks.withColumn("part", part_id), partition_by="part"
    ) as blocks_df, overrides(spark, _DISABLE_UNION_PARTITIONING_CONF):
        block_counts = dict(sorted(blocks_df.groupBy("part").count().collect())) or {
            0: 1
        }
        part_pairs = [*combinations(block_counts, 2), *zip(block_counts, block_counts)]
        pairs_df = reduce(
            lambda acc, df: acc.union(df),
            (
                _build_block_pairs(blocks_df, a, b, block_counts[b])
                for a, b in part_pairs
            ),
        )
        hits_df = pairs_df.mapInArrow(_search, "node long, neighbour long, score float")
        best_neighbour = F.min(F.struct(-F.col("score"), "neighbour"))["neighbour"]
        return materialize_summary(
            hits_df.groupBy("node").agg(best_neighbour.alias("neighbour"))
        )


def compute_tree_paths(links_df: DataFrame) -> DataFrame:
    """Return ``node, path``, where sorting by path keeps each tree contiguous.

    Every ``neighbour`` must also appear as a ``node``, so following links always ends in a cycle. Each path runs from
    that cycle, identified by its lowest node id, back to the node.
    """
    walks_df = links_df.select(
        "node", F.array("node").alias("walk"), F.col("neighbour").alias("next")
    )
    walks_df = materialize_summary(walks_df)
    has_cycle = F.array_contains("walk", F.col("next"))
    while not walks_df.filter(~has_cycle).isEmpty():
        successors_df = walks_df.select(
            F.col("node").alias("next"),
            F.array_append("walk", F.col("next")).alias("onward"),
        )
        steps = F.concat("walk", "onward")
        length = F.least(F.size(F.array_distinct(steps)), F.size(steps) - 1)
        extended_cols = F.slice(steps, 1, length).alias("walk"), F.get(
            steps, length
        ).alias("next")
        walks_df = materialize_summary(
            walks_df.join(successors_df, "next").select("node", *extended_cols)
        )
    cycle_start = F.array_position("walk", F.col("next")).cast("int")
    root = F.array_min(F.slice("walk", cycle_start, F.size("walk")))
    return walks_df.select(
        "node",
        F.reverse(F.array_append(F.slice("walk", 1, cycle_start - 1), root)).alias(
            "path"
        ),
    )


def _build_block_pairs(
    blocks_df: DataFrame, a: int, b: int, num_right_blocks: int
) -> DataFrame:
    """Join the blocks of partitions ``a`` and ``b`` on group, returning all pairs in a single partition."""
    left_df, right_df = (
        blocks_df.filter(f"part = {part_id}").select(F.struct("*").alias(side))
        for part_id, side in zip((a, b), "ab")
    )
    join_condition = F.col("a.group") == F.col("b.group")
    if a == b:
        join_condition &= F.col("a.first") <= F.col("b.first")
    # A Cartesian product rereads the stored blocks, whereas a shuffle would write a copy of each block per pair.
    # The product buffers one right-side partition at a time.
    buffered_df = right_df.coalesce(math.ceil(num_right_blocks / _BUFFERED_BLOCKS))
    return (
        left_df.coalesce(1)
        .join(buffered_df.hint("shuffle_replicate_nl"), join_condition)
        .coalesce(1)
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's top hit across a task's block pairs. Hits that overflow the buffer are not aggregated."""
    best_by_block: dict[int, dict[str, np.ndarray]] = {}
    remaining_capacity = _HELD_HITS
    for hits in _match_block_pairs(batches):
        first_node = int(hits["node"][0])
        if best := best_by_block.get(first_node):
            wins_tie = (hits["score"] == best["score"]) & (
                hits["neighbour"] < best["neighbour"]
            )
            is_better = (hits["score"] > best["score"]) | wins_tie
            best["neighbour"][is_better], best["score"][is_better] = (
                hits["neighbour"][is_better],
                hits["score"][is_better],
            )
        elif remaining_capacity > 0:
            best_by_block[first_node], remaining_capacity = (
                hits,
                remaining_capacity - len(hits["node"]),
            )
        else:
            yield pa.record_batch(hits).filter(hits["score"] > 0)
    for hits in best_by_block.values():
        yield pa.record_batch(hits).filter(hits["score"] > 0)
    pa.default_memory_pool().release_unused()


def _match_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """For both blocks of each pair, yield every document's best match in the other block."""
    for batch in batches:
        for pair in zip(batch["a"], batch["b"]):
            # Sort the pair so that floating-point rounding does not depend on how the blocks were partitioned.
            (a, left), (b, right) = map(
                _deserialize_block, sorted(pair, key=lambda row: row["first"].as_py())
            )
            is_self_pair = pair[0]["first"] == pair[1]["first"]
            matches = (
                bm25.find_best_matches(left, left)[:1]
                if is_self_pair
                else bm25.find_best_matches(left, right)
            )
            for (nodes, candidates), (best_indices, scores) in zip(
                [(a, b), (b, a)], matches
            ):
                yield {
                    "node": nodes,
                    "neighbour": candidates[best_indices],
                    "score": scores,
                }


def _deserialize_block(row: pa.StructScalar) -> tuple[np.ndarray, bm25.Postings]:
    nodes = np.frombuffer(row["nodes"].as_py(), np.int64)
    dtypes = {
        "terms": np.uint64,
        "holders": np.int32,
        "texts": np.min_scalar_type(len(nodes)),
        "weights": np.float32,
    }
    arrays = (
        np.frombuffer(row[name].as_buffer(), dtype) for name, dtype in dtypes.items()
    )
    return nodes, bm25.Postings(len(nodes), *arrays)
