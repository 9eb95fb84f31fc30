"""Connected components by iterative graph contraction."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.combine import salted_join
from eventlens.scratch import materialize_summary

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCHES_IN_MEMORY = 200
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for bigint edges ``a, b``, identifying each component by its minimum node id.

    Each iteration runs union-find within each partition, relabels every node with the minimum hashed id
    it was merged with in any partition, and keeps the edges that still connect different labels.
    Hashing makes even a long chain shrink by a constant factor, so the number of iterations is logarithmic
    in the node count, and each processes less data than the last. Put high-degree nodes in column ``a``,
    whose join is salted.
    """
    mappings = []
    edges = materialize_summary(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        merged = edges.mapInArrow(_merge_locally, "node bigint, name bigint")
        mapping = materialize_summary(
            merged.groupBy("node").agg(F.min("name").alias("name"))
        )
        mappings.append(mapping)
        edges = materialize_summary(_contract_edges(edges, mapping))

    labelled = _resolve_final_labels(mappings)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(labelled, components, ["label"], salt="node").drop("label")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = salted_join(edges, mapping.toDF("a", "x"), ["a"], salt="b").join(
        mapping.toDF("b", "y"), "b"
    )
    cross_edges = relabelled.filter(F.col("x") != F.col("y"))
    return cross_edges.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()


def _resolve_final_labels(mappings: list[DataFrame]) -> DataFrame:
    """Label each original node with its final id and the iteration that set it, joining the smallest mappings first."""
    labels = None
    for depth, mapping in reversed(list(enumerate(mappings))):
        current_label = F.struct(F.lit(depth).alias("depth"), "name")
        if labels is None:
            labels = mapping.select("node", current_label.alias("label"))
        else:
            joined = salted_join(
                mapping, labels.toDF("name", "label"), ["name"], "node", "left"
            )
            labels = joined.select(
                "node", F.coalesce("label", current_label).alias("label")
            )
    return labels


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one bounded chunk of edges at a time."""
    while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        hashed_ids, first_idx, inverse_idx = np.unique(
            _mix64(endpoints), return_index=True, return_inverse=True
        )
        a, b = np.split(inverse_idx, 2)
        root = np.arange(len(hashed_ids))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": endpoints[first_idx], "name": hashed_ids[root]})


def _mix64(ids: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit ids to randomize their sort order."""
    mixed = ids.view(np.uint64)
    for _ in range(2):
        mixed = mixed * np.uint64(_ODD_MULTIPLIER)
        mixed = mixed ^ (mixed >> np.uint64(32))
    return mixed.view(np.int64)
