"""Removal effects in an absorbing Markov chain that has one start state and ends in a win or a loss.

All effects derive from the fundamental matrix of expected visits, ``N = (I - Q)^-1``, where ``Q`` holds the
transition probabilities. The chain reaches state ``c`` with probability ``N[start, c] / N[c, c]``, and
removing ``c`` reduces the win probability by that value times ``N[c, won]``.

The matrix is stored as a table of square tiles and inverted by Gauss-Jordan elimination, one pass per tile row. A task
holds only a few tiles regardless of the number of states. Unlike an iterative method, this is exact and is no slower
when a path can cycle for millions of steps, as happens for a device with a third of all clicks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.scratch import materialize

_EPSILON = 1e-13
_START, _WON, _NAMED = "start", "won", "state "


def compute_removal_effects(transitions: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return ``state, base, without``: the win probability at baseline and if entering the state meant a loss.

    ``transitions`` holds observed counts as ``source, target, won, weight``. A null source is the start state.
    A null target ends the path, and only then may ``won`` be true. Every state must lead to a terminal state.
    ``tile_size`` bounds memory use and does not affect the result.
    """
    source = F.coalesce(F.concat(F.lit(_NAMED), "source"), F.lit(_START)).alias(
        "source"
    )
    target = F.coalesce(
        F.concat(F.lit(_NAMED), "target"), F.when(F.col("won"), _WON)
    ).alias("target")
    counts = materialize(
        transitions.groupBy(source, target).agg(F.sum("weight").alias("weight"))
    )
    sentinels = transitions.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([_START, _WON])), F.lit(0)
    )
    outgoing = counts.select(F.col("source").alias("state"), "weight").union(sentinels)
    outflows = outgoing.groupBy("state").agg(F.sum("weight").alias("outflow"))

    num_tiles = math.ceil(outflows.count() / tile_size)
    index_in_tile = F.row_number().over(Window.partitionBy("tile").orderBy("state")) - 1
    states = outflows.withColumn("tile", F.pmod(F.hash("state"), F.lit(num_tiles)))
    states = materialize(states.withColumn("place", index_in_tile))
    size = states.agg(F.max("place")).first()[0] + 1

    matrix = materialize(_build_identity_minus_q(counts, states, num_tiles, size))
    for pivot in range(num_tiles):
        matrix = materialize(_eliminate_pivot(matrix, pivot, size))
    return _compute_effects_from_visits(matrix, states.drop("outflow"), size)


def _build_identity_minus_q(
    counts: DataFrame, states: DataFrame, num_tiles: int, size: int
) -> DataFrame:
    """Return ``i, j, cells`` for the non-zero tiles of ``I - Q``."""
    transitions = counts.join(states.toDF("source", "outflow", "i", "row"), "source")
    transitions = transitions.join(
        states.drop("outflow").toDF("target", "j", "column"), "target"
    )
    minus_q = transitions.select(
        "i",
        "j",
        F.col("row") * size + F.col("column"),
        -F.col("weight") / F.col("outflow"),
    )
    tile = F.floor(F.col("id") / size).cast("int")
    eye = states.sparkSession.range(num_tiles * size).select(
        tile, tile, F.col("id") % size * (size + 1), F.lit(1.0)
    )

    def build_dense_tile(entries: pa.Table) -> pa.Table:
        cells = np.bincount(entries["cell"], entries["value"], size * size)
        return (
            entries.select(["i", "j"])
            .slice(0, 1)
            .append_column("cells", pa.array([cells]))
        )

    by_tile = minus_q.union(eye).toDF("i", "j", "cell", "value").groupBy("i", "j")
    return by_tile.applyInArrow(build_dense_tile, "i int, j int, cells array<double>")


def _eliminate_pivot(matrix: DataFrame, pivot: int, size: int) -> DataFrame:
    """Run one step of in-place Gauss-Jordan inversion. ``I - Q`` is diagonally dominant, so needs no row swaps."""

    def update_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        def to_matrix(cells: pa.ListScalar) -> np.ndarray:
            return cells.values.to_numpy().reshape(size, size)

        updated = []
        for i, j, current, left, pivot_tile, top in zip(*batch.columns):
            in_pivot_row = i.as_py() == pivot
            in_pivot_column = j.as_py() == pivot
            scaled = np.linalg.solve(
                to_matrix(pivot_tile),
                np.eye(size) if in_pivot_column else to_matrix(top),
            )
            base = to_matrix(current) if current.is_valid and not in_pivot_column else 0
            updated.append(
                (scaled if in_pivot_row else base - to_matrix(left) @ scaled).ravel()
            )
        return batch.select(["i", "j"]).append_column(
            "cells", pa.array(updated, pa.list_(pa.float64()))
        )

    pivot_column = matrix.filter(F.col("j") == pivot).toDF("i", "k", "left")
    diagonal_tile = pivot_column.filter(F.col("i") == pivot).select(
        "k", F.col("left").alias("corner")
    )
    affected = pivot_column.join(diagonal_tile, "k").join(
        matrix.toDF("k", "j", "top"), "k"
    )
    operands = affected.join(matrix, ["i", "j"], "left").select(
        "i", "j", "cells", "left", "corner", "top"
    )
    updated_tiles = operands.mapInArrow(
        lambda batches: map(update_tiles, batches), "i int, j int, cells array<double>"
    )
    return updated_tiles.union(matrix.join(affected, ["i", "j"], "left_anti"))


def _compute_effects_from_visits(
    visits: DataFrame, states: DataFrame, size: int
) -> DataFrame:
    sentinels = {
        row.state: row
        for row in states.filter(F.col("state").isin(_START, _WON)).collect()
    }
    start, won = sentinels[_START], sentinels[_WON]

    def extract_vector(
        name: str, tile_filter: Column, axis: str, offset: int, stride: int
    ) -> DataFrame:
        values = F.transform(
            F.sequence(F.lit(0), F.lit(size - 1)),
            lambda n: F.col("cells")[offset + n * stride],
        )
        return visits.filter(tile_filter).select(
            F.col(axis).alias("tile"), F.posexplode(values).alias("place", name)
        )

    for vector in (
        extract_vector("entries", F.col("i") == start.tile, "j", start.place * size, 1),
        extract_vector("returns", F.col("i") == F.col("j"), "i", 0, size + 1),
        extract_vector("wins", F.col("j") == won.tile, "i", won.place, size),
    ):
        states = states.join(vector, ["tile", "place"], "left")
    states = materialize(states.fillna(0))

    base_prob = states.filter(F.col("state") == _START).first().wins
    remaining_prob = base_prob - F.col("entries") / F.col("returns") * F.col("wins")
    return states.filter(F.col("state").startswith(_NAMED)).select(
        F.substr("state", F.lit(len(_NAMED) + 1)).alias("state"),
        F.lit(base_prob).alias("base"),
        F.when(remaining_prob > base_prob * _EPSILON, remaining_prob)
        .otherwise(0.0)
        .alias("without"),
    )
