"""A bounded-size Bloom filter for pruning non-matching rows before a shuffle."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEWEST_CELL_BITS, _MOST_CELL_BITS = 16, 21
_BIT_FIELDS = (0, 6, 12, 18)


def build_membership_test(hashes_df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter from a column of bigint hashes and return a function that probes it on executors.

    The function takes unsigned hashes and returns the indices of possible matches, with no false negatives. The
    filter is built by an aggregation and capped at 16 MiB; beyond roughly ten million hashes, the only effect is a
    higher false positive rate.
    """
    cell_bits = min(
        max(hashes_df.count().bit_length(), _FEWEST_CELL_BITS), _MOST_CELL_BITS
    )
    hash_col = F.col(hashes_df.columns[0])
    positions = [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_FIELDS
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions],
    )
    by_cell = hashes_df.groupBy(
        F.shiftrightunsigned(hash_col, 64 - cell_bits).alias("cell")
    )
    cell_masks = by_cell.agg(F.bit_or(mask).alias("bits")).toArrow()
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_cells = hashes_df.sparkSession.sparkContext.broadcast(
        cells.view(np.uint64)
    )

    def probe_filter(candidates: np.ndarray) -> np.ndarray:
        masks = broadcast_cells.value[
            (candidates >> np.uint64(64 - cell_bits)).view(np.int64)
        ]
        indices = np.flatnonzero(masks)
        for shift in _BIT_FIELDS:
            indices = indices[
                (
                    masks[indices]
                    >> (candidates[indices] >> np.uint64(shift) & np.uint64(63))
                )
                % 2
                == 1
            ]
        return indices

    return probe_filter
