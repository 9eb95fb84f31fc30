"""Group boundary detection for Arrow batches that are sorted by group."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def changes(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any of ``columns`` differs from the previous row."""
    changed = np.arange(len(batch)) == 0
    for name in columns:
        changed[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return changed


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. Small groups share a batch to avoid per-group call overhead."""
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := np.flatnonzero(changes(batch, columns))[-1]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
