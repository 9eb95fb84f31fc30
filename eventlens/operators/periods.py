"""Rolling periods: a key's first row starts a period, and its first row at or after that period ends starts the next."""

import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import floor_div, micros
from eventlens.operators.sorted_batches import changes

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PHASES = 240


def with_period_start(
    df: DataFrame, start_events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add ``period_start`` to ``df``. Only ``start_events``, all or a subset of its rows, can start a period.

    Each start depends on the previous one, but a hot key can still be processed in parallel. Time is bucketed
    into *cells*, a fixed number per period length, and cells a whole period apart share a *phase*. The next
    start either has the same phase as the current one or is the first row of its cell. Each phase therefore
    finds its few candidate starts independently, and only those are scanned sequentially per key. That scan
    also finds the one or two periods that each cell overlaps, so rows are joined to periods by cell.
    """
    span = micros(duration)
    timestamps = start_events.select(*keys, F.unix_micros("ts").alias("at")).distinct()
    cells = timestamps.withColumn("_cell", _cell(F.col("at"), span))
    candidates = _scan(
        cells.withColumn("phase", F.pmod("_cell", F.lit(_PHASES))),
        [*keys, "phase"],
        _find_candidate_starts,
        span,
    )
    periods = _scan(candidates.drop("phase"), keys, _assign_periods_to_cells, span)

    lookup = periods.toDF(*(f"_{key}" for key in keys), "_start", "_cell")
    ts_micros = F.unix_micros("ts")
    join_conditions = [
        *(F.col(key) == F.col(f"_{key}") for key in keys),
        _cell(ts_micros, span) == F.col("_cell"),
        (ts_micros - F.col("_start")).between(0, span - 1),
    ]
    return df.join(lookup, join_conditions, "left").select(
        *df.columns, F.timestamp_micros("_start").alias("period_start")
    )


def _cell(ts_micros: Column, span: int) -> Column:
    return floor_div(ts_micros, span) * _PHASES + floor_div(
        F.pmod(ts_micros, F.lit(span)), span // _PHASES + 1
    )


def _scan(
    cells: DataFrame, groups: Sequence[str], scan_fn: Callable, span: int
) -> DataFrame:
    sorted_cells = cells.repartition(*groups).sortWithinPartitions(*groups, "at")
    return sorted_cells.mapInArrow(
        partial(scan_fn, groups=list(groups), span=span), cells.schema
    )


def _find_candidate_starts(
    batches: Iterator[pa.RecordBatch], groups: list[str], span: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that could start a period, treating the first row of every cell as a possible start."""
    for rows, is_start, num_carried in _flag_period_starts(
        batches, groups, span, also_from=["_cell"]
    ):
        yield rows[num_carried:].filter(is_start[num_carried:])


def _assign_periods_to_cells(
    batches: Iterator[pa.RecordBatch], groups: list[str], span: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per non-empty combination of cell and period, with the period start as ``at``."""
    for rows, is_start, num_carried in _flag_period_starts(
        batches, groups, span, also_from=[]
    ):
        start_indices = np.maximum.accumulate(
            np.where(is_start, np.arange(len(is_start)), 0)
        )
        with_start = rows.set_column(
            rows.schema.get_field_index("at"), "at", rows["at"].take(start_indices)
        )
        yield with_start[num_carried:].filter(
            (is_start | changes(rows, ["_cell"]))[num_carried:]
        )


def _flag_period_starts(
    batches: Iterator[pa.RecordBatch],
    groups: list[str],
    span: int,
    also_from: list[str],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, int]]:
    """Flag each group's first row and, for each flagged row, the first row at least ``span`` later.

    Yields each batch with carried-over rows prepended, its flags, and the number of carried-over rows. Only
    the last row and flagged rows whose successor has not been seen yet stay in memory between batches.
    """
    carried, carried_flags = [], np.zeros(0, bool)
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carried, batch])

        # Map all groups onto one axis, a full span apart, so that a single vectorized search covers them all.
        ts_micros = rows["at"].to_numpy()
        gaps = np.where(
            changes(rows, groups),
            span,
            np.minimum(np.diff(ts_micros, prepend=ts_micros[0]), span),
        )
        offsets = np.cumsum(gaps)
        successor = np.searchsorted(offsets, offsets + span)

        is_start = (gaps == span) | changes(rows, also_from)
        is_start[: len(carried_flags)] = carried_flags
        frontier = np.flatnonzero(is_start)
        while frontier.size:
            frontier = successor[frontier]
            frontier = frontier[frontier < len(rows)]
            frontier = frontier[~is_start[frontier]]
            is_start[frontier] = True
        yield rows, is_start, len(carried_flags)

        carry_mask = is_start & (successor == len(rows))
        carry_mask[-1] = True
        carried = [rows.filter(carry_mask)]
        carried_flags = is_start[carry_mask]
