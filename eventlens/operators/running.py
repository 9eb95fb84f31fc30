"""Running aggregates over sequences that are too long for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RunningAggregate(NamedTuple):
    """An aggregate over all preceding or all following rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding (or all following) rows with the same key, excluding the current row.

    ``slices`` subpartition each key's rows, coarsest first, and must be non-decreasing in ``order``.
    Rows are sorted only within their finest slice. Every other slice contributes one partial aggregate,
    which is accumulated recursively at the next coarser level. Keys must not be null.
    """
    slice_cols = [f"_slice{level}" for level in range(len(slices))]
    values = {name: spec.value for name, spec in columns.items()}
    sliced = df.withColumns(dict(zip(slice_cols, slices)) | values)
    return _accumulate(sliced, keys, slice_cols, order, columns).drop(*slice_cols)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    slice_cols: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_cols = [*keys, *slice_cols]
    outer_cols = {name: f"_outer_{name}" for name in columns}
    if slice_cols:
        partials = df.groupBy(*partition_cols).agg(
            *(c.aggregate(name).alias(name) for name, c in columns.items())
        )
        outer_aggs = _accumulate(
            partials, keys, slice_cols[:-1], slice_cols[-1:], columns
        )
        df = df.join(outer_aggs.withColumnsRenamed(outer_cols), partition_cols)
    else:
        df = df.withColumns({name: F.lit(None) for name in outer_cols.values()})

    def build_aggregate(name: str, spec: RunningAggregate) -> Column:
        direction = F.desc if spec.ahead else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        local_agg = spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return spec.merge(local_agg, F.col(outer_cols[name]))

    return df.withColumns(
        {name: build_aggregate(name, c) for name, c in columns.items()}
    ).drop(*outer_cols.values())


def with_prior_max_event_time(
    df: DataFrame, keys: Sequence[str] = (), order_col: str = "seq"
) -> DataFrame:
    """Add ``clock``: the maximum ``ts`` among the key's rows with a smaller ``order_col``, or null if none."""
    return with_running_aggregates(
        df, keys, [order_col], bigint_slices(order_col), clock=max_before(F.col("ts"))
    )


def bigint_slices(unique_col: str) -> list[Column]:
    """Split a unique bigint column into three bit ranges, so that no sort handles more than 2^22 rows."""
    return [F.shiftright(unique_col, 43), F.shiftright(unique_col, 22)]
