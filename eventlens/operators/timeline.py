"""Per-key time-series operators: lag/lead lookups, as-of joins and range aggregations.

These avoid sorting a hot key's entire history. Rows with the same timestamp are reduced first, which
handles bursts and duplicates. The rest are sorted within time slices, and rows near a slice boundary are
replicated to the adjacent slice so that no match in range is missed. Keys and timestamps must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import MINUTE, ZERO, floor_div, micros, micros_between

_MIN_SLICE_DURATION = 10 * MINUTE
_SLICE_TO_RANGE_RATIO = 4


def seq_bucket() -> Column:
    """Split rows with the same timestamp into ordered buckets of at most 2^24 rows, given that ``seq`` is unique."""
    return F.shiftright("seq", 24)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    within: timedelta,
    ties: Sequence[str] = (),
    hot_keys: bool = True,
    **offsets: int,
) -> DataFrame:
    """Add a lag/lead column for each offset, such as ``previous=-1``, in ``(ts, *ties, seq)`` order per key.

    Each is a struct of ``ts`` and ``columns``, or null if that row is more than ``within`` away.
    Pass ``hot_keys=False`` for unskewed data to sort each key in full, which takes one shuffle instead of two.
    """
    gaps = {
        name: F.try_subtract(F.unix_micros(f"{name}.ts"), F.unix_micros("ts"))
        for name in offsets
    }
    neighbours_in_range = {
        name: F.when(F.abs(gap) <= micros(within), F.col(name))
        for name, gap in gaps.items()
    }
    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy("ts", *ties, "seq")
        neighbours = {
            name: F.struct(
                *(
                    F.lead(column, offset).over(key_window).alias(column)
                    for column in ("ts", *columns)
                )
            )
            for name, offset in offsets.items()
        }
        return df.withColumns(neighbours).withColumns(neighbours_in_range)

    row = F.struct("ts", *columns)
    max_offset = max(map(abs, offsets.values()))
    ts_window = Window.partitionBy(*keys, "ts", *ties, seq_bucket()).orderBy("seq")
    is_interior = (
        F.lag("seq", max_offset).over(ts_window).isNotNull()
        & F.lead("seq", max_offset).over(ts_window).isNotNull()
    )
    local_neighbours = {
        name: F.lead("_row", offset).over(ts_window) for name, offset in offsets.items()
    }
    rows = df.withColumn("_row", row).withColumns(
        local_neighbours | {"_enclosed": F.when(is_interior, F.col("seq"))}
    )

    # Interior rows already have all their neighbours and no other timestamp group needs them, so each gets
    # its own window partition and only the boundary rows of each group are sorted together.
    lookback = within if min(offsets.values()) < 0 else ZERO
    lookahead = within if max(offsets.values()) > 0 else ZERO
    slice_window = Window.partitionBy(*keys, "_slice", "_enclosed").orderBy(
        "ts", *ties, "seq"
    )
    all_neighbours = {
        name: F.coalesce(name, F.lead("_row", offset).over(slice_window))
        for name, offset in offsets.items()
    }
    resolved = (
        _explode_time_slices(rows, lookback, lookahead)
        .withColumns(all_neighbours)
        .filter("_own")
    )
    return resolved.withColumns(neighbours_in_range).select(*df.columns, *offsets)


def with_next_match(
    probes: DataFrame, marks: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Forward as-of join: add ``match``, the first ``marks`` row with the same key in ``[ts, ts + within]``.

    The match is a struct of that row's ``ts`` and its other non-key columns, which also break ties, or null.
    Both bounds are inclusive.
    """
    return _as_of_join(probes, marks, keys, within, ahead=True)


def with_last_match(
    probes: DataFrame, marks: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Backward as-of join: like ``with_next_match``, but for the latest ``marks`` row in ``[ts - within, ts]``."""
    return _as_of_join(probes, marks, keys, within, ahead=False)


def add_range_totals(
    probes: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    back: timedelta,
    ahead: timedelta,
) -> DataFrame:
    """Add range join aggregates without materializing the joined pairs.

    ``in_range`` counts the ``marks`` rows with the same key from ``back`` before the probe to ``ahead`` after it,
    inclusive. ``lag_micros`` sums the probe's timestamp minus each of their timestamps.
    """
    tagged = probes.select(
        *keys, "ts", F.lit(True).alias("_probe"), F.lit(0).alias("_marks")
    ).unionByName(
        marks.select(
            *keys, "ts", F.lit(False).alias("_probe"), F.lit(1).alias("_marks")
        )
    )
    per_timestamp = tagged.groupBy(*keys, "ts").agg(
        F.max("_probe").alias("_probe"), F.sum("_marks").alias("_marks")
    )
    ts_micros = F.unix_micros("ts").cast("decimal(19, 0)")
    sums = add_rolling_sums(
        per_timestamp,
        keys,
        back,
        ahead,
        in_range=F.col("_marks"),
        _times=F.col("_marks") * ts_micros,
    )
    lag = (F.col("in_range") * ts_micros - F.col("_times")).alias("lag_micros")
    return probes.join(
        sums.filter("_probe").select(*keys, "ts", "in_range", lag), [*keys, "ts"]
    )


def add_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    back: timedelta,
    ahead: timedelta,
    **values: Column,
) -> DataFrame:
    """Add rolling sums over ``[ts - back, ts + ahead]``, inclusive. Expects one row per key and ``ts``."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(F.unix_micros("ts"))

    # Spark recomputes a sliding frame for each row, but updates an expanding frame in constant time.
    def cumulative_sum(value: Column, offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(
                slice_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    sums = {
        name: cumulative_sum(v, micros(ahead)) - cumulative_sum(v, -micros(back) - 1)
        for name, v in values.items()
    }
    return (
        _explode_time_slices(df, back, ahead)
        .withColumns(sums)
        .filter("_own")
        .drop("_slice", "_own")
    )


def _as_of_join(
    probes: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    within: timedelta,
    ahead: bool,
) -> DataFrame:
    agg_func, sort_order = (F.min, F.desc) if ahead else (F.max, F.asc)
    payload_columns = [name for name in marks.columns if name not in (*keys, "ts")]
    # With no payload columns, use a boolean flag so that Spark can still use hash aggregation.
    payload = F.struct(*payload_columns) if payload_columns else F.lit(True)
    tagged = probes.select(*keys, "ts", F.lit(True).alias("_probe")).unionByName(
        marks.select(*keys, "ts", payload.alias("_mark")), allowMissingColumns=True
    )
    per_timestamp = tagged.groupBy(*keys, "ts").agg(
        F.max("_probe").alias("_probe"), agg_func("_mark").alias("_mark")
    )

    candidate = F.when(
        F.col("_mark").isNotNull(),
        F.struct("ts", *(f"_mark.{name}" for name in payload_columns)),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(sort_order("ts"))
    sliced = (
        _explode_time_slices(per_timestamp, ZERO, within)
        if ahead
        else _explode_time_slices(per_timestamp, within, ZERO)
    )
    matches = (
        sliced.withColumn(
            "match",
            agg_func(candidate).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(
            F.col("_own")
            & F.col("_probe")
            & (F.abs(micros_between("ts", "match.ts")) <= micros(within))
        )
        .select(*keys, "ts", "match")
    )
    return probes.join(matches, [*keys, "ts"], "left")


def _explode_time_slices(df: DataFrame, back: timedelta, ahead: timedelta) -> DataFrame:
    """Replicate each row to every time ``_slice`` whose rows can have it in range; ``_own`` flags its own slice."""
    slice_micros = micros(
        max(_MIN_SLICE_DURATION, _SLICE_TO_RANGE_RATIO * (back + ahead))
    )
    ts_micros = F.unix_micros("ts")
    slices = F.sequence(
        floor_div(ts_micros - micros(ahead), slice_micros),
        floor_div(ts_micros + micros(back), slice_micros),
    )
    return df.withColumn("_slice", F.explode(slices)).withColumn(
        "_own", F.col("_slice") == floor_div(ts_micros, slice_micros)
    )
