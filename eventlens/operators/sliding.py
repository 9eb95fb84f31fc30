"""Counts and rankings over sliding windows, without copying each row into every window.

Windows are numbered, and each key's rows are aggregated into *spans*: ``cnt`` rows that belong to windows
``first`` to ``last``. A count changes only where a span starts or ends, so a running sum of the deltas at
those two points gives every window's count. The cost does not depend on how many windows overlap.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import (
    MICROSECOND,
    ZERO,
    floor_div,
    micros,
    period_number,
)
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.ranking import top
from eventlens.scratch import materialize

_BLOCKS_PER_STRETCH = 16
_HALF_BLOCKS_SPANNED = 3


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of length ``size`` that start at every multiple of ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self):
        if not ZERO < self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, not slide {self.slide} and size {self.size}"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain a single row."""
        return math.ceil(self.size / self.slide)

    @property
    def pane(self) -> timedelta:
        """The longest interval whose rows all belong to the same windows."""
        return math.gcd(micros(self.size), micros(self.slide)) * MICROSECOND

    def first_ending_after(self, ts: Column | str) -> Column:
        return floor_div(F.unix_micros(ts) - micros(self.size), micros(self.slide)) + 1

    def last_starting_by(self, ts: Column | str) -> Column:
        return floor_div(F.unix_micros(ts), micros(self.slide))

    def with_span(self, df: DataFrame) -> DataFrame:
        """Add the indices of the ``first`` and ``last`` windows that contain each row's ``ts``."""
        return df.withColumns(
            {
                "first": self.first_ending_after("ts"),
                "last": self.last_starting_by("ts"),
            }
        )

    def spans(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return spans that count the rows for each key."""
        return (
            self.with_span(df)
            .groupBy(*keys, "first", "last")
            .agg(F.count("*").alias("cnt"))
        )

    def distinct_spans(
        self, df: DataFrame, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return spans that count the distinct values of ``value_col`` for each key.

        Each occurrence of a value counts only in the windows not covered by its previous occurrence.
        Rows are deduplicated to at most one occurrence per value and pane.
        """
        occurrences = (
            self.with_span(df).select(*keys, value_col, "first", "last").distinct()
        )
        previous_last = F.lag("last").over(
            Window.partitionBy(*keys, value_col).orderBy("last", "first")
        )
        disjoint_spans = clip(
            occurrences.withColumn("_reached", previous_last),
            first=F.col("_reached") + 1,
        )
        return disjoint_spans.groupBy(*keys, "first", "last").agg(
            F.count("*").alias("cnt")
        )

    def without_long_tail(
        self, df: DataFrame, key: str, value_col: str, n: int
    ) -> DataFrame:
        """Prune rows whose key cannot reach the top ``n`` by distinct ``value_col`` count in any of their windows.

        Time is bucketed into half windows. A window fully contains one half and overlaps at most the two adjacent ones.
        A key in its top ``n`` must therefore reach that half's ``n``-th highest count (the threshold), with at least a
        third of the threshold in one of the three halves. Windows in which a key ranks keep all of its rows; elsewhere
        its count can only decrease. ``df`` is scanned twice, and keys must not be null.
        """
        bucketed = df.withColumn(
            "_half", period_number("ts", (self.size + MICROSECOND) // 2)
        )
        # Sort-based deduplication uses less memory than ``count_distinct``, which keeps two hash tables per task.
        deduped = top(bucketed, [key, "_half", value_col], [value_col], 1)
        # Most keys have one distinct value per half. They are not stored, so thresholds must exceed their total.
        counts = materialize(
            deduped.groupBy(key, "_half")
            .agg(F.count("*").alias("cnt"))
            .filter(F.col("cnt") > 1)
        )
        ranked = top(
            counts.filter(F.col("cnt") > _HALF_BLOCKS_SPANNED),
            ["_half"],
            [F.desc("cnt")],
            n,
        )

        # A row's windows contain its own half or an adjacent one. Prune only if all three have a threshold.
        min_count = F.when(F.count("*") == _HALF_BLOCKS_SPANNED, F.min("cnt")).alias(
            "_bar"
        )
        thresholds = materialize(
            _explode_to_nearby_halves(ranked.filter(F.col("rank") == n), 1)
            .groupBy("_half")
            .agg(min_count)
        )

        # Those windows overlap halves up to two away, so a key must reach a third of the threshold in one of them.
        nearby = _explode_to_nearby_halves(
            thresholds.withColumn("_set_for", F.col("_half")), 2
        )
        eligible = counts.join(nearby, "_half").filter(
            F.col("cnt") * _HALF_BLOCKS_SPANNED >= F.col("_bar")
        )
        candidates = eligible.select(
            F.col("_set_for").alias("_half"), key, F.lit(True).alias("_contends")
        ).distinct()
        flagged = bucketed.join(thresholds, "_half", "left").join(
            materialize(candidates), ["_half", key], "left"
        )
        return flagged.filter(F.col("_bar").isNull() | F.col("_contends")).select(
            *df.columns
        )

    def totals(
        self, spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("cnt",)
    ) -> DataFrame:
        """Return ``window_start, window_end, *keys, *measures`` for windows whose first measure is positive."""
        per_window = _sum_per_window(
            _split_spans_by_block(spans, 4 * self.overlap), keys, measures
        )
        return per_window.select(*self._bounds(), *keys, *measures)

    def ranking(self, spans: DataFrame, key: str, n: int | None) -> DataFrame:
        """Return ``window_end, rank, key, cnt`` for each window's top ``n`` keys, or all keys if ``n`` is ``None``.

        Ties are broken by key. A top ``n`` scans the spans twice, so materialize them first if they are expensive.
        """
        if n is None:
            block_spans = _split_spans_by_block(spans, 4 * self.overlap)
        else:
            block_spans = _find_top_n_candidates(
                spans, key, n, block=math.ceil(self.overlap / 2)
            )
        ranked = top(
            _sum_per_window(block_spans, [key], ["cnt"]),
            ["window"],
            [F.desc("cnt"), key],
            n,
        )
        return ranked.select(self._bounds()[1], "rank", key, "cnt")

    def _bounds(self) -> tuple[Column, Column]:
        start = F.col("window") * micros(self.slide)
        end = start + micros(self.size)
        return F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(
            end
        ).alias("window_end")


def clip(
    spans: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Clip spans to windows ``first`` through ``last`` and drop empty spans. Null bounds are ignored."""
    if first is not None:
        spans = spans.withColumn("first", F.greatest("first", first))
    if last is not None:
        spans = spans.withColumn("last", F.least("last", last))
    return spans.filter(F.col("first") <= F.col("last"))


def _split_spans_by_block(spans: DataFrame, block: int) -> DataFrame:
    """Split spans every ``block`` windows, so that each key and block can be summed independently."""
    block_ids = F.sequence(
        floor_div(F.col("first"), block), floor_div(F.col("last"), block)
    )
    start = F.col("block") * block
    bounds = {
        "first": F.greatest("first", start),
        "last": F.least("last", start + block - 1),
    }
    return spans.withColumn("block", F.explode(block_ids)).withColumns(bounds)


def _explode_to_nearby_halves(df: DataFrame, radius: int) -> DataFrame:
    return df.withColumn(
        "_half", F.explode(F.sequence(F.col("_half") - radius, F.col("_half") + radius))
    )


def _find_top_n_candidates(spans: DataFrame, key: str, n: int, block: int) -> DataFrame:
    """Split spans into blocks and prune the keys that cannot reach the top ``n`` in each block.

    Spans that cover a whole block give a lower bound on the key's count in each of its windows. A key whose
    spans sum to less than the ``n``-th highest lower bound cannot rank, which removes the long tail.
    """
    full_block_spans = _split_spans_by_block(spans, block).filter(
        F.col("last") - F.col("first") == block - 1
    )
    lower_bounds = full_block_spans.groupBy("block", key).agg(
        F.sum("cnt").alias("_bar")
    )
    thresholds = materialize(
        top(lower_bounds, ["block"], [F.desc("_bar")], n)
        .filter(F.col("rank") == n)
        .select("block", "_bar")
    )

    # A span overlaps three blocks but rarely two multi-block chunks, so shuffle by chunk before splitting by block.
    chunks = _split_spans_by_block(
        spans, _BLOCKS_PER_STRETCH * block
    ).withColumnRenamed("block", "_stretch")
    block_spans = _split_spans_by_block(chunks.repartition(key, "_stretch"), block)
    upper_bounds = block_spans.withColumn(
        "_at_best", F.sum("cnt").over(Window.partitionBy(key, "_stretch", "block"))
    )
    candidates = join_skewed_lookup(upper_bounds, thresholds, ["block"], "left").filter(
        F.col("_at_best") >= F.coalesce("_bar", F.lit(0))
    )
    return candidates.select(*spans.columns, "block")


def _sum_per_window(
    block_spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    start_delta = F.struct(F.col("first").alias("window"), *measures)
    end_delta = F.struct(
        (F.col("last") + 1).alias("window"),
        *((-F.col(name)).alias(name) for name in measures),
    )
    deltas = block_spans.select(
        *keys, "block", F.inline(F.array(start_delta, end_delta))
    )

    window_spec = Window.partitionBy(*keys, "block").orderBy("window")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(running_frame) for name in measures}
        | {"_until": F.lead("window").over(window_spec)}
    )
    active_ranges = running_totals.filter(
        (F.col("_until") > F.col("window")) & (F.col(measures[0]) > 0)
    )
    return active_ranges.select(
        F.explode(F.sequence("window", F.col("_until") - 1)).alias("window"),
        *keys,
        *measures,
    )
