"""Burst detection: failures accumulate until a deadline expires, unless a success resets the count first.

Each burst depends on where the previous one ended, but even a continuous attack on one key is processed in parallel.
Rows with the same timestamp are aggregated into a step, and steps are partitioned into time slices. Each slice is
independently reduced to a summary of how its initial state affects its final state: a few rows for ten minutes of
data at one-second resolution. Only the summaries are grouped by key, to compute each slice's initial state. Bursts
are then detected within each slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import MAX_EPOCH_MICROS, MINUTE, floor_div, micros
from eventlens.operators.deadlines import Rule
from eventlens.operators.sorted_batches import rebatch_by_group
from eventlens.operators.timeline import seq_bucket

_MIN_SLICE_DURATION = 10 * MINUTE
_SLICE_TO_DEADLINE_RATIO = 8


class DeadlinePolicy(StrEnum):
    """Controls which failures set a deadline."""

    FIRST = "first"
    """The one that opens a burst. A success cancels the deadline."""

    REPEAT = "repeat"
    """Every one but the first, however long after it. No deadline is ever cancelled."""


@dataclass(frozen=True)
class BurstDetector:
    """Detects bursts of failures in rows of ``*keys, ts, seq, failed``."""

    keys: tuple[str, ...]
    within: timedelta
    at_least: int = 2
    arm: DeadlinePolicy = DeadlinePolicy.FIRST

    def find(self, attempts: DataFrame) -> DataFrame:
        """Return ``*keys, first_ts, last_ts, failures`` for every burst in a complete history."""
        return self.alerts(self.advance(attempts))

    def advance(
        self,
        attempts: DataFrame,
        pending: DataFrame | None = None,
        until: int = MAX_EPOCH_MICROS,
    ) -> DataFrame:
        """Apply all attempts before ``until`` (epoch microseconds) to the ``pending`` state.

        Pass the result to ``alerts`` for the completed bursts and to ``pending`` for the updated state.
        """
        length = micros(
            max(_MIN_SLICE_DURATION, _SLICE_TO_DEADLINE_RATIO * self.within)
        )
        rule = Rule(
            self.keys,
            micros(self.within),
            length,
            self.at_least,
            DeadlinePolicy(self.arm) is DeadlinePolicy.FIRST,
            until,
        )
        steps = (
            self._steps(attempts)
            if pending is None
            else self._steps(attempts).unionByName(pending)
        )
        steps, slice_keys = steps.withColumn("slice", floor_div(F.col("at"), length)), [
            *self.keys,
            "slice",
        ]
        if rule.clearing_cancels:
            steps = _drop_isolated_steps(steps, slice_keys, rule)

        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in steps.dtypes)
        summaries = _per_group(
            steps, slice_keys, rule.outline, f"{schema}, emptied boolean, skip bigint"
        )
        initial_state = _per_group(summaries, self.keys, rule.hand_over, schema)
        return _per_group(
            steps.union(initial_state),
            slice_keys,
            rule.close,
            f"{schema}, since bigint",
        ).drop("slice")

    def alerts(self, result: DataFrame) -> DataFrame:
        ts_cols = F.timestamp_micros("since").alias("first_ts"), F.timestamp_micros(
            "at"
        ).alias("last_ts")
        return result.filter(F.col("since").isNotNull()).select(
            *self.keys, *ts_cols, "failures"
        )

    def pending(self, result: DataFrame) -> DataFrame:
        return result.filter(F.col("since").isNull()).drop("since")

    def _steps(self, attempts: DataFrame) -> DataFrame:
        step_keys = [*self.keys, "at", "block"]
        step_window = Window.partitionBy(*step_keys).orderBy("seq")
        unbounded_window = step_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        failed = F.col("failed")
        ordered = attempts.withColumns(
            {"at": F.unix_micros("ts"), "block": seq_bucket()}
        ).withColumns(
            {
                "failed_before": F.lag(failed).over(step_window),
                "last_success": F.max(F.when(~failed, F.col("seq"))).over(
                    unbounded_window
                ),
            }
        )
        failures = F.count_if(
            F.col("last_success").isNull() | (F.col("seq") > F.col("last_success"))
        )
        has_success = F.bool_or(~failed)
        if DeadlinePolicy(self.arm) is DeadlinePolicy.FIRST:
            on_empty = failures > 0
            on_nonempty = (failures > 0) & has_success
        else:
            on_empty, on_nonempty = (
                F.bool_or(failed & F.coalesce("failed_before", F.lit(had_failures)))
                for had_failures in (False, True)
            )
        aggs = {
            "failures": failures,
            "clears": has_success,
            "arms_on_empty": on_empty,
            "arms_on_pile": on_nonempty,
        }
        return ordered.groupBy(*step_keys).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )


def _drop_isolated_steps(
    steps: DataFrame, slice_keys: Sequence[str], rule: Rule
) -> DataFrame:
    """Drop steps below the burst threshold that have no other step or slice boundary within ``rule.within``."""
    window = Window.partitionBy(*slice_keys).orderBy("at", "block")
    at = F.col("at")
    slice_start = F.col("slice") * rule.slice_length
    prev_at = F.coalesce(F.lag(at).over(window), slice_start - 1)
    next_at = F.coalesce(
        F.lead(at).over(window),
        F.least(slice_start + rule.slice_length, F.lit(rule.until)),
    )
    is_candidate = (F.least(at - prev_at, next_at - at) <= rule.within) | (
        F.col("failures") >= rule.at_least
    )
    return steps.withColumn("matters", is_candidate).filter("matters").drop("matters")


def _per_group(
    steps: DataFrame,
    groups: Sequence[str],
    apply: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    ordered = steps.repartition(*groups).sortWithinPartitions(*groups, "at", "block")
    return ordered.mapInArrow(
        lambda batches: map(apply, rebatch_by_group(batches, groups)), returns
    )
