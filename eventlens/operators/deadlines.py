"""Vectorized deadline evaluation for ``eventlens.operators.bursts``: which deadlines are set and which bursts they end.

A *step* is the update to a key's failure count at one timestamp. It resets the count if ``clears`` is true, adds
``failures``, and sets a deadline according to ``arms_on_empty`` if the incoming count is zero, or ``arms_on_pile``
otherwise. A deadline resets the count just before the first step after it expires, its *successor*. Each step thus
affects only one later step, so the steps form a forest that can be evaluated level by level, or compressed to its
branch nodes.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from eventlens.operators.sorted_batches import changes

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NONE = -1
_AFTER_ALL_SLICES = 2**63 - 1


@dataclass(frozen=True)
class Rule:
    """The three burst detection passes over steps sorted by ``*keys, slice, at, block``. Times are in microseconds."""

    keys: tuple[str, ...]
    within: int
    slice_length: int
    at_least: int
    clearing_cancels: bool
    until: int

    def outline(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Summarize each slice as its boundary steps and the branch nodes that link its start to its end.

        ``emptied`` marks steps whose incoming count is zero regardless of earlier slices. ``skip`` is the row offset
        at which a step's deadline takes effect: 0 if it is irrelevant, and negative if it is after the slice.
        """
        steps = _LinkedSteps(rows, [*self.keys, "slice"], self)
        slice_start = steps["slice"] * self.slice_length
        near_start = steps.first | (np.roll(steps["at"], 1) - slice_start < self.within)
        is_reset = steps.follows_nothing & ~steps.first
        target, n_unresolved = steps.settle(is_reset, near_start)
        keep_mask = (
            near_start
            | (n_unresolved > 1)
            | steps.outlasts
            | np.roll(steps.outlasts, -1)
        )

        inverts = steps.on_pile.copy()
        while len(
            to_compress := np.flatnonzero((target != _NONE) & ~keep_mask[target])
        ):
            inverts[to_compress] ^= inverts[target[to_compress]]
            target[to_compress] = target[target[to_compress]]
        output_pos = np.cumsum(keep_mask)
        return _with_columns(
            rows,
            arms_on_empty=np.where(steps.outlasts, steps.on_empty, ~inverts),
            arms_on_pile=np.where(steps.outlasts, steps.on_pile, inverts),
            emptied=is_reset,
            skip=np.select(
                [steps.outlasts, target == _NONE],
                [-1, 0],
                output_pos[target] - output_pos,
            ),
        ).filter(keep_mask)

    def hand_over(self, summaries: pa.RecordBatch) -> pa.RecordBatch:
        """Return carry-over steps that restore a key's state at the start of each slice and after its last slice."""
        steps = _LinkedSteps(summaries, self.keys, self)
        row_idx = np.arange(len(summaries))
        skip = steps["skip"]
        steps.target = np.select(
            [skip < 0, skip == 0], [steps.target, _NONE], row_idx + skip
        )
        is_slice_start = changes(summaries, [*self.keys, "slice"])
        is_reset = steps["emptied"] | (is_slice_start & steps.follows_nothing)
        steps.settle(is_reset)

        ends = np.flatnonzero(np.roll(is_slice_start, -1))
        first_pending = np.searchsorted(steps.successor, ends, "right")
        burst_start = steps.pile_start(is_reset)[ends]
        counts = ends + 1 - np.minimum(first_pending, burst_start)
        slice_idx = np.repeat(np.arange(len(ends)), counts)
        carry_idx = (ends + 1 - np.cumsum(counts))[slice_idx] + np.arange(
            len(slice_idx)
        )
        armed = steps.armed(is_reset)[carry_idx] & (
            carry_idx >= first_pending[slice_idx]
        )
        failures = steps["failures"][carry_idx] * (carry_idx >= burst_start[slice_idx])
        return _with_columns(
            summaries.drop_columns(["emptied", "skip"]).take(carry_idx),
            slice=np.where(steps.last, _AFTER_ALL_SLICES, np.roll(steps["slice"], -1))[
                ends[slice_idx]
            ],
            failures=failures,
            clears=np.zeros(len(carry_idx), bool),
            arms_on_empty=armed,
            arms_on_pile=armed,
        ).filter(armed | (failures > 0))

    def close(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return completed bursts, plus the state pending at ``until`` as rows with a null ``since``.

        Each slice must begin with its carry-over steps from ``hand_over``.
        """
        steps = _LinkedSteps(rows, [*self.keys, "slice"], self)
        is_reset = steps.follows_nothing
        steps.settle(is_reset)
        armed = steps.armed(is_reset)
        is_final = steps["slice"] == _AFTER_ALL_SLICES
        expired = armed & is_final & (steps["at"] < self.until - self.within)
        group_expired = np.isin(steps.group, steps.group[expired])

        burst_start = steps.pile_start(is_reset)
        running_total = np.cumsum(steps["failures"])
        burst_size = (
            running_total - running_total[burst_start] + steps["failures"][burst_start]
        )
        closed = np.where(steps.last, group_expired, np.roll(is_reset, -1)) & (
            burst_size >= max(self.at_least, 1)
        )
        bursts = _with_columns(
            rows, failures=burst_size, since=steps["at"][burst_start]
        ).filter(closed)

        failures = steps["failures"] * ~group_expired
        active = armed & ~expired
        null_since = pa.nulls(len(rows), pa.int64())
        pending = _with_columns(
            rows,
            failures=failures,
            arms_on_empty=active,
            arms_on_pile=active,
            since=null_since,
        )
        return pa.concat_batches(
            [bursts, pending.filter(is_final & (active | (failures > 0)))]
        )


class _LinkedSteps:
    """Complete groups of steps, each linked to the ``target`` step whose incoming count its deadline would reset."""

    def __init__(self, rows: pa.RecordBatch, groups: Sequence[str], rule: Rule):
        self._rows = rows
        self.first = changes(rows, groups)
        self.last, self.group = np.roll(self.first, -1), np.cumsum(self.first)
        self.follows_nothing = self.first | (np.roll(self["failures"], 1) == 0)

        # Place all groups on one timeline, more than rule.within apart, so a single searchsorted call covers them all.
        gaps = np.minimum(np.diff(self["at"], prepend=0), rule.within + 1)
        timeline = np.cumsum(np.where(self.first, rule.within + 1, gaps))
        self.successor = np.searchsorted(timeline, timeline + rule.within, "right")
        self.outlasts = self.last[self.successor - 1]
        self.target = np.where(self.outlasts, _NONE, self.successor)

        cancellations = np.cumsum(self["clears"] & rule.clearing_cancels)
        not_cancelled = cancellations[self.successor - 1] == cancellations
        self.on_empty, self.on_pile = (
            self["arms_on_empty"] & not_cancelled,
            self["arms_on_pile"] & not_cancelled,
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self._rows[column].to_numpy(zero_copy_only=False)

    def armed(self, is_reset: np.ndarray) -> np.ndarray:
        return np.where(is_reset, self.on_empty, self.on_pile)

    def pile_start(self, is_reset: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(
            np.arange(len(is_reset)) * (is_reset | self["clears"])
        )

    def settle(
        self, is_reset: np.ndarray, near_start: np.ndarray | bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update ``is_reset`` in place with the steps that a deadline definitely resets.

        ``near_start`` marks steps that unknown deadlines from earlier slices may reset. Returns the targets of the
        unresolved deadlines and the number of unresolved inputs to each step.
        """
        n_steps = len(is_reset)
        affects_target = (
            (self.target != _NONE)
            & (self.on_empty | self.on_pile)
            & ~is_reset[self.target]
        )
        in_degree = np.bincount(self.target[affects_target], minlength=n_steps)
        unresolved_targets = np.full(n_steps, _NONE)
        n_unresolved = np.zeros(n_steps, np.int64) + near_start
        frontier = np.flatnonzero(affects_target & (in_degree == 0))
        while len(frontier):
            on_empty = self.on_empty[frontier]
            on_nonempty = self.on_pile[frontier]
            target = self.target[frontier]
            is_unresolved = (
                (n_unresolved[frontier] > 0)
                & ~is_reset[frontier]
                & (on_empty != on_nonempty)
            )
            is_reset[
                target[
                    np.where(is_reset[frontier], on_empty, on_nonempty) & ~is_unresolved
                ]
            ] = True
            unresolved_targets[frontier[is_unresolved]] = target[is_unresolved]
            np.add.at(n_unresolved, target[is_unresolved], 1)
            np.subtract.at(in_degree, target, 1)
            frontier = np.unique(
                target[(in_degree[target] == 0) & affects_target[target]]
            )
        return unresolved_targets, n_unresolved


def _with_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | columns)
