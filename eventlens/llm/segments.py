"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    length: int
    score: int


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: int
    total_after: int
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the maximum-sum segment of integer ``scores`` and, recursively, those to its left and right.

    No segment has a zero-sum prefix or suffix. Candidates are kept on a stack, where each points to the nearest
    earlier candidate that starts at a lower cumulative sum. These pointers keep the scan linear.
    """
    positive_idx = np.flatnonzero(scores > 0)
    cum_sums = np.cumsum(scores)[positive_idx]
    stack: list[_Candidate] = []
    for last, total_after, total_before in zip(
        positive_idx.tolist(),
        cum_sums.tolist(),
        (cum_sums - scores[positive_idx]).tolist(),
    ):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total_after:
                break
            to_merge = stack[lower_idx]
            del stack[lower_idx:]
            first = to_merge.first
            total_before = to_merge.total_before
            lower_idx = to_merge.lower
        stack.append(_Candidate(first, last, total_before, total_after, lower_idx))
    return [
        Segment(c.first, c.last - c.first + 1, c.total_after - c.total_before)
        for c in stack
    ]
