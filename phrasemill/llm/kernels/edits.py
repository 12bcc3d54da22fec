"""Check whether two lines are within a given word-level Levenshtein distance.

Tracks the furthest row reached on each diagonal of the edit matrix as the edit count grows (Ukkonen, 1985), so long
lines with few differences take linear time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Up to this many edits, plain Python loops are faster than NumPy.
_FEW_EDITS = 12
_NGRAM_SIZE = 4
_MAX_STRIDE = 64


def are_within_edits(ours: pa.Array, theirs: pa.Array, limits: pa.Array) -> pa.Array:
    """Return whether each pair of normalised lines is within its edit distance limit."""
    pairs = zip(ours, theirs, limits.to_pylist())
    results = [
        is_within_edit_distance(one.as_py().split(" "), other.as_py().split(" "), limit)
        for one, other, limit in pairs
    ]
    return pa.array(results, pa.bool_())


def is_within_edit_distance(one: Sequence, other: Sequence, limit: int) -> bool:
    """Return whether the edit distance between the two sequences is at most ``limit``."""
    # Lower bound: each word missing from the other line requires at least one edit.
    if len(set(one).difference(other)) > limit:
        return False
    if _is_within_distance_scalar(one, other, min(limit, _FEW_EDITS)):
        return True
    return (
        limit > _FEW_EDITS
        and _share_enough_ngrams(one, other, limit)
        and _is_within_distance_vectorised(one, other, limit)
    )


def _feasible_diagonal_range(
    one: Sequence, other: Sequence, edits: int, limit: int
) -> tuple[int, int]:
    """Return the half-open range of diagonals reachable in ``edits`` that can reach the final cell within ``limit``."""
    target_diagonal = len(other) - len(one)
    remaining_edits = limit - edits
    return (
        max(-edits, -len(one), target_diagonal - remaining_edits),
        min(edits, len(other), target_diagonal + remaining_edits) + 1,
    )


def _is_within_distance_scalar(one: Sequence, other: Sequence, limit: int) -> bool:
    frontier = {0: -1}
    for edits in range(limit + 1):
        previous, frontier = frontier, {}
        for diagonal in range(*_feasible_diagonal_range(one, other, edits, limit)):
            max_row = min(len(one), len(other) - diagonal)
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            while row < max_row and one[row] == other[row + diagonal]:
                row += 1
            frontier[diagonal] = min(row, max_row)
        if frontier.get(len(other) - len(one)) == len(one):
            return True
    return False


def _is_within_distance_vectorised(one: Sequence, other: Sequence, limit: int) -> bool:
    word_ids = {word: i for i, word in enumerate({*one, *other})}
    left_ids = np.array([*map(word_ids.get, one), -1])
    right_ids = np.array([*map(word_ids.get, other), -2])
    # Negative diagonals index the array from its end.
    frontier = np.full(len(left_ids) + len(right_ids) + 1, -2)
    frontier[0] = -1
    for edits in range(limit + 1):
        diagonals = np.arange(*_feasible_diagonal_range(one, other, edits, limit))
        rows = np.maximum(
            np.maximum(frontier[diagonals], frontier[diagonals + 1]) + 1,
            frontier[diagonals - 1],
        )
        rows = np.minimum(rows, np.minimum(len(one), len(other) - diagonals))
        active = np.flatnonzero(left_ids[rows] == right_ids[rows + diagonals])
        stride = 2
        while len(active):
            lookahead = rows[active] + np.arange(stride)[:, None]
            is_equal = left_ids.take(lookahead, mode="clip") == right_ids.take(
                lookahead + diagonals[active], mode="clip"
            )
            prefix_matches = np.logical_and.accumulate(is_equal)
            rows[active] += prefix_matches.sum(axis=0)
            active = active[prefix_matches[-1]]
            stride = min(2 * stride, _MAX_STRIDE)
        frontier[diagonals] = rows
        if frontier[len(other) - len(one)] == len(one):
            return True
    return False


def _share_enough_ngrams(one: Sequence, other: Sequence, limit: int) -> bool:
    """Return whether the lines share enough n-grams to possibly be within ``limit`` edits (q-gram count filter).

    An edit only changes the n-grams that contain it, so lines with too few in common must exceed the limit.
    """
    left_ngrams, right_ngrams = (
        Counter(zip(*(words[shift:] for shift in range(_NGRAM_SIZE))))
        for words in (one, other)
    )
    return (
        max(left_ngrams.total(), right_ngrams.total())
        - (left_ngrams & right_ngrams).total()
        <= _NGRAM_SIZE * limit
    )
