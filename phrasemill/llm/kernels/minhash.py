"""Shingle sets and their one-permutation MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from phrasemill.llm.kernels.words import (
    WHITESPACE_BYTE_TABLE,
    TokenisedBatch,
    mix64,
    iter_batch_slices,
)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text under ``shingle_size`` words is hashed whole."""
    multipliers = _odd_multipliers(shingle_size)
    for part in iter_batch_slices(texts):
        words = TokenisedBatch(texts[part], WHITESPACE_BYTE_TABLE)
        hashes = words.hashes()
        for start, end in pairwise(words.bounds.tolist()):
            if start == end:
                yield hashes[:0]
                continue
            shingles = np.sort(
                mix64(np.correlate(hashes[start:end], multipliers[: end - start]))
            )
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


class OnePermutationHasher:
    """One-permutation hashing: splits the hash range into bins and keeps each minimum (Li, Owen and Zhang, 2012).

    Uses optimal densification (Shrivastava, 2017): each empty bin probes the others in its own random order, fixed
    across all sets, and copies the value of the first non-empty bin.
    """

    def __init__(self, n_bins: int):
        self._bins = np.arange(n_bins)
        self._lower_edges = self._bins.astype(np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        priorities = mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(priorities, 0)
        self._probes = np.argsort(priorities, axis=1)
        # Row j holds the attempt at which each bin probes bin j, which avoids a probing loop even for tiny sets.
        self._attempts = np.ascontiguousarray(
            np.argsort(self._probes, axis=1).T, np.uint16
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, with one shingle hash per bin. ``shingles`` must be sorted and non-empty."""
        min_indices = np.searchsorted(shingles, self._lower_edges)
        is_filled = min_indices < np.concatenate([min_indices[1:], [len(shingles)]])
        source_bins = self._probes[self._bins, self._attempts[is_filled].min(axis=0)]
        return shingles[min_indices[source_bins]]


def sketch_texts(
    texts: pa.Array, shingle_size: int, n_bands: int, rows_per_band: int
) -> pa.Array:
    """Return each text's shingle count, 128-bit shingle set digest and one LSH bucket per band.

    The digest and buckets are null for an empty shingle set.
    """
    hasher = OnePermutationHasher(n_bands * rows_per_band)
    multipliers = _odd_multipliers(n_bands * rows_per_band)

    def sketch_shingles(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None
        buckets = (
            (hasher.signature(shingles) * multipliers)
            .reshape(n_bands, rows_per_band)
            .sum(axis=1)
        )
        return (
            len(shingles),
            hashlib.blake2b(shingles, digest_size=16).digest(),
            buckets.view(np.int64),
        )

    fields = {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
    return pa.array(
        [
            sketch_shingles(shingles)
            for shingles in iter_shingle_sets(texts, shingle_size)
        ],
        pa.struct(fields),
    )


def build_shingle_lists(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the full set of shingle hashes for each text."""
    return pa.array(
        [
            shingles.view(np.int64)
            for shingles in iter_shingle_sets(texts, shingle_size)
        ],
        pa.list_(pa.int64()),
    )


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)
