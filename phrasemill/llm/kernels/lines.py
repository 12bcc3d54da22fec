"""Line normalisation and candidate bucketing that guarantees any two near-duplicate lines share a bucket.

Each line is padded at both ends and treated as a multiset of word n-grams. An edit only affects the n-grams containing
it, so under a global n-gram ordering, near-duplicates share one of their first few n-grams (prefix filtering, Xiao
et al., 2008). Any ordering gives full recall; sorting rare n-grams first reduces false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm.kernels.words import (
    ALNUM_BYTE_TABLE,
    TokenisedBatch,
    mix64,
    concat_ranges,
    iter_batch_slices,
)

_DIGIT_FOLDING_TABLE = ALNUM_BYTE_TABLE.translate(
    bytes.maketrans(b"123456789", b"000000000")
)

PARITY_COLUMNS = tuple(f"parities_{i}" for i in range(6))
_WORD_CLASSES = 64 * len(PARITY_COLUMNS)

# A 64-bit entry packs an n-gram hash followed by its line's tag (a length class and part of the digest).
# N-gram or tag collisions can add false positives but never cause false negatives.
_TAG_BITS = 36
_DIGEST_BITS = 28
_LENGTH_CLASSES_PER_LOG = 16
_ENTRIES_PER_SORT = 2_000_000

# An n-gram's 64-bit sort key packs its line's index in the slice, its frequency level and its hash.
_RANK_BITS = 44
_HASH_BITS = 38
_SLOT_BITS = 22
_MIN_COMMON = 4


def sketch_lines(lines: pa.Array, fold_digits: bool) -> pa.Array:
    """Return each line's word count, 128-bit word sequence digest, tag and ``PARITY_COLUMNS``."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        words = _normalise_words(batch, fold_digits)
        hashes = words.hashes()
        has_words = words.counts > 0
        digests = np.zeros((len(batch), 2), np.uint64)
        if has_words.any():
            digests[has_words] = _compute_digests(hashes, words.counts[has_words])
        tags = _compute_tags(digests, words.counts).view(np.int64)
        columns = [
            pa.array(words.counts),
            _rows_to_binary(digests),
            pa.array(tags),
            *_compute_parities(hashes, words.counts),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "digest", "tag", *PARITY_COLUMNS]
        )

    return pa.concat_arrays(
        [sketch_batch(lines[part]) for part in iter_batch_slices(lines)]
    )


def normalise(lines: pa.Array, fold_digits: bool) -> pa.Array:
    """Return the normalised words of each line, joined by spaces."""

    def join_words(words: TokenisedBatch) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, words.strings().cast(pa.string())),
            " ",
        )

    return pa.concat_arrays(
        [
            join_words(_normalise_words(lines[part], fold_digits))
            for part in iter_batch_slices(lines)
        ]
    )


class PrefixFilter:
    """Prefix filter for an edit similarity of ``min_percent``. ``sample`` is only used to estimate n-gram frequency."""

    def __init__(self, sample: pa.Array, min_percent: int, fold_digits: bool):
        self._min_percent = min_percent
        self._fold_digits = fold_digits
        # Cap the n-gram size so the allowed edits cannot change every n-gram in a line.
        self._width = min(3, 100 // max(100 - min_percent, 1))
        words = _normalise_words(sample, fold_digits)
        padded = self._padded(words.hashes(), words.counts)
        word_counts, ngram_counts = (
            np.bincount(_slots(hashes), minlength=1 << _SLOT_BITS)
            for hashes in (padded, self._runs(padded))
        )
        # Levels are log counts. Rare n-grams back off to the sum of their words' levels.
        self._word_levels = np.log2(word_counts + 1).round().astype(np.uint8)
        observed_levels = np.log2(ngram_counts + 1) + (self._width - 1) * math.log2(
            len(padded) + 1
        )
        self._run_levels = np.where(
            ngram_counts >= _MIN_COMMON, observed_levels, 0
        ).astype(np.uint8)

    def n_keys(self, n_words: np.ndarray | int) -> np.ndarray | int:
        """Return the prefix length: one more than the number of n-grams a near-duplicate of any length can lack."""
        return n_words * self._width * (100 - self._min_percent) // 100 + 1

    def pack_by_range(
        self, batches: Iterable[pa.RecordBatch], n_ranges: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of packed ``entries`` for the ``line`` column, with one row per n-gram hash ``range``."""
        buffer, n_buffered = [], 0
        for batch in batches:
            for part in iter_batch_slices(batch["line"]):
                buffer.append(self._keys_and_tags(batch["line"][part]))
                n_buffered += buffer[-1].shape[1]
                if n_buffered >= _ENTRIES_PER_SORT:
                    yield _pack_entries_by_range(*np.hstack(buffer), n_ranges)
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_entries_by_range(*np.hstack(buffer), n_ranges)

    def _keys_and_tags(self, lines: pa.Array) -> np.ndarray:
        words = _normalise_words(lines, self._fold_digits)
        hashes = words.hashes()
        counts = words.counts[words.counts > 0]
        if not len(counts):
            return np.zeros((2, 0), np.uint64)
        padded = self._padded(hashes, counts)
        n_ngrams = counts + self._width - 1
        n_keys = self.n_keys(counts)
        ngrams = self._runs(padded)
        levels = np.maximum(
            sum(self._shifted(self._word_levels[_slots(padded)])),
            self._run_levels[_slots(ngrams)],
        )
        levels = np.minimum(levels, (1 << _RANK_BITS - _HASH_BITS) - 1).astype(
            np.uint64
        )
        line_index_bits = np.repeat(
            np.arange(len(counts), dtype=np.uint64) << _RANK_BITS, n_ngrams
        )
        ranked = np.sort(
            line_index_bits | levels << _HASH_BITS | ngrams >> 64 - _HASH_BITS
        )
        rarest = ranked[concat_ranges(np.cumsum(n_ngrams) - n_ngrams, n_keys)]
        # Each occurrence of an n-gram within a line gets a distinct key.
        return np.stack(
            [
                _hash_with_occurrence_index(rarest),
                np.repeat(
                    _compute_tags(_compute_digests(hashes, counts), counts), n_keys
                ),
            ]
        )

    def _padded(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.insert(
            hashes, np.repeat(np.append(0, np.cumsum(counts)), self._width - 1), 0
        )

    def _shifted(self, padded: np.ndarray) -> list[np.ndarray]:
        return [
            padded[shift : len(padded) - self._width + 1 + shift]
            for shift in range(self._width)
        ]

    def _runs(self, padded: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, word_hashes: mix64(acc) + word_hashes, self._shifted(padded)
        )


def find_shared_buckets_in_range(
    packed_entries: pa.Table, min_percent: int
) -> pa.Table:
    """Return ``bucket``, ``size`` and ``tag`` for lines that share a key with another line of compatible length.

    Bucket IDs are hashed from their members, so multiple keys shared by the same lines produce identical rows.
    """
    entries = np.sort(
        np.frombuffer(b"".join(packed_entries["entries"].to_pylist()), np.uint64)
    )
    entries = entries[_first_occurrence_mask(entries)]
    max_class_gap = int(_LENGTH_CLASSES_PER_LOG * math.log(100 / min_percent)) + 1
    starts = np.flatnonzero(
        np.append(True, np.diff(entries >> _DIGEST_BITS) > max_class_gap)
    )
    tags = entries & np.uint64((1 << _TAG_BITS) - 1)
    sizes = np.diff(starts, append=len(entries))
    buckets = np.add.reduceat(mix64(tags), starts).view(np.int64)
    is_shared = sizes > 1
    columns = [
        np.repeat(values[is_shared], sizes[is_shared]) for values in (buckets, sizes)
    ]
    return pa.table(
        [*columns, tags[np.repeat(is_shared, sizes)].view(np.int64)],
        names=["bucket", "size", "tag"],
    )


def _pack_entries_by_range(
    keys: np.ndarray, tags: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    range_ids = (keys >> 32) * np.uint64(n_ranges) >> 32
    sort_keys = np.sort(range_ids << 32 | np.arange(len(keys), dtype=np.uint64))
    range_ids = (sort_keys >> 32).view(np.int64)
    entries = (keys << _TAG_BITS | tags)[sort_keys.astype(np.uint32)]
    starts = np.flatnonzero(_first_occurrence_mask(range_ids))
    packed = pa.array(
        [part.tobytes() for part in np.split(entries, starts[1:])], pa.binary()
    )
    return pa.record_batch([range_ids[starts], packed], names=["range", "entries"])


def _normalise_words(lines: pa.Array, fold_digits: bool) -> TokenisedBatch:
    return TokenisedBatch(
        pc.utf8_lower(lines),
        _DIGIT_FOLDING_TABLE if fold_digits else ALNUM_BYTE_TABLE,
        split_ideographs=True,
    )


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    fixed_width = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return fixed_width.cast(pa.binary())


def _compute_digests(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    salted = mix64(
        hashes + concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
    )
    return np.stack(
        [
            np.add.reduceat(half, np.cumsum(counts) - counts)
            for half in (salted, mix64(salted))
        ],
        axis=1,
    )


def _compute_tags(digests: np.ndarray, counts: np.ndarray) -> np.ndarray:
    length_classes = (_LENGTH_CLASSES_PER_LOG * np.log(np.maximum(counts, 1))).astype(
        np.uint64
    )
    length_classes = np.minimum(length_classes, (1 << _TAG_BITS - _DIGEST_BITS) - 1)
    return length_classes << _DIGEST_BITS | digests[:, 0] >> 64 - _DIGEST_BITS


def _compute_parities(hashes: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """Return one parity bit per word class for each line. Each occurrence of a word is hashed to a class separately."""
    line_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sorted_entries = np.sort(line_indices << _RANK_BITS | hashes >> 64 - _RANK_BITS)
    word_classes = (_hash_with_occurrence_index(sorted_entries) >> 32) * np.uint64(
        _WORD_CLASSES
    ) >> 32
    class_counts = np.zeros(len(counts) * _WORD_CLASSES, np.uint8)
    np.add.at(
        class_counts,
        (line_indices * np.uint64(_WORD_CLASSES) + word_classes).view(np.int64),
        np.uint8(1),
    )
    return [
        pa.array(bits)
        for bits in np.packbits(class_counts & 1)
        .view(np.int64)
        .reshape(-1, len(PARITY_COLUMNS))
        .T
    ]


def _hash_with_occurrence_index(sorted_entries: np.ndarray) -> np.ndarray:
    """Hash each sorted entry, excluding its line index, together with its occurrence index within that line."""
    positions = np.arange(len(sorted_entries), dtype=np.uint64)
    occurrence_indices = positions - np.maximum.accumulate(
        positions * _first_occurrence_mask(sorted_entries)
    )
    return mix64((sorted_entries << 64 - _RANK_BITS) + occurrence_indices)
