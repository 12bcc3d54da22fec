"""Word-level FM-index (Ferragina and Manzini, 2000) over a single shard, with batched phrase search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm.kernels.words import (
    ALNUM_BYTE_TABLE,
    TokenisedBatch,
    concat_ranges,
    iter_batch_slices,
)

SAMPLE_RATE = 16

_END, _SEPARATOR, _UNKNOWN, _FIRST_WORD = range(4)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The last symbol must be the only zero."""
    rank = symbols.astype(np.int64)
    suffixes = np.arange(len(symbols))
    unresolved = np.arange(len(symbols))
    prefix_length = 1
    while len(unresolved):
        tied = suffixes[unresolved]
        keys = rank[tied] << 32 | rank.take(tied + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffixes[unresolved] = tied = tied[sort_order]
        is_group_start = np.concatenate(
            [[True], np.diff(keys[sort_order]) != 0, [True]]
        )
        rank[tied] = np.maximum.accumulate(unresolved * is_group_start[:-1])
        unresolved = unresolved.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_length *= 2
    return suffixes


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        shifted_words = self._words[word_indices] >> (positions & 63).view(np.uint64)
        return (shifted_words & 1).astype(bool), self._ones_through[
            word_indices
        ] - np.bitwise_count(shifted_words)


class WaveletTree:
    """A wavelet tree stored level by level, with one bit vector per bit of the symbols (a wavelet matrix)."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(max(symbols.max(), _UNKNOWN)).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            self._levels.append((RankBitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            stored_bits, n_ones = bits.probe(positions)
            goes_right = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(goes_right, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``SAMPLE_RATE`` symbols."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, np.int32(_END))
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range of each pattern (a slice of ``symbols``) using backward search."""
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        step = 0
        while len(active):
            step += 1
            rows[:, active] = self._transform.sorted_rank(
                rows[:, active], symbols[starts[active] + lengths[active] - step]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > step)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF-mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


class WindowFinder:
    """Searches shards for sliding windows of ``window_size`` words from test items. A shorter item is one window."""

    def __init__(self, items: pa.Array, window_size: int):
        words = TokenisedBatch(items, ALNUM_BYTE_TABLE)
        lengths = np.minimum(words.counts, window_size)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self._words = words.strings().dictionary_encode()
        self._starts = concat_ranges(words.bounds[:-1], n_windows)
        self._lengths = np.repeat(lengths, n_windows)

    def scan(
        self, batches: Iterable[pa.RecordBatch], shard_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per match in ``text``: the other input columns, the phrase, and word and code point offsets."""
        for batch in batches:
            for shard in iter_batch_slices(batch["text"], shard_bytes):
                yield self._occurrences(batch[shard])

    def _occurrences(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenisedBatch(shard["text"], ALNUM_BYTE_TABLE)
        encoded = words.strings().dictionary_encode()
        index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _SEPARATOR
            )
        )

        codes = pc.index_in(self._words.dictionary, encoded.dictionary).fill_null(
            _UNKNOWN - _FIRST_WORD
        )
        symbols = codes.take(self._words.indices).to_numpy() + _FIRST_WORD
        start_rows, end_rows = index.search(symbols, self._starts, self._lengths)
        matches = np.flatnonzero(start_rows < end_rows)
        # Deduplicate windows shared by several items so each is located only once.
        matches = matches[
            np.unique(
                start_rows[matches] << 32 | self._lengths[matches], return_index=True
            )[1]
        ]
        counts = end_rows[matches] - start_rows[matches]
        lengths = self._lengths[matches]
        positions = index.locate(concat_ranges(start_rows[matches], counts))

        text_indices = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, side="right"
            )
            - 1
        )
        first_words = positions - text_indices
        end_words = first_words + np.repeat(lengths, counts)
        source_rows = shard.drop_columns("text").take(text_indices)
        columns = {
            "phrase": self._phrases(self._starts[matches], lengths).take(
                np.repeat(np.arange(len(matches)), counts)
            ),
            "first_word": first_words - words.bounds[text_indices],
            "end_word": end_words - words.bounds[text_indices],
            "start": words.code_points(text_indices, words.starts[first_words]).astype(
                np.int32
            ),
            "end": words.code_points(text_indices, words.ends[end_words - 1]).astype(
                np.int32
            ),
        }
        return pa.record_batch(
            dict(zip(source_rows.column_names, source_rows.columns)) | columns
        )

    def _phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        words = (
            self._words.take(concat_ranges(starts, lengths))
            .dictionary_decode()
            .cast(pa.string())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), words),
            " ",
        )
