"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")

# Translation tables that lowercase A-Z and map separators (whitespace or non-alphanumeric ASCII) to spaces.
WHITESPACE_BYTE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
ALNUM_BYTE_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

# Lowest UTF-8 lead byte for U+3000 and above, a range that includes scripts written without spaces.
_IDEOGRAPHIC_LEAD_BYTE = 0xE3


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``."""
    return np.repeat(
        starts - step * (np.cumsum(counts) - counts), counts
    ) + step * np.arange(counts.sum())


def iter_batch_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[slice]:
    """Split a batch into contiguous slices of whole texts. A slice exceeds ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the text offsets, including the end offset, and the UTF-8 data buffer. Nulls are treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return offsets - offsets[0], content[offsets[0] : offsets[-1]]


class TokenisedBatch:
    """A batch of texts split into words, stored as byte offsets.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, byte_table: bytes, split_ideographs: bool = False
    ):
        self.text_starts, content = utf8_buffers(texts)
        # Pad the buffer so an 8-byte read from any position stays in bounds.
        self.data = np.frombuffer(
            content.to_pybytes().translate(byte_table) + b" " * 8, np.uint8
        )

        is_word_byte = self.data != _SPACE
        continues_word = is_word_byte & np.roll(is_word_byte, 1)
        continues_word[self.text_starts] = False
        if split_ideographs:
            continues_word &= self.data < _IDEOGRAPHIC_LEAD_BYTE
        self.starts = np.flatnonzero(is_word_byte ^ continues_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] ^ continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra)
        starts = concat_ranges(self.starts[long_words] + 8, n_extra, step=8)
        np.add.at(
            hashes,
            word_indices,
            self._piece_hashes(starts, self.ends[word_indices] - starts),
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        content = self.data.tobytes().translate(None, b" ")
        return pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(content)
        )

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` in ``data`` to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )

    def _piece_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix64(
            mix64(blocks[starts] << excess_bits) + remaining_bytes.view(np.uint64)
        )
