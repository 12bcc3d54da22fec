"""Near-duplicate edges between two size-bounded lists of lines.

Lines are packed into one large integer, one bit per word, so a line's edit distance to all of them is computed in a
single bit-parallel pass over its words (Myers, 1999; Hyyrö, Fredriksson and Navarro, 2005).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm.kernels.edits import is_within_edit_distance

_WORDS_PER_PACK = 4096
_CLASSES_PER_WORD = 4


class PackedLines:
    """Bit-packed, non-empty word lists. A padding bit after each line stops carries from propagating to the next."""

    def __init__(self, lines: Sequence[Sequence[str]]):
        self._masks = defaultdict(int)
        self._starts = []
        self._n_bits = 0
        self._inside = 0
        for line in lines:
            for position, word in enumerate(line, self._n_bits):
                self._masks[word] |= 1 << position
            self._starts.append(self._n_bits)
            self._inside |= (1 << len(line)) - 1 << self._n_bits
            self._n_bits += len(line) + 1
        self._firsts = sum(1 << start for start in self._starts)

    def distances(self, words: Sequence[str]) -> np.ndarray:
        """Return the Levenshtein distance from ``words`` to each line."""
        vertical_pos, vertical_neg = self._inside, 0
        for word in words:
            match_or_neg = self._masks.get(word, 0) | vertical_neg
            diag_zero = (
                (match_or_neg & vertical_pos) + vertical_pos ^ vertical_pos
            ) | match_or_neg
            horizontal_pos = (
                vertical_neg | (diag_zero | vertical_pos) ^ self._inside
            ) << 1 | self._firsts
            vertical_pos = (
                (vertical_pos & diag_zero) << 1
                | (diag_zero | horizontal_pos) ^ self._inside
            ) & self._inside
            vertical_neg = horizontal_pos & match_or_neg
        return (
            len(words)
            + self._bits_per_line(vertical_pos)
            - self._bits_per_line(vertical_neg)
        )

    def _bits_per_line(self, bits: int) -> np.ndarray:
        packed = np.frombuffer(bits.to_bytes(self._n_bits // 8 + 1, "little"), np.uint8)
        return np.add.reduceat(
            np.unpackbits(packed, bitorder="little"), self._starts, dtype=np.int64
        )


def find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return enough (``node``, ``hub``) edges to connect each ``is_hub`` row to all its non-hub near-duplicates.

    Rows have a ``component`` and a ``payload`` of ``words`` and ``n_words``. Unless the non-hub row ``is_leading``, the
    reversed pair also occurs in this or another tile, so it is only compared when the hub has the smaller node ID.
    """
    tile = tile.flatten().sort_by("payload.n_words")
    column_names = "node", "payload.n_words", "is_hub", "is_leading", "component"
    nodes, lengths, is_hub, is_leading, components = (
        tile[name].to_numpy().copy() for name in column_names
    )
    lines = tile["payload.words"].to_pylist()
    hubs = np.flatnonzero(is_hub)
    non_hubs = np.flatnonzero(~is_hub)
    histograms = _count_word_classes(tile["payload.words"].combine_chunks(), lengths)
    pack_ids = np.cumsum(lengths[non_hubs]) // _WORDS_PER_PACK
    edges = []
    for pack in (non_hubs[pack_ids == pack_id] for pack_id in np.unique(pack_ids)):
        words = [lines[row].split(" ") for row in pack]
        pack_lengths = lengths[pack]
        pack_histograms = histograms[pack]
        # Lines too long for a pack fall back to the diagonal algorithm, which uses subquadratic time and space.
        packed = PackedLines(words) if pack_lengths[-1] <= _WORDS_PER_PACK else None
        min_length = pack_lengths[0] * min_percent // 100
        max_length = pack_lengths[-1] * 100 // min_percent
        for hub in hubs[(lengths[hubs] >= min_length) & (lengths[hubs] <= max_length)]:
            is_candidate = (components[pack] != components[hub]) & (
                is_leading[pack] | (nodes[pack] > nodes[hub])
            )
            longer_lengths = np.maximum(pack_lengths, lengths[hub])
            max_edits = longer_lengths * (100 - min_percent) // 100
            # Prune by a lower bound: each word of the longer line that is missing from the other costs one edit.
            is_candidate &= (
                longer_lengths
                - np.minimum(pack_histograms, histograms[hub]).sum(axis=1)
                <= max_edits
            )
            if not is_candidate.any():
                continue
            hub_words = lines[hub].split(" ")
            if packed:
                is_candidate &= packed.distances(hub_words) <= max_edits
            for i in np.flatnonzero(is_candidate):
                component = components[pack[i]]
                if component != components[hub] and (
                    packed
                    or is_within_edit_distance(hub_words, words[i], int(max_edits[i]))
                ):
                    components[components == component] = components[hub]
                    edges.append((nodes[pack[i]], nodes[hub]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "hub"]
    )


def _count_word_classes(lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return a word class histogram per line. The number of classes is proportional to the mean line length."""
    codes = (
        pc.split_pattern(lines, " ").flatten().dictionary_encode().indices.to_numpy()
    )
    histograms = np.zeros(
        (len(lines), int(_CLASSES_PER_WORD * lengths.mean())), np.int32
    )
    np.add.at(
        histograms,
        (np.repeat(np.arange(len(lines)), lengths), codes % histograms.shape[1]),
        1,
    )
    return histograms
