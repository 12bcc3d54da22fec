"""Vectorised Arrow operations on batches of word lists.

A packed list is a space-delimited string, or null if the list is empty. Spaces and tabs within words are escaped, so
every list round-trips unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = " "
ESCAPE = "\t"
ESCAPES = ((ESCAPE, f"{ESCAPE}t"), (SEPARATOR, f"{ESCAPE}s"))

_MAX_BATCH_BYTES = 6 << 20
_MAX_BATCH_ROWS = 150_000


def coalesce_batches(batches: Iterable[Sequence[pa.Array]]) -> Iterator[list[pa.Array]]:
    """Concatenate small batches into larger ones to amortise per-batch overhead."""
    buffer, n_bytes, n_rows = [], 0, 0
    for columns in batches:
        buffer.append(columns)
        n_bytes = n_bytes + sum(column.nbytes for column in columns)
        n_rows = n_rows + len(columns[0])
        if n_bytes >= _MAX_BATCH_BYTES or n_rows >= _MAX_BATCH_ROWS:
            yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]
            buffer, n_bytes, n_rows = [], 0, 0
    if buffer:
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]


def to_word_lists(words: pa.Array) -> pa.Array:
    """Decode packed strings into word lists. List arrays are returned unchanged."""
    if words.type.num_fields:
        return words
    lists = pc.split_pattern(words, SEPARATOR)
    flat_words = lists.values
    if ESCAPE.encode() not in bytes(flat_words.buffers()[-1] or b""):
        return lists
    for character, escaped in reversed(ESCAPES):
        flat_words = pc.replace_substring(flat_words, escaped, character)
    return pa.ListArray.from_arrays(lists.offsets, flat_words)


def packed(offsets: np.ndarray, codes: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """Build packed strings from list ``offsets`` and dictionary ``codes`` that index into ``vocabulary``."""
    for character, escaped in ESCAPES:
        vocabulary = pc.replace_substring(vocabulary, character, escaped)
    lists = pa.ListArray.from_arrays(
        offsets, vocabulary.take(codes), mask=pa.array(np.diff(offsets) == 0)
    )
    return pc.binary_join(lists, pa.scalar(SEPARATOR, vocabulary.type))


def distinct_tokens(
    lines: pa.Array, lowercase_lines: pa.Array, stopwords: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split each line on spaces, deduplicate its tokens and remove ``stopwords``.

    Tokens are then mapped to their form in ``lowercase_lines``, sorted, and returned as the arguments of ``packed``.
    """
    rows, codes, raw_vocabulary = _dictionary_encode(pc.split_pattern(lines, SEPARATOR))
    positions = np.empty(len(raw_vocabulary), np.int64)
    positions[codes] = np.arange(len(codes))
    vocabulary = pc.split_pattern(lowercase_lines, SEPARATOR).flatten().take(positions)
    keep_mask = pc.invert(
        pc.is_in(raw_vocabulary, pa.array(["", *stopwords], raw_vocabulary.type))
    )
    order = pc.sort_indices(vocabulary)
    order = order.filter(keep_mask.take(order)).to_numpy()
    ranks = np.full(len(raw_vocabulary), -1)
    ranks[order] = np.arange(len(order))
    keys = rows << 32 | ranks[codes]
    keys = _deduplicate_sorted(keys[keys >= 0])
    offsets = np.concatenate(
        [[0], np.bincount(keys >> 32, minlength=len(lines)).cumsum()]
    )
    return offsets, keys & 0xFFFFFFFF, vocabulary.take(order)


def word_counts(words: pa.Array) -> list[pa.Array]:
    """Return the distinct words, their total counts and their document frequencies."""
    rows, codes, vocabulary = _dictionary_encode(to_word_lists(words))
    deduped_codes = _deduplicate_sorted(rows << 32 | codes) & 0xFFFFFFFF
    return [
        vocabulary,
        *(
            pa.array(np.bincount(word_codes, minlength=len(vocabulary)))
            for word_codes in (codes, deduped_codes)
        ),
    ]


def find_last_match_positions(
    words: pa.Array, term_lists: Sequence[Sequence[str]], term_list_ids: np.ndarray
) -> np.ndarray:
    """Return the 1-based position of the last term that occurs in each row's words, or 0 if none does.

    ``term_list_ids`` selects which of the ``term_lists`` each row is matched against.
    """
    vocabulary = sorted({word for term_list in term_lists for word in term_list})
    positions = np.zeros((len(term_lists), len(vocabulary) + 1), np.int64)
    for term_positions, term_list in zip(positions, term_lists):
        term_positions[[vocabulary.index(word) for word in term_list]] = (
            np.arange(len(term_list)) + 1
        )
    lists = to_word_lists(words)
    last_positions = np.zeros(len(words), np.int64)
    codes = (
        pc.index_in(lists.flatten(), pa.array(vocabulary, lists.type.value_type))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    rows = _row_indices(lists)
    np.maximum.at(last_positions, rows, positions[term_list_ids[rows], codes])
    return last_positions


def _row_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _dictionary_encode(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Flatten and dictionary-encode ``lists``, returning the row indices, codes and dictionary."""
    encoded = lists.flatten().dictionary_encode(null_encoding="encode")
    return (
        _row_indices(lists),
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
    )


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) > 0]
