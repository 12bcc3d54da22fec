"""Vectorised bag-of-words encoding. Each document has a list of sorted term ``indices`` and a list of ``values``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_bags_of_words(
    stems: pa.Array, vocabulary: pa.Array, idf: np.ndarray | None = None
) -> tuple[pa.Array, pa.Array]:
    """Count ``vocabulary`` terms in each list of ``stems``. If ``idf`` is given, return L2-normalised TF-IDF."""
    term_ids = (
        pc.index_in(stems.flatten(), vocabulary.cast(stems.type.value_type))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.repeat(
        np.arange(len(stems)), stems.value_lengths().fill_null(0).to_numpy()
    )
    keys, counts = np.unique((rows << 32 | term_ids)[term_ids >= 0], return_counts=True)
    rows = keys >> 32
    indices = keys & 0xFFFFFFFF
    values = counts.astype(float)
    if idf is not None:
        values *= idf[indices]
        norms = np.sqrt(np.bincount(rows, values * values))
        values /= np.where(norms > 0, norms, 1)[rows]
    offsets = np.concatenate([[0], np.bincount(rows, minlength=len(stems)).cumsum()])
    return pa.ListArray.from_arrays(offsets, indices), pa.ListArray.from_arrays(
        offsets, values
    )


def row_sums(values: pa.Array) -> np.ndarray:
    """Sum the term counts of each document."""
    rows = values.value_parent_indices().to_numpy()
    return np.bincount(rows, values.flatten().to_numpy(), len(values)).astype(np.int64)
