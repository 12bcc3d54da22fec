"""Count mostly unique hashes using sorted arrays instead of one row per hash."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

_BATCHES_PER_SORT = 3


def pack_by_range(
    batches: Iterable[pa.RecordBatch], n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the ``buckets`` list column, emitting one row of hashes and counts per hash range and chunk."""
    for chunk in batched(batches, _BATCHES_PER_SORT):
        hashes = np.concatenate(
            [batch["buckets"].flatten().to_numpy() for batch in chunk]
        )
        hashes, counts = np.unique(hashes.view(np.uint64), return_counts=True)
        range_ids = ((hashes >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = np.append(starts, len(hashes))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (hashes.view(np.int64), counts)
        ]
        yield pa.record_batch(
            [range_ids[starts], *list_arrays], names=["range", "buckets", "counts"]
        )


def repeated_in_range(packets: pa.Table) -> pa.Table:
    """Sum the partial counts for one hash range and return each ``bucket`` with a total ``count`` above one."""
    hashes, counts = (
        packets[name].combine_chunks().flatten().to_numpy()
        for name in ("buckets", "counts")
    )
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    totals = np.add.reduceat(counts[order], starts)
    return pa.table({"bucket": hashes[starts[totals > 1]], "count": totals[totals > 1]})
