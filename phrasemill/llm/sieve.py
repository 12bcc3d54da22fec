"""A size-bounded Bloom filter, using built-in functions, that avoids shuffling unmatched rows in a join.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007). The filter is therefore an ordinary table:
it is built by one aggregation and probed by one broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from phrasemill.sources.scratch import materialize

# Caps the broadcast at 32 MB, including the word indices.
MAX_WORDS = 1 << 21

# The false positive rate is about 1% at the target load and about a third at the maximum load.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 24

_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the materialized ``build_df``.

    ``join_keys`` must have the same types on both sides; null is treated as an ordinary value. If ``build_df`` is too
    large for the filter to be selective, all rows are returned as possible matches.
    """
    n_keys = build_df.count()
    if n_keys > MAX_KEYS_PER_WORD * MAX_WORDS:
        return rows, rows.filter(lit(False))

    hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_index = expr(
        f"pmod(shiftright({hash_sql}, {6 * _BITS_PER_KEY}), {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)})"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = materialize(
        build_df.groupBy(word_index.alias("_word_no")).agg(bit_or(mask).alias("_word")),
        "sieve",
    )

    probed = rows.join(broadcast(bloom_filter), word_index == col("_word_no"), "left")
    might_match = coalesce("_word", lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)
