"""Compute short table fingerprints for change detection.

Each row is hashed and the hashes are summed. The sum is order-independent, so it can be pre-aggregated within each
partition. Unlike with XOR, duplicate rows do not cancel out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, sha2, substring, xxhash64

HEADLINE_CONTENT_COLUMNS = ("headline_id", "publish_date", "headline_text")


def fingerprint(
    df: DataFrame, columns: Sequence[str] = HEADLINE_CONTENT_COLUMNS
) -> str:
    """Return an 8-digit hex fingerprint that depends only on the row values in ``columns``."""
    return df.agg(*_fingerprint_aggregates(columns)).select(_short_hash()).first()[0]


def compute_scoped_fingerprints(
    df: DataFrame, scope: Column, columns: Sequence[str] = HEADLINE_CONTENT_COLUMNS
) -> DataFrame:
    """Compute ``n_rows`` and ``fingerprint`` per ``scope`` and for the whole table (scope ``all``) in one pass."""
    scope_totals = df.groupBy(scope.cast("string").alias("scope")).agg(
        *_fingerprint_aggregates(columns)
    )
    grand_total = scope_totals.selectExpr(
        "'all' AS scope",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "sum(hash_sum) AS hash_sum",
    )
    return grand_total.unionByName(scope_totals).select(
        "scope", "n_rows", _short_hash().alias("fingerprint")
    )


def compute_group_fingerprints(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute a ``fingerprint`` per group, using 16 hex digits to keep collisions negligible across many groups."""
    return (
        df.groupBy(group_col)
        .agg(*_fingerprint_aggregates(columns))
        .select(group_col, _short_hash(16).alias("fingerprint"))
    )


def _fingerprint_aggregates(columns: Sequence[str]) -> list[Column]:
    # xxhash64 skips nulls, so include a null indicator for each column in the hash.
    row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    return [
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(28)")).alias("hash_sum"),
    ]


def _short_hash(digits: int = 8) -> Column:
    return substring(sha2(concat_ws(":", "n_rows", "hash_sum"), 256), 1, digits)
