"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftrightunsigned, struct, xxhash64

N_RANGE_BUCKETS = 4096


def hashed_position(*columns: Column | str) -> Column:
    """Hash ``columns`` to a position in [0, 1), giving a deterministic pseudorandom row order."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    position: Column,
    tiebreakers: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the group's preceding rows by ``position`` and ``tiebreakers``.

    Positions must be uniform between 0 and 1. Each group is summed in ``N_RANGE_BUCKETS`` buckets in parallel, and each
    bucket is offset by the totals of the preceding ones, so no task processes a whole group. ``df`` is read twice.
    """
    bucket = struct(floor(position * N_RANGE_BUCKETS).alias("no"), *group_cols)
    bucketed = df.withColumns({"stretch": bucket, "amount": amount.cast("long")})
    group_window = Window.partitionBy(
        *(col("stretch")[column] for column in group_cols)
    ).orderBy("stretch.no")
    bucket_totals = bucketed.groupBy("stretch").agg(F.sum("amount").alias("amount"))
    offsets = bucket_totals.select(
        "stretch", (F.sum("amount").over(group_window) - col("amount")).alias("shift")
    )
    bucket_window = (
        Window.partitionBy("stretch")
        .orderBy(position, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("shift") + F.sum("amount").over(bucket_window) - col("amount")
    return bucketed.join(offsets, "stretch").select(
        *df.columns, running_total.alias(output_col)
    )
