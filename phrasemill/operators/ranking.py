"""Top-k and global ordering without shuffling an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from phrasemill.sources.scratch import materialize

Order = Sequence[Column | str]

_SALTS = 1024


def top_k_per_group(
    df: DataFrame, order_by: Order, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group, with their 1-based position in ``place``. ``order_by`` must break all ties.

    For small ``k``, Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, limiting skew.
    Above its threshold, a salted first pass does the same, or range partitioning if there are no group columns.
    """
    is_small_k = k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not group_cols:
        if not is_small_k:
            return with_global_row_number(df, order_by, k).withColumn(
                "place", col("place").cast("int")
            )
        df = df.orderBy(*order_by).limit(k)
    elif not is_small_k:
        salted_window = Window.partitionBy(
            *group_cols, pmod(xxhash64(*df.columns), lit(_SALTS))
        ).orderBy(*order_by)
        df = df.withColumn("place", F.row_number().over(salted_window)).filter(
            col("place") <= k
        )
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= k) if group_cols else ranked


def with_global_row_number(
    df: DataFrame, order_by: Order, limit: int | None = None
) -> DataFrame:
    """Add ``place``, a consecutive 1-based row number by ``order_by``, optionally keeping only the first ``limit`` rows.

    Rows are numbered within sorted range partitions, then offset by the row count of all preceding partitions.
    The offset table has one row per partition.
    """
    # The lower 33 bits of the ID hold the row index within the partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    if limit is not None:
        df = df.sortWithinPartitions(*order_by).filter(row_index < limit)
    partitioned = materialize(
        _range_partition_and_sort(df, order_by).withColumn("_offset", row_index),
        "ranges",
    )
    n_preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", n_preceding_rows.alias("_start"))
    )
    row_number = expr("_start + _offset + 1 AS place")
    numbered = partitioned.join(broadcast(partition_offsets), "_range").select(
        *df.columns, row_number
    )
    return numbered if limit is None else numbered.filter(col("place") <= limit)


def with_global_lag(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the previous row's ``value_col`` in global order, or null for the first row.

    Applies ``lag`` within range partitions and fills each partition's first row with the previous partition's last
    value. ``value_col`` must not contain nulls.
    """
    partitioned = materialize(_range_partition_and_sort(df, order_cols), "ranges")
    last_values = partitioned.groupBy("_range").agg(
        max_by(value_col, struct(*order_cols)).alias("_last")
    )
    boundary_values = last_values.select(
        "_range", lag("_last").over(Window.orderBy("_range")).alias("_carried")
    )
    lagged = partitioned.withColumn(
        output_col,
        lag(value_col).over(Window.partitionBy("_range").orderBy(*order_cols)),
    )
    return lagged.join(broadcast(boundary_values), "_range").select(
        *df.columns, coalesce(output_col, "_carried").alias(output_col)
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
    )
