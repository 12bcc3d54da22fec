"""A many-to-one join that handles skewed keys and lookup tables of any size.

Text keys are heavily skewed: one word or canned reply can account for a third of all rows. The lookup tables
(vocabularies, document frequencies, tags per text) grow with the corpus, so they cannot always be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from phrasemill.sources import filesystem
from phrasemill.sources.literals import literal_table
from phrasemill.sources.scratch import scratch_path, materialize_to_parquet

MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000
MAX_SALTS = 100_000
ROWS_PER_SALT = 20_000


class Lookup:
    """A materialized lookup table with one or a few rows per join key. Joins are null-safe.

    If the table contains every frequent key, ``uses`` can name a column with the approximate number of input rows per
    key. Otherwise hot keys are detected by counting the input rows. Set ``may_broadcast`` to false if the table is
    larger than the input, as a broadcast would not help. If it is too large for the session's shuffle partitions, set
    ``n_tasks`` to the number of partitions for the join.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        uses: str | None = None,
        may_broadcast: bool = True,
        n_tasks: int | None = None,
    ):
        self._path = scratch_path(table.sparkSession, "lookup")
        self.table = materialize_to_parquet(table, self._path)
        self.keys = list(keys)
        self.uses = uses
        self._may_broadcast = may_broadcast
        self._n_tasks = n_tasks

    @cached_property
    def is_small(self) -> bool:
        """True if it may be broadcast and its rows, uncompressed, are measured to be within ``MAX_BROADCAST_BYTES``."""
        spark = self.table.sparkSession
        if (
            not self._may_broadcast
            or filesystem.size_in_bytes(spark, self._path) > MAX_BROADCAST_BYTES
        ):
            return False
        row_bytes = octet_length(struct("*").cast("string")) + 8 * len(
            self.table.columns
        )
        return (self.table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "inner",
        **values: str,
    ) -> DataFrame:
        """Add ``new_name=table_column`` values to ``rows`` by joining the ``on`` columns to the table's keys.

        A small table is broadcast. Otherwise both sides are shuffled: each hot key is salted in proportion to its row
        count, and the table's rows for that key are replicated once per salt.
        """
        on = list(on or self.keys)
        keys = [f"_key_{index}" for index in range(len(on))]
        table = self.table.select(*self.keys, *values.values()).toDF(*keys, *values)
        output_cols = [*rows.columns, *values]
        if not self.is_small and (hot_keys := self._hot_keys(rows, on)):
            row_salt = pmod(_salt_hash(rows), "_salts")
            exploded_salts = expr("explode(sequence(0, _salts - 1))")
            rows = _with_salt_counts(rows, on, hot_keys).withColumn("_salt", row_salt)
            table = _with_salt_counts(table, keys, hot_keys).withColumn(
                "_copy", exploded_salts
            )
            on, keys = [*on, "_salt"], [*keys, "_copy"]
        join_conditions = [
            col(left).eqNullSafe(col(right)) for left, right in zip(on, keys)
        ]
        if self._n_tasks and not self.is_small:
            # eqNullSafe would shuffle both sides again. Struct equality also treats null fields as equal.
            left_key, right_key = (
                struct(*(col(name).alias(key) for name, key in zip(cols, keys)))
                for cols in (on, keys)
            )
            rows = rows.repartition(self._n_tasks, left_key)
            table = table.repartition(self._n_tasks, right_key)
            join_conditions = [left_key == right_key]
        return rows.join(
            table.hint("broadcast" if self.is_small else "merge"), join_conditions, how
        ).select(*output_cols)

    def _hot_keys(self, rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
        """Map each hot key's hash to its salt count. Keys cut off by the limit have under 1/MAX_HOT_KEYS of the rows."""
        if self.uses:
            counts = self.table.select(
                xxhash64(*self.keys).alias("hash"), col(self.uses).alias("count")
            )
        else:
            counts = rows.groupBy(xxhash64(*on).alias("hash")).count()
        top_keys = (
            counts.filter(col("count") > ROWS_PER_SALT)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return {
            key_hash: min(math.ceil(count / ROWS_PER_SALT), MAX_SALTS)
            for key_hash, count in reversed(top_keys)
        }


def with_group_total(
    rows: DataFrame,
    source: DataFrame,
    group_cols: Sequence[str],
    name: str,
    agg_expr: Column,
) -> DataFrame:
    """Add column ``name`` to ``rows``: the count or sum ``agg_expr`` over ``source``, per group or overall."""
    totals = source.groupBy(*group_cols).agg(agg_expr.alias(name))
    if not group_cols:
        return rows.withColumn(name, totals.scalar())
    return Lookup(totals, group_cols, uses=name).attach(rows, **{name: name})


def _salt_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates. Those in one partition share a hash but fit in a task.

    The hash is independent of row order within a partition, so a retried task assigns the same salts.
    """
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(spark_partition_id(), *atomic_cols)


def _with_salt_counts(
    side: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    salt_counts = literal_table(
        side.sparkSession, hot_keys.items(), _hash="bigint", _salts="bigint"
    )
    return (
        side.withColumn("_hash", xxhash64(*keys))
        .join(broadcast(salt_counts), "_hash", "left")
        .fillna(1, "_salts")
    )
