"""Embed settings as query plan literals, so they reach the executors without a Python task."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_rows(rows: Iterable[Sequence], /, **schema: str) -> Column:
    """Build a literal array of structs with the given field names and SQL types."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    return from_json(
        lit(json.dumps([dict(zip(schema, row)) for row in rows])),
        f"array<struct<{fields}>>",
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], /, **schema: str
) -> DataFrame:
    """Build a small DataFrame of literals with the given column names and SQL types."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(literal_rows(rows, **schema))
    )
