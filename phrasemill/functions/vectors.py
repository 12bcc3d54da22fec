"""Convert between array columns and MLlib sparse vectors without leaving the JVM."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    from_json,
    lit,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending ``indices``. Spark cannot cast to a vector, so this goes through JSON."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType([StructField("vector", VectorUDT())])
    )["vector"]


def vector_entries(vector: Column) -> Column:
    """Return the stored entries of a sparse vector as an array of ``(indices, values)`` structs."""
    fields = unwrap_udt(vector)
    return arrays_zip(
        fields["indices"].alias("indices"), fields["values"].alias("values")
    )


def vector_sum(vector: Column) -> Column:
    """Sum a vector's entries."""
    return aggregate(
        unwrap_udt(vector)["values"], lit(0.0), lambda acc, value: acc + value
    )
