"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives downstream steps column pruning and accurate
size statistics. Each application creates its own scratch directory, which is deleted when the application exits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from phrasemill.session import get_checkpoint_dir
from phrasemill.sources import filesystem

_app_scratch_dirs: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused scratch path, valid until the application or the enclosing ``scratch_scope`` exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        app_dir = f"{checkpoint_dir}/phrasemill-{uuid.uuid4().hex}"
        fs, hadoop_path = filesystem.resolve(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[checkpoint_dir] = app_dir
    return f"{_scope.get() or _app_scratch_dirs[checkpoint_dir]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new directory and delete it on exit.

    Long-running jobs must use this to keep scratch data from accumulating.
    """
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = filesystem.resolve(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to the new directory ``path`` and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` to scratch storage so downstream steps can reuse it without recomputation."""
    return materialize_to_parquet(frame, scratch_path(frame.sparkSession, label))
