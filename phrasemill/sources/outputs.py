"""Idempotent writes that let a restarted job distinguish complete outputs from partial ones.

Each output is written to a sibling staging directory, moved to its target path once complete, and finally marked with
``_SUCCESS``. A failed run cleans up its own staging directory. A run never deletes or overwrites files it did not
create: uncommitted files at the target path are moved to ``_unfinished/``, which Spark readers ignore.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phrasemill.errors import MissingSourceError, SettingsChangedError
from phrasemill.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"
STAGING_DIR = "_unfinished"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a success marker."""
    return filesystem.exists(spark, f"{path}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker to the directory."""
    filesystem.touch(spark, f"{path}/{SUCCESS_MARKER}")


def write_once(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    fingerprint: str | None = None,
) -> bool:
    """Stage an output with ``write_fn`` and commit it to ``path``, unless ``path`` is already complete.

    Returns whether ``write_fn`` was called. Concurrent writes to the same path are not supported.

    ``fingerprint`` identifies what the output depends on besides its input data. Its hash is stored with the output,
    and ``SettingsChangedError`` is raised if a complete output does not match it.
    """
    fingerprint_marker = (
        fingerprint
        and f"_RECIPE-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    )
    if is_complete(spark, path):
        if fingerprint_marker and not filesystem.exists(
            spark, f"{path}/{fingerprint_marker}"
        ):
            raise SettingsChangedError(
                f"{path} was made with other settings or word lists; use another output folder."
            )
        return False

    parent, name = posixpath.split(path.rstrip("/"))
    with filesystem.temporary_folder(spark, parent) as staging_dir:
        write_fn(f"{staging_dir}/{name}")
        # Directory renames are not atomic on some stores, so delete Spark's own success marker before the move.
        fs, staged_marker = filesystem.resolve(
            spark, f"{staging_dir}/{name}/{SUCCESS_MARKER}"
        )
        fs.delete(staged_marker, False)
        if filesystem.exists(spark, path):
            filesystem.move(
                spark,
                path,
                posixpath.join(parent, STAGING_DIR, f"{name}-{uuid.uuid4().hex[:12]}"),
            )
        filesystem.move(spark, f"{staging_dir}/{name}", path)
    if fingerprint_marker:
        filesystem.touch(spark, f"{path}/{fingerprint_marker}")
    mark_complete(spark, path)
    return True


def list_complete_outputs(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the names of the complete outputs in ``base_dir``."""
    return [
        name
        for name in filesystem.list_child_names(spark, base_dir)
        if is_complete(spark, f"{base_dir}/{name}")
    ]


class NumberedFolders:
    """Table versions or micro-batches stored in ``<prefix>-<index>`` directories, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        self.spark = spark
        self.folder = folder
        self.prefix = prefix

    def path(self, index: int) -> str:
        """Return the directory path for ``index``."""
        return f"{self.folder}/{self.prefix}-{index:08d}"

    def write(self, index: int, df: DataFrame) -> None:
        """Write ``df`` to the directory for ``index``; a no-op if an earlier attempt completed it."""
        write_once(self.spark, self.path(index), df.write.parquet)

    def latest(self) -> int:
        """Return the highest complete index, or -1 if there is none. Uses binary search to avoid directory listing."""

        def is_missing(index: int) -> bool:
            return not is_complete(self.spark, self.path(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )

    def read_latest(self) -> DataFrame:
        """Read the latest complete directory."""
        return read_results(
            self.spark,
            self.folder,
            [self.path(index) for index in [self.latest()] if index >= 0],
        )

    def read_all(self) -> DataFrame:
        """Read all complete directories."""
        return read_results(
            self.spark,
            self.folder,
            [self.path(index) for index in range(self.latest() + 1)],
        )


def read_results(spark: SparkSession, table_dir: str, paths: list[str]) -> DataFrame:
    """Read the Parquet ``paths`` of the table at ``table_dir``, raising ``MissingSourceError`` if there are none."""
    if not paths:
        raise MissingSourceError(f"Nothing has been stored yet in {table_dir}")
    return spark.read.parquet(*paths)
