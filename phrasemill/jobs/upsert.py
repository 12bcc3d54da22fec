"""Upsert new and corrected records into a versioned table of cleaned headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from phrasemill.operators.cleaning import clean, merge_deliveries
from phrasemill.sources.outputs import NumberedFolders


class HeadlineTable:
    """A headline table that writes a full new version on every merge.

    Readers see the latest complete version, so an interrupted merge is safe. This suits daily loads. For frequent
    small batches see ``streaming.headlines``, which writes only the changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = NumberedFolders(spark, folder, "version")

    def upsert(self, updates: DataFrame) -> None:
        """Clean the raw ``updates`` and upsert them by id. Replaying the same rows leaves the headlines unchanged."""
        current_version = self.versions.latest()
        if current_version < 0:
            merged = clean(updates).withColumn("outcome", lit("inserted"))
        else:
            merged = merge_deliveries(self.read(), clean(updates))
        self.versions.write(current_version + 1, merged)

    def read(self) -> DataFrame:
        """Return the current headlines, each with its ``outcome`` from the latest merge."""
        return self.versions.read_latest()
