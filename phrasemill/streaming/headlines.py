"""Streaming jobs that ingest and upsert headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, length, lit

from phrasemill.operators.cleaning import drop_incomplete, latest_per_id
from phrasemill.sources import feed
from phrasemill.sources.outputs import NumberedFolders
from phrasemill.streaming.base import MergedTable, StreamJob, make_sum_merger


class FeedIngest(StreamJob):
    """Ingests feed lines: parsed records to ``records/``, bad lines to ``rejected/``, daily totals to ``totals/``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = NumberedFolders(spark, f"{folder}/records", "batch")
        self.rejected = NumberedFolders(spark, f"{folder}/rejected", "batch")
        self.totals = MergedTable(
            spark, f"{folder}/totals", make_sum_merger("publish_date")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.classify_lines(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = feed.accepted_records(batch_df)
        self.records.write(batch_id, valid_df)
        self.rejected.write(batch_id, feed.rejected_lines(batch_df))
        stored_df = batch_df.sparkSession.read.schema(valid_df.schema).parquet(
            self.records.path(batch_id)
        )
        totals_df = stored_df.groupBy("publish_date").agg(
            count("*").alias("n_records"),
            count_if(isnull("headline_text")).alias("n_no_text"),
            F.sum(coalesce(length("headline_text"), lit(0))).alias("n_chars"),
        )
        self.totals.upsert(batch_id, totals_df)

    def read(self) -> DataFrame:
        return self.totals.read()


class HeadlineUpserts(StreamJob):
    """Upserts cleaned headlines, keeping the latest record per ID by timestamp, so records may arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergedTable(spark, f"{folder}/headlines", latest_per_id)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_incomplete(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, latest_per_id(batch_df))

    def read(self) -> DataFrame:
        return self.table.read()
