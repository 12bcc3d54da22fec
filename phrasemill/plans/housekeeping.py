"""Data cleaning and change tracking queries for headlines and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, length, size

from phrasemill.functions import text
from phrasemill.functions.dates import year_of
from phrasemill.functions.tokens import split_on_whitespace
from phrasemill.jobs.snapshots import Snapshot
from phrasemill.jobs.upsert import HeadlineTable
from phrasemill.operators import cleaning
from phrasemill.operators.fingerprint import compute_scoped_fingerprints
from phrasemill.operators.ranking import top_k_per_group
from phrasemill.plans import inputs
from phrasemill.sources.scratch import scratch_path
from phrasemill.sources.tables import read_table

PREVIEW_ROWS = 50_000
IN_FIRST_LOAD = "received_at < timestamp'2024-03-13 00:00:00Z'"


def clean_headlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest complete record per headline ID to the run date's snapshot, and return the snapshot."""
    snapshot = Snapshot(
        spark, output_dir or scratch_path(spark, "snapshots"), inputs.RUN_DATE
    )
    snapshot.take(lambda: read_table(spark, data_dir, "headlines"))
    return snapshot.read()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, kept and duplicate rows by the day they were received."""
    return cleaning.build_cleaning_report(read_table(spark, data_dir, "headlines"))


def upsert_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial load, upsert all later records, and return the table with each headline's merge outcome."""
    raw = read_table(spark, data_dir, "headlines")
    table = HeadlineTable(spark, scratch_path(spark, "headline-table"))
    table.upsert(raw.filter(IN_FIRST_LOAD))
    table.upsert(raw.filter(f"NOT {IN_FIRST_LOAD}"))
    return table.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which publication dates have changed since the initial load and need reprocessing."""
    raw = read_table(spark, data_dir, "headlines")
    return cleaning.count_daily_changes(
        cleaning.clean(raw.filter(IN_FIRST_LOAD)), cleaning.clean(raw)
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and monthly fingerprints of the cleaned headlines."""
    return compute_scoped_fingerprints(
        inputs.headlines(spark, data_dir), col("publish_month")
    )


def first_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50,000 cleaned headlines by date and ID, for a trial run or preview."""
    headlines = inputs.headlines(spark, data_dir).select(
        "headline_id", "publish_date", "headline_text"
    )
    preview = top_k_per_group(headlines, ["publish_date", "headline_id"], PREVIEW_ROWS)
    return preview.select("headline_id", "place", "publish_date", "headline_text")


def yearly_headline_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of cleaned headlines per year and their mean length in characters and words."""
    by_year = inputs.headlines(spark, data_dir).groupBy(
        year_of(col("publish_date")).alias("publish_year")
    )
    return by_year.agg(
        count("*").alias("n_headlines"),
        avg(length("headline_text")).alias("mean_chars"),
        avg(size(split_on_whitespace(col("headline_text")))).alias("mean_words"),
    )


def strip_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each chat message to lowercase ASCII letters and single spaces."""
    stripped = text.strip_special_chars(col("utterance_text"))
    return inputs.utterances(spark, data_dir).select(
        "utterance_id", stripped.alias("stripped")
    )


def replace_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the replacement rules in order to each text file, and flag the files that changed."""
    files = inputs.texts(spark, data_dir, "text_files").selectExpr(
        "file_id", "body", "body AS original"
    )
    replaced = cleaning.apply_replacements(
        files, "body", read_table(spark, data_dir, "replace_rules")
    )
    return replaced.selectExpr(
        "file_id", "body", "body IS DISTINCT FROM original AS changed"
    )
