"""Ingestion and export queries for the CSV feed, data folders and stopword files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from phrasemill.functions.tokens import split_on_whitespace
from phrasemill.jobs.snapshots import Snapshot
from phrasemill.operators.wordlists import parse_word_list
from phrasemill.plans import inputs
from phrasemill.sources import feed, folders, text_files
from phrasemill.sources.scratch import scratch_path
from phrasemill.sources.tables import read_table


def ingest_headline_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the feed's ``*.csv`` files into typed records, keeping duplicates and quarantining rejected lines."""
    return feed.read_feed(
        spark,
        _restore_feed_folder(spark, data_dir),
        quarantine or scratch_path(spark, "rejected"),
    )


def validate_headline_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count valid and invalid records per feed file, and quarantine invalid ones with their line number and reason."""
    classified = feed.classify_lines(read_table(spark, data_dir, "feed_lines"))
    feed.rejected_lines(classified).write.parquet(
        quarantine or scratch_path(spark, "rejected")
    )
    return feed.file_report(classified)


def fetch_headline_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = inputs.RUN_DATE,
    source: str | None = None,
) -> DataFrame:
    """Write and return the cleaned daily snapshot of a CSV feed folder. ``source`` defaults to the archived feed."""
    snapshot = Snapshot(spark, output_dir or scratch_path(spark, "snapshots"), run_date)
    snapshot.take(
        lambda: snapshot.fetch_feed(source or _restore_feed_folder(spark, data_dir))
    )
    return snapshot.read().withColumn("snapshot", lit(snapshot.suffix))


def stack_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records received before 2024 as CSV and later ones as Parquet, then read and union both folders."""
    raw = read_table(spark, data_dir, "headlines")
    is_old = expr("received_at < timestamp'2024-01-01 00:00:00Z'")
    archives = []
    for filetype, predicate in {"csv": is_old, "parquet": ~is_old}.items():
        archives.append((scratch_path(spark, filetype), filetype))
        folders.write_folder(raw.filter(predicate).select(*feed.SCHEMA), *archives[-1])
    return folders.stack_folders(spark, archives, raw.select(*feed.SCHEMA).schema)


def export_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message's whitespace-delimited tokens to CSV and read them back, as a downstream stage would."""
    messages = inputs.utterances(spark, data_dir)
    tokenized = messages.select(
        "utterance_id",
        "chat_id",
        split_on_whitespace(col("utterance_text")).alias("tokens"),
    )
    path = scratch_path(spark, "token-lists")
    folders.write_folder(tokenized, path, "csv")
    return folders.read_folder(
        spark, path, "csv", "utterance_id bigint, chat_id bigint, tokens array<string>"
    )


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stopword files into word sets, and add ``cloud+extra``, the lowercased union of those two lists."""
    folder = scratch_path(spark, "stopwords")
    text_files.write_word_lists(read_table(spark, data_dir, "stopword_lists"), folder)
    words = parse_word_list(text_files.read_word_lists(spark, folder))
    combined = words.filter("list_name IN ('cloud', 'extra')").selectExpr(
        "'cloud+extra'", "lower(word)", "true"
    )
    entries = words.selectExpr("list_name", "word", "false AS combined").union(combined)
    return entries.groupBy("list_name", "word", "combined").agg(
        count("*").alias("n_entries")
    )


def _restore_feed_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived feed lines to files in a scratch folder and return its path."""
    folder = scratch_path(spark, "feed")
    text_files.write_lines(read_table(spark, data_dir, "feed_lines"), folder)
    return folder
