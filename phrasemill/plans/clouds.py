"""Word cloud queries for a whole corpus or per file, month, language or speaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from phrasemill.functions.tokens import EMOJI_PATTERN, explode_tokens
from phrasemill.jobs.daily_clouds import DailyCloudStore
from phrasemill.jobs.file_clouds import store_clouds, write_file_clouds
from phrasemill.jobs.text_folders import write_folder_cloud
from phrasemill.operators import clouds
from phrasemill.operators.cleaning import apply_replacements, clean
from phrasemill.operators.clouds import CloudOptions, word_cloud
from phrasemill.operators.counting import merge_term_counts
from phrasemill.operators.words import WordRules, with_cloud_words
from phrasemill.plans import inputs
from phrasemill.sources.folders import write_folder
from phrasemill.sources.scratch import materialize, scratch_path
from phrasemill.sources.tables import read_table

# Predicates that select the records in each of three successive snapshots.
SNAPSHOTS = (
    "received_at < timestamp'2024-06-01 00:00:00Z'",
    "received_at < timestamp'2024-07-31 00:00:00Z'",
    "true",
)


def text_file_word_clouds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_folder: str | None = None,
) -> DataFrame:
    """Write a word cloud per file in ``text_folder`` or the ``text_files`` table, and report files with no words."""
    stopword_file = scratch_path(spark, "stopwords")
    read_table(spark, data_dir, "stopword_lists").filter("list_name = 'cloud'").select(
        "entry"
    ).write.text(stopword_file)
    files = text_folder or inputs.texts(spark, data_dir, "text_files")
    return write_file_clouds(
        spark, files, stopword_file, output_dir or scratch_path(spark, "clouds")
    )


def csv_folder_word_cloud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the chat log to CSV files ordered by ID, then write a single word cloud from their text column."""
    folder = scratch_path(spark, "chat-log")
    n_files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    range_partitioned = read_table(spark, data_dir, "utterances").repartitionByRange(
        n_files, "utterance_id"
    )
    write_folder(range_partitioned.sortWithinPartitions("utterance_id"), folder, "csv")
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    path = output_dir or scratch_path(spark, "cloud")
    return write_folder_cloud(spark, folder, "csv", "utterance_text", stopwords, path)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily word clouds over three snapshots, recording which run last computed each."""
    store = DailyCloudStore(
        spark,
        scratch_path(spark, "daily-clouds"),
        inputs.stopwords(spark, data_dir, "cloud"),
    )
    for predicate in SNAPSHOTS:
        store.refresh(
            materialize(
                clean(read_table(spark, data_dir, "headlines").filter(predicate)),
                "snapshot",
            )
        )
    return store.read()


def script_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a top-1,000 word cloud over all scripts, applying the literal replacements and extra stopwords."""
    scripts = inputs.texts(spark, data_dir, "text_files").filter("kind = 'script'")
    replaced = apply_replacements(
        scripts, "body", read_table(spark, data_dir, "replace_rules")
    )
    stopwords = inputs.stopwords(spark, data_dir, "cloud", "extra")
    cloud = word_cloud(
        replaced, "body", ["file_id"], stopwords, options=CloudOptions(max_words=1000)
    )
    return clouds.require_words(cloud)


def cloud_from_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank and normalize each list of precomputed word weights, and report lists with no valid words."""
    weights = read_table(spark, data_dir, "word_weights")
    word_clouds = clouds.build_clouds_from_weights(weights, ["list_id"])
    return store_clouds(
        word_clouds, weights, "list_id", output_dir or scratch_path(spark, "clouds")
    )


def color_grouped_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unigram word cloud from the lowercased headlines, colored by word group."""
    lowercased = inputs.headlines(spark, data_dir).select(
        lower("headline_text").alias("text")
    )
    texts = with_cloud_words(
        lowercased, "text", inputs.stopwords(spark, data_dir, "cloud")
    )
    terms = merge_term_counts(
        texts.select(explode_tokens(col("words")).alias("word"), lit(1).alias("n"))
    )
    cloud = clouds.heaviest(terms.selectExpr("term AS word", "n"), "word", "n")
    return clouds.with_group_colors(cloud, read_table(spark, data_dir, "word_groups"))


def monthly_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly word clouds of cleaned headlines, resolving plurals, spellings and collocations per month."""
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    return word_cloud(
        inputs.headlines(spark, data_dir),
        "headline_text",
        ["headline_id"],
        stopwords,
        ["publish_month"],
    )


def language_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word cloud per language from the long documents. Those with no language form a single group."""
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    return word_cloud(
        inputs.texts(spark, data_dir, "documents"),
        "text",
        ["doc_id"],
        stopwords,
        ["lang"],
    )


def speaker_emoji_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word cloud per chat speaker type, including emoji and ASCII emoticons."""
    messages = inputs.utterances(spark, data_dir)
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    options = CloudOptions(WordRules(EMOJI_PATTERN))
    return word_cloud(
        messages, "utterance_text", ["utterance_id"], stopwords, ["speaker"], options
    )
