"""Input loaders shared across queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phrasemill.functions.dates import month_of
from phrasemill.jobs.analysis import WordLists
from phrasemill.operators.cleaning import clean
from phrasemill.operators.phrases import with_phrase_words
from phrasemill.operators.stems import Preprocessor
from phrasemill.operators.topics import TopicCorpus
from phrasemill.operators.wordlists import Stopwords
from phrasemill.sources.tables import (
    read_table_inferred_schema,
    read_table,
    require_column,
    repartition_if_small,
)

# Run date for the snapshots that the queries write.
RUN_DATE = date(2024, 9, 5)


def preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    """Build the topic model preprocessor from the stopwords and verb lexicon in ``data_dir``."""
    return WordLists.from_tables(spark, data_dir).preprocessor()


def stopwords(spark: SparkSession, data_dir: str, *list_names: str) -> Stopwords:
    """Load the union of the named stopword lists."""
    return WordLists(read_table(spark, data_dir, "stopword_lists")).stopwords(
        *list_names
    )


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the headlines, and add ``publish_month``."""
    cleaned = clean(read_table(spark, data_dir, "headlines"))
    return cleaned.withColumn("publish_month", month_of(col("publish_date")))


def headline_corpus(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> TopicCorpus:
    """Preprocess the cleaned headlines for the topic model, keeping ``headline_id`` and ``extra_cols``."""
    keep_cols = ["headline_id", *extra_cols]
    return TopicCorpus.prepare(
        headlines(spark, data_dir),
        "headline_text",
        preprocessor(spark, data_dir),
        keep_cols,
    )


def headline_phrase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned headlines and add the ``words`` used for phrase extraction."""
    return with_phrase_words(
        headlines(spark, data_dir), "headline_text", stopwords(spark, data_dir, "ngram")
    )


def utterances(
    spark: SparkSession, data_dir: str, text_col: str = "utterance_text"
) -> DataFrame:
    """Load the chat messages, check that ``text_col`` exists, and deduplicate by ID.

    Duplicate records are exact copies, so it does not matter which one is kept.
    """
    raw = read_table_inferred_schema(spark, data_dir, "utterances")
    messages = require_column(raw, text_col, "table 'utterances'").dropDuplicates(
        ["utterance_id"]
    )
    return repartition_if_small(messages, data_dir, "utterances")


def texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table whose rows are tokenized without prior cleaning."""
    return repartition_if_small(
        read_table(spark, data_dir, table_name), data_dir, table_name
    )
