"""Bigrams and trigrams: counts, TF-IDF weights, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phrasemill.functions.dates import is_calendar_date
from phrasemill.operators import phrases
from phrasemill.operators.ranking import with_global_row_number, top_k_per_group
from phrasemill.operators.sketches import estimate_vocabulary_sizes
from phrasemill.plans import inputs
from phrasemill.sources.scratch import scratch_path, materialize_to_parquet


def ngram_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each chat message into the lowercase words used to build n-grams."""
    messages = inputs.utterances(spark, data_dir)
    stopwords = inputs.stopwords(spark, data_dir, "ngram")
    return phrases.with_phrase_words(messages, "utterance_text", stopwords).select(
        "utterance_id", "words"
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams and trigrams in each chat message."""
    return phrases.phrase_counts(ngram_words(spark, data_dir), "utterance_id")


def ngram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed TF-IDF weights for the bigrams in each cleaned headline."""
    texts = inputs.headline_phrase_words(spark, data_dir)
    return phrases.phrase_weights(texts, [2], keep_cols=["headline_id"]).drop("n_words")


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bigrams in the cleaned headlines by summed TF-IDF, keeping those that score above 1."""
    return _rank_headline_phrases(spark, data_dir, 2)


def top_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trigrams in the cleaned headlines by summed TF-IDF, keeping those that score above 1."""
    return _rank_headline_phrases(spark, data_dir, 3)


def chat_top_phrases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank chat bigrams and trigrams and write them to Parquet for use in tagging and grouping."""
    ranking = phrases.with_phrase_positions(
        phrases.rank_phrases(ngram_words(spark, data_dir))
    )
    return materialize_to_parquet(
        ranking, output_dir or scratch_path(spark, "chat-phrases")
    )


def monthly_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 bigrams and top 10 trigrams per month, scoring each month's headlines independently."""
    ranked = phrases.rank_phrases(
        inputs.headline_phrase_words(spark, data_dir), group_cols=["publish_month"]
    )
    return top_k_per_group(
        ranked, phrases.score_desc_order(), 10, ["publish_month", "n_words"]
    )


def phrase_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rising and top 20 falling bigrams per calendar month, by change in share of headlines."""
    valid_headlines = inputs.headline_phrase_words(spark, data_dir).filter(
        is_calendar_date(col("publish_date"))
    )
    return phrases.monthly_trends(valid_headlines, "publish_month", 20)


def conversation_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 bigrams for each long conversation, by TF-IDF weight summed over its turns."""
    turns = inputs.texts(spark, data_dir, "conversations")
    stopwords = inputs.stopwords(spark, data_dir, "ngram")
    return phrases.key_phrases(
        phrases.with_phrase_words(turns, "text", stopwords), "conv_id", 5
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words, bigrams and trigrams in the headlines, per month and overall."""
    sizes = estimate_vocabulary_sizes(
        inputs.headline_phrase_words(spark, data_dir), col("publish_month")
    )
    return sizes.withColumnRenamed("n_texts", "n_headlines")


def _rank_headline_phrases(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    ranked = phrases.rank_phrases(inputs.headline_phrase_words(spark, data_dir), [size])
    return with_global_row_number(ranked.drop("n_words"), phrases.score_desc_order())
