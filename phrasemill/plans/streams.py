"""Streaming jobs, run by replaying the stored tables in batches with a restart after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.topics import TopicModel
from phrasemill.plans import inputs, phrases
from phrasemill.sources.scratch import scratch_path
from phrasemill.sources.tables import read_table
from phrasemill.streaming import chats, headlines
from phrasemill.streaming.replay import replay


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streaming feed lines exactly once and return running totals per publication date."""
    return replay(
        read_table(spark, data_dir, "feed_lines"),
        headlines.FeedIngest(spark, scratch_path(spark, "stream")),
    )


def stream_clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the cleaned headlines table, handling duplicates and corrections."""
    job = headlines.HeadlineUpserts(spark, scratch_path(spark, "stream"))
    return replay(read_table(spark, data_dir, "headlines"), job)


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in incoming chat messages by sent date, including arbitrarily late data."""
    job = chats.DailyWordCounts(
        spark, scratch_path(spark, "stream"), inputs.stopwords(spark, data_dir, "cloud")
    )
    return replay(read_table(spark, data_dir, "utterances"), job)


def stream_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a word cloud, including collocations, over all chat messages received so far."""
    job = chats.LiveWordCloud(
        spark, scratch_path(spark, "stream"), inputs.stopwords(spark, data_dir, "cloud")
    )
    return replay(read_table(spark, data_dir, "utterances"), job)


def stream_weekly_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 10 chat bigrams per week by message count."""
    job = chats.WeeklyPhrases(
        spark, scratch_path(spark, "stream"), inputs.stopwords(spark, data_dir, "ngram")
    )
    return replay(read_table(spark, data_dir, "utterances"), job)


def stream_tag_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chat phrase ranking, then use it to tag incoming messages."""
    ranking_path = scratch_path(spark, "chat-phrases")
    phrases.chat_top_phrases(spark, data_dir, ranking_path)
    job = chats.PhraseTagger(spark, scratch_path(spark, "stream"), ranking_path)
    return replay(read_table(spark, data_dir, "utterances"), job)


def stream_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a headline topic model, then use it to label incoming chat messages."""
    model_path = scratch_path(spark, "model")
    TopicModel.fit(inputs.headline_corpus(spark, data_dir)).save(model_path)
    preprocessor = inputs.preprocessor(spark, data_dir)
    job = chats.TopicLabeller(
        spark, scratch_path(spark, "stream"), model_path, preprocessor
    )
    return replay(read_table(spark, data_dir, "utterances"), job)
