"""Word counts, case and plural normalization, bigrams and collocations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, size, when

from phrasemill.functions.text import is_number
from phrasemill.functions.tokens import (
    EMOJI_PATTERN,
    explode_tokens,
    slash_segments,
    token_kind,
)
from phrasemill.operators import counting
from phrasemill.operators.clouds import count_words
from phrasemill.operators.collocations import (
    MIN_SCORE,
    PairStatistics,
    with_text_counts,
)
from phrasemill.operators.sketches import find_frequent_words
from phrasemill.operators.words import (
    WordRules,
    lower_word_counts,
    space_split_counts,
    to_unicode_pattern,
    with_cloud_words,
    with_segments,
)
from phrasemill.plans import inputs
from phrasemill.sources.scratch import materialize

# Scores below this threshold are floating-point noise and are reported as zero.
_MIN_REPORTED_SCORE = 0.01


def cloud_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each chat message for word clouds and count its regex matches before filtering."""
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    words = with_cloud_words(
        inputs.utterances(spark, data_dir), "utterance_text", stopwords
    )
    return words.select("utterance_id", size("matches").alias("n_matches"), "words")


def custom_pattern_counts(
    spark: SparkSession, data_dir: str, pattern: str = r"\w{5}"
) -> DataFrame:
    """Count matches of a custom regex in the text files. The pattern is validated before any data is read."""
    rules = WordRules(to_unicode_pattern(spark, pattern))
    return lower_word_counts(_file_words(spark, data_dir, rules)).withColumnRenamed(
        "n_texts", "n_files"
    )


def emoji_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, ASCII emoticons and emoji in the chat messages."""
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    texts = with_cloud_words(
        inputs.utterances(spark, data_dir),
        "utterance_text",
        stopwords,
        WordRules(EMOJI_PATTERN),
    )
    counts = lower_word_counts(texts).toDF("token", "n", "n_utterances")
    return counts.select(
        "token", token_kind(col("token")).alias("kind"), "n", "n_utterances"
    )


def long_word_and_number_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and numbers of five or more characters in the text files, merging plurals."""
    texts = _file_words(spark, data_dir, WordRules(include_numbers=True, min_length=5))
    terms = counting.merge_term_counts(
        texts.select(explode_tokens(col("words")).alias("word"), lit(1).alias("n"))
    )
    return terms.select("term", "n", is_number(col("term")).alias("is_number"))


def segmented_text_filter(
    spark: SparkSession,
    data_dir: str,
    segmenter: Callable[[Column], Column] = slash_segments,
) -> DataFrame:
    """Convert externally segmented files to filtered, space-separated words for counting."""
    files = inputs.texts(spark, data_dir, "text_files").filter("kind = 'segmented'")
    filtered = with_segments(
        files, "body", inputs.stopwords(spark, data_dir, "segment"), segmenter
    )
    return filtered.selectExpr(
        "file_id",
        "array_join(segments, ' ') AS filtered_text",
        "size(segments) AS n_segments",
    )


def space_split_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-delimited tokens in the text files, excluding those with a function word as a prefix."""
    return space_split_counts(inputs.texts(spark, data_dir, "text_files"), "body")


def spelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each case-sensitive spelling in the text files, along with the total for its lowercase form."""
    occurrences = _file_words(spark, data_dir).select(
        "file_id", explode_tokens(col("words")).alias("spelling")
    )
    counts = occurrences.groupBy("spelling").agg(
        count("*").alias("n"), F.min("file_id").alias("first_file_id")
    )
    n_lower_form = (
        F.sum("n").over(Window.partitionBy("lower_form")).alias("n_lower_form")
    )
    lowercased = counts.withColumn("lower_form", lower("spelling"))
    return lowercased.select(
        "spelling", "lower_form", "n", n_lower_form, "first_file_id"
    )


def fused_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text files, merging case variants and plurals under their most frequent spelling."""
    return count_words(_file_words(spark, data_dir), ["file_id"]).select(
        "term", "word", "n", "n_plural"
    )


def standard_form_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lowercase word in the text files, including plurals, to its normalized term and canonical spelling."""
    forms = counting.explode_lowercase_forms(fused_word_counts(spark, data_dir))
    return forms.selectExpr(
        "lower_form", "lower_form <> term AS is_plural", "term", "word"
    )


def word_counts_keep_plurals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the multilingual documents, merging only case variants since a final "s" may not mark a plural."""
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    texts = with_cloud_words(
        inputs.texts(spark, data_dir, "documents"), "text", stopwords
    )
    terms = count_words(texts, ["doc_id"], merge_plurals=False)
    return terms.selectExpr("term", "word", "n", "int(n_spellings) AS n_spellings")


def pairs_across_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams within and across headline boundaries, with headlines concatenated in date and ID order."""
    occurrences = counting.chained_occurrences(
        _headline_words(spark, data_dir), ["publish_date", "headline_id"]
    )
    group_cols = lower("previous").alias("first_word"), lower("word").alias(
        "second_word"
    )
    pairs = occurrences.filter("previous IS NOT NULL").groupBy(*group_cols)
    return pairs.agg(
        expr("count_if(position > 0) AS n_within"),
        expr("count_if(position = 0) AS n_across"),
    )


def fused_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams in the text files, merging case variants and plurals."""
    pairs = counting.to_bigrams(
        counting.occurrences(_file_words(spark, data_dir), ["file_id"])
    )
    return counting.merge_spellings(
        counting.count_occurrences(pairs, ["word"], ["file_id"])
    ).select("term", "word", "n")


def collocation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bigram in the text files with Dunning's log-likelihood ratio."""
    pairs = PairStatistics.of_texts(_file_words(spark, data_dir)).scored_pairs()
    score = col("score")
    reported_score = when(score < _MIN_REPORTED_SCORE, 0.0).otherwise(score)
    is_collocation = (score > MIN_SCORE).alias("is_collocation")
    return pairs.select(
        "term",
        "n",
        "n_first",
        "n_second",
        reported_score.alias("score"),
        is_collocation,
    )


def headline_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations in the headlines: bigrams whose log-likelihood ratio exceeds ``MIN_SCORE``."""
    texts = materialize(
        _headline_words(spark, data_dir).select("headline_id", "words"), "words"
    )
    statistics = PairStatistics.of_texts(texts, ["headline_id"])
    collocations = statistics.scored_pairs().filter(col("score") > MIN_SCORE)
    entries = collocations.selectExpr("term", "true AS is_pair", "n", "score")
    counts = with_text_counts(statistics.with_spellings(entries), texts, "headline_id")
    return counts.selectExpr("term", "word", "n", "n_texts AS n_headlines", "score")


def discounted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and collocations in the text files, subtracting collocation counts from their component words."""
    statistics = PairStatistics.of_texts(_file_words(spark, data_dir), ["file_id"])
    return statistics.with_spellings(statistics.entries()).select(
        "term", "word", "is_pair", "n", "n_before"
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of all occurrences, in one pass over the raw headlines."""
    raw_headlines = inputs.texts(spark, data_dir, "headlines")
    return find_frequent_words(
        with_cloud_words(
            raw_headlines, "headline_text", inputs.stopwords(spark, data_dir, "cloud")
        )
    )


def _file_words(
    spark: SparkSession, data_dir: str, rules: WordRules = WordRules()
) -> DataFrame:
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    return with_cloud_words(
        inputs.texts(spark, data_dir, "text_files"), "body", stopwords, rules
    )


def _headline_words(spark: SparkSession, data_dir: str) -> DataFrame:
    stopwords = inputs.stopwords(spark, data_dir, "cloud")
    return with_cloud_words(
        inputs.headlines(spark, data_dir), "headline_text", stopwords
    )
