"""Text preprocessing for the topic model: tokens, lemmas, stems, dictionary, counts and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sort_array

from phrasemill.functions import tokens
from phrasemill.operators import stems
from phrasemill.operators.labels import label_topics
from phrasemill.operators.topics import TopicCorpus
from phrasemill.plans import inputs
from phrasemill.sources.scratch import scratch_path, materialize_to_parquet
from phrasemill.sources.tables import read_table


def treebank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each chat message into words and punctuation, splitting contractions."""
    tokens_expr = tokens.treebank_tokens(col("utterance_text"))
    return inputs.utterances(spark, data_dir).select(
        "utterance_id", tokens_expr.alias("tokens")
    )


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct non-stopword tokens of each cleaned headline, then lowercase and sort them."""
    headlines = inputs.headlines(spark, data_dir)
    stopwords = inputs.stopwords(spark, data_dir, "topic")
    return stems.with_topic_tokens(headlines, "headline_text", stopwords).select(
        "headline_id", "tokens"
    )


def verb_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each token in the headline vocabulary using the verb lexicon."""
    vocabulary = stems.token_counts(topic_tokens(spark, data_dir))
    lemmas = stems.with_lemmas(vocabulary, read_table(spark, data_dir, "verb_forms"))
    return lemmas.select("token", "lemma", "in_lexicon", "n")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the English stemmer to each token in the headline vocabulary."""
    stem = stems.stem_tokens(array("token"))[0]
    return stems.token_counts(topic_tokens(spark, data_dir)).select(
        "token", stem.alias("stem"), "n"
    )


def stem_to_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stem to the display word used in topic labels."""
    return stems.stem_words(_stemmed_headlines(spark, data_dir))


def preprocess_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cleaned headline to a sorted list of stems for the topic model."""
    return _stemmed_headlines(spark, data_dir).select(
        "headline_id", sort_array("stems").alias("stems")
    )


def topic_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the topic model's dictionary of stems, filtered by minimum and maximum document frequency."""
    dictionary = inputs.headline_corpus(spark, data_dir).dictionary
    return materialize_to_parquet(
        dictionary.table, output_dir or scratch_path(spark, "dictionary")
    ).drop("idf")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dictionary terms in each headline."""
    return _term_counts(inputs.headline_corpus(spark, data_dir), "headline_id")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each headline's dictionary terms, the input to the default topic model."""
    corpus = inputs.headline_corpus(spark, data_dir)
    weighted = corpus.dictionary.with_weights(
        corpus.dictionary.with_counts(corpus.texts)
    )
    return corpus.dictionary.explode(weighted, "headline_id", "weights", "weight")


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each month as a topic, weighting terms by their relative frequency in that month."""
    corpus = inputs.headline_corpus(spark, data_dir, "publish_month")
    by_month_term = _term_counts(corpus, "publish_month").groupBy(
        col("publish_month").alias("topic"), "term"
    )
    # After aggregation, each month has at most one row per dictionary term, which bounds the window partition size.
    weight = col("tf") / F.sum("tf").over(Window.partitionBy("topic"))
    weighted = by_month_term.agg(F.sum("tf").alias("tf")).withColumn("weight", weight)
    return label_topics(weighted, stems.stem_words(corpus.texts))


def _stemmed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.preprocessor(spark, data_dir).with_stems(
        inputs.headlines(spark, data_dir), "headline_text"
    )


def _term_counts(corpus: TopicCorpus, key_col: str) -> DataFrame:
    counts = corpus.dictionary.explode(
        corpus.dictionary.with_counts(corpus.texts), key_col, "counts", "tf"
    )
    return counts.withColumn("tf", col("tf").cast("int"))
