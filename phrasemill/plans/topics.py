"""Topic model training, scoring and reporting for headlines and chats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, transform

from phrasemill.functions.tokens import explode_tokens
from phrasemill.jobs.analysis import WordLists
from phrasemill.jobs.concurrency import map_concurrently
from phrasemill.jobs.text_folders import label_folder
from phrasemill.operators import topic_reports
from phrasemill.operators.labels import heaviest_terms
from phrasemill.operators.phrases import (
    score_desc_order,
    rank_phrases,
    with_phrase_words,
)
from phrasemill.operators.ranking import top_k_per_group
from phrasemill.operators.topics import (
    MODEL_INPUTS,
    TopicCorpus,
    TopicModel,
    TopicSettings,
)
from phrasemill.plans import inputs
from phrasemill.sources.folders import write_folder
from phrasemill.sources.scratch import scratch_path, materialize_to_parquet
from phrasemill.sources.tables import read_table_inferred_schema, repartition_if_small

PHRASES_PER_TOPIC = 10

FOLDER_RUNS = {
    "default": TopicSettings(),
    "custom": TopicSettings(
        "lda",
        min_share=0.2,
        terms_per_topic=4,
        min_df=5,
        max_share=0.2,
        max_terms=2_000,
    ),
}


def topic_model_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the default TF-IDF model, and return each topic's label and top 20 terms by weight."""
    model = TopicModel.fit(inputs.headline_corpus(spark, data_dir))
    model.save(output_dir or scratch_path(spark, "model"))
    label = model.label_of(col("topic")).alias("label")
    return heaviest_terms(model.topic_terms()).select(
        "topic", "place", "term", "weight", label
    )


def topic_model_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an LDA model on raw term counts, and return all topic-term weights."""
    model = TopicModel.fit(
        inputs.headline_corpus(spark, data_dir), TopicSettings(kind="lda")
    )
    model.save(output_dir or scratch_path(spark, "model"))
    return model.topic_terms()


def topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's distribution over the 10 topics, and the topics with a share above 0.33."""
    corpus = inputs.headline_corpus(spark, data_dir)
    return (
        TopicModel.fit(corpus)
        .score(corpus.texts)
        .select("headline_id", "n_terms", "shares", "topics")
    )


def score_unseen_utterances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a headline model, then infer topics, shares and labels for each chat message."""
    model_path = output_dir or scratch_path(spark, "model")
    TopicModel.fit(inputs.headline_corpus(spark, data_dir)).save(model_path)
    model = TopicModel.load(spark, model_path)
    preprocessor = inputs.preprocessor(spark, data_dir)
    return model.score(
        preprocessor.with_stems(inputs.utterances(spark, data_dir), "utterance_text")
    ).select(
        "utterance_id",
        "n_terms",
        expr("size(stems) - n_terms AS n_unknown"),
        "topics",
        expr("transform(topics, topic -> shares[topic]) AS shares"),
        transform("topics", model.label_of).alias("labels"),
    )


def label_chat_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_col: str = "utterance_text",
) -> DataFrame:
    """Fit a topic model on individual messages, label each chat from its summed term counts and save the result."""
    messages = inputs.utterances(spark, data_dir, text_col)
    preprocessor = inputs.preprocessor(spark, data_dir)
    corpus = TopicCorpus.prepare(
        messages, text_col, preprocessor, ["utterance_id", "chat_id"]
    )
    scored_chats = TopicModel.fit(corpus).score_counts(
        corpus.dictionary.summed_counts(corpus.texts, "chat_id")
    )
    chat_labels = scored_chats.selectExpr(
        "chat_id", "n_texts AS n_utterances", "n_terms", "labels"
    )
    return materialize_to_parquet(
        chat_labels, output_dir or scratch_path(spark, "chat-topics")
    )


def label_folder_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the folder topic job on the documents with default and custom settings, then score with each saved model."""
    input_dir, output_dir = scratch_path(
        spark, "documents"
    ), output_dir or scratch_path(spark, "topics")
    documents = read_table_inferred_schema(spark, data_dir, "documents")
    word_lists = WordLists.from_tables(spark, data_dir)
    write_folder(
        repartition_if_small(documents, data_dir, "documents"), input_dir, "parquet"
    )

    def fit_and_score(run: str) -> DataFrame:
        result = label_folder(
            spark,
            input_dir,
            "parquet",
            "text",
            word_lists,
            f"{output_dir}/{run}",
            FOLDER_RUNS[run],
        )
        model = TopicModel.load(spark, result.model_path)
        return model.score(result.rows.select("doc_id", "stems")).select(
            lit(run).alias("run"),
            "doc_id",
            "n_terms",
            "shares",
            "topics",
            transform("topics", model.label_of).alias("labels"),
            lit(result.fingerprint).alias("fingerprint"),
        )

    return reduce(DataFrame.union, map_concurrently(spark, fit_and_score, FOLDER_RUNS))


def compare_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both model types on the same headlines and compare their topics by coherence and size."""
    corpus = inputs.headline_corpus(spark, data_dir)

    def fit_and_evaluate(kind: str) -> DataFrame:
        model = TopicModel.fit(corpus, TopicSettings(kind=kind))
        return topic_reports.evaluate_topic_quality(model, corpus.texts).select(
            lit(kind).alias("model"), "*"
        )

    reports = map_concurrently(spark, fit_and_evaluate, MODEL_INPUTS)
    return reduce(DataFrame.union, reports).withColumnRenamed("n_texts", "n_headlines")


def monthly_topic_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each headline's topic mixture and return each topic's mean share per month."""
    corpus = inputs.headline_corpus(spark, data_dir, "publish_month")
    model = TopicModel.fit(corpus)
    scored = model.score(corpus.texts).select(
        "headline_id", "publish_month", "n_terms", "shares"
    )
    mixtures = materialize_to_parquet(
        scored, output_dir or scratch_path(spark, "mixtures")
    )
    return topic_reports.aggregate_topic_shares(
        model, mixtures, "publish_month"
    ).withColumnRenamed("n_texts", "n_headlines")


def topic_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's label and up to 10 example headlines, each representing a different key term."""
    corpus = inputs.headline_corpus(spark, data_dir, "headline_text")
    model = TopicModel.fit(corpus)
    examples = topic_reports.select_diverse_examples(
        model, model.score(corpus.texts), "headline_id", "headline_text"
    )
    return examples.withColumnRenamed("n_texts", "n_headlines")


def topic_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 bigrams and top 10 trigrams per topic, ranked by TF-IDF within its assigned headlines."""
    corpus = inputs.headline_corpus(spark, data_dir, "headline_text")
    model = TopicModel.fit(corpus)
    texts = with_phrase_words(
        model.score(corpus.texts),
        "headline_text",
        inputs.stopwords(spark, data_dir, "ngram"),
    )
    topic_texts = texts.select(explode_tokens(col("topics")).alias("topic"), "words")
    top_phrases = top_k_per_group(
        rank_phrases(topic_texts, group_cols=["topic"]),
        score_desc_order(),
        PHRASES_PER_TOPIC,
        ["topic", "n_words"],
    )
    label = model.label_of(col("topic")).alias("label")
    return top_phrases.select(
        "topic", label, "phrase", "n_words", "df", "rank", "place"
    )
