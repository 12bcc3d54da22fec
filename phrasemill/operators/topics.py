"""Fit, save and apply online latent Dirichlet allocation (LDA) topic models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    col,
    lit,
    posexplode,
    struct,
    transform,
)

from phrasemill.errors import MissingSourceError
from phrasemill.functions.packing import get_packed_if_available, with_unpacked
from phrasemill.functions.vectors import vector_sum
from phrasemill.operators.dictionary import Dictionary
from phrasemill.operators.labels import TERMS_PER_TOPIC, heaviest_terms, label_topics
from phrasemill.operators.lda import TopicInferencer, fit_lda
from phrasemill.operators.stems import PACKED_COLUMNS, Preprocessor, stem_words
from phrasemill.sources import outputs
from phrasemill.sources.scratch import materialize

# Default threshold: a text is assigned to every topic whose share exceeds this value.
MIN_SHARE = 0.33

# Input features for each model kind.
MODEL_INPUTS = {"lda": "counts", "lda_tfidf": "weights"}


@dataclass(frozen=True)
class TopicSettings:
    """Topic model hyperparameters.

    ``kind`` is ``lda_tfidf`` or ``lda`` (raw counts). Both Dirichlet priors are 1 / ``n_topics``.

    A text is assigned to every topic whose share exceeds ``min_share``. Labels are built from each topic's top
    ``terms_per_topic`` terms. ``min_df``, ``max_share`` and ``max_terms`` are passed to ``Dictionary.build``.
    """

    kind: str = "lda_tfidf"
    n_topics: int = 10
    passes: int = 2
    seed: int = 2018
    min_share: float = MIN_SHARE
    terms_per_topic: int = TERMS_PER_TOPIC
    min_df: int = 15
    max_share: float = 0.5
    max_terms: int = 100_000

    def __post_init__(self):
        if self.kind not in MODEL_INPUTS:
            raise ValueError(
                f"Unknown kind of model {self.kind!r}; choose from {', '.join(MODEL_INPUTS)}"
            )


@dataclass(frozen=True)
class TopicCorpus:
    """Materialized texts with their ``tokens`` and ``stems``, and the dictionary built from them."""

    texts: DataFrame
    dictionary: Dictionary

    @classmethod
    def prepare(
        cls,
        texts: DataFrame,
        text_col: str,
        preprocessor: Preprocessor,
        keep_cols: Sequence[str],
        settings: TopicSettings = TopicSettings(),
    ) -> TopicCorpus:
        """Preprocess the texts once and materialize the result along with ``keep_cols``.

        Arrays are stored packed. The packed columns are retained after unpacking for counting, fitting and scoring.
        """
        packed = preprocessor.with_packed_stems(texts, text_col).select(
            *keep_cols, *PACKED_COLUMNS.values()
        )
        stemmed = with_unpacked(materialize(packed, "stems"), **PACKED_COLUMNS)
        return cls(
            stemmed,
            Dictionary.build(
                stemmed, settings.min_df, settings.max_share, settings.max_terms
            ),
        )


@dataclass(frozen=True)
class TopicModel:
    """A fitted model with its dictionary and one label per topic. ``lda`` is None if the dictionary is empty."""

    dictionary: Dictionary
    lda: LocalLDAModel | None
    labels: tuple[str | None, ...]
    min_share: float = MIN_SHARE

    @classmethod
    def fit(
        cls, corpus: TopicCorpus, settings: TopicSettings = TopicSettings()
    ) -> TopicModel:
        """Fit the model on the full corpus and label its topics."""
        model = cls(
            corpus.dictionary, None, (None,) * settings.n_topics, settings.min_share
        )
        if not len(corpus.dictionary):
            return model
        features = MODEL_INPUTS[settings.kind]
        lda = fit_lda(
            corpus.texts,
            corpus.dictionary,
            features,
            settings.n_topics,
            settings.passes,
            settings.seed,
        )
        # Count surface forms only for the few stems that can appear in a label.
        top_terms = (
            replace(model, lda=lda).heaviest_terms(settings.terms_per_topic).toArrow()
        )
        words = stem_words(corpus.texts, only=top_terms["term"].to_pylist())
        labels = label_topics(
            corpus.texts.sparkSession.createDataFrame(top_terms),
            words,
            settings.terms_per_topic,
        )
        return replace(
            model, lda=lda, labels=tuple(row.label for row in sorted(labels.collect()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by ``save``, raising ``MissingSourceError`` if it is missing or incomplete."""
        if not outputs.is_complete(spark, path):
            raise MissingSourceError(f"There is no complete topic model at {path}")
        dictionary = Dictionary(spark.read.parquet(f"{path}/dictionary"))
        topics = sorted(spark.read.parquet(f"{path}/labels").collect())
        lda = LocalLDAModel.load(f"{path}/lda") if len(dictionary) else None
        return cls(
            dictionary, lda, tuple(row.label for row in topics), topics[0].min_share
        )

    def save(self, path: str) -> None:
        """Write the model with its dictionary, labels and threshold to a new folder."""
        spark = self.dictionary.table.sparkSession
        self.dictionary.table.write.parquet(f"{path}/dictionary")
        labels = spark.range(0, 1, 1, 1).select(
            posexplode(self._label_array()).alias("topic", "label")
        )
        labels.withColumn("min_share", lit(float(self.min_share))).write.parquet(
            f"{path}/labels"
        )
        if self.lda:
            self.lda.save(f"{path}/lda")
        outputs.mark_complete(spark, path)

    def label_of(self, topic: Column) -> Column:
        """Return the label for a topic index, or null if the topic is unlabeled."""
        return self._label_array()[topic]

    def topic_terms(self) -> DataFrame:
        """Return the ``weight`` (probability) of each ``term`` per ``topic``, with its document frequency ``df``."""
        return self._terms_down_to(len(self.dictionary))

    def heaviest_terms(self, k: int = TERMS_PER_TOPIC) -> DataFrame:
        """Return each topic's top ``k`` ``topic_terms`` by weight, with their rank in ``place``."""
        return heaviest_terms(self._terms_down_to(k), k)

    def score(self, texts: DataFrame) -> DataFrame:
        """Score texts from their ``stems``. See ``score_counts`` for the output columns."""
        scores = (
            self._finder.of_stems(get_packed_if_available(texts, "stems"))
            if self.lda
            else self._equal_shares(lit(0))
        )
        scored = self._with_topics(texts, scores)
        return scored.withColumn("n_terms", col("n_terms").cast("int"))

    def score_counts(self, vectorized: DataFrame) -> DataFrame:
        """Replace the ``counts`` vector with ``n_terms``, all topic ``shares``, and the ``topics`` above ``min_share``.

        ``topics`` is sorted by descending share, and ``labels`` holds their non-null labels. Scoring always uses raw
        counts, regardless of the training features. A text without terms gets uniform shares and no topics.
        Does not shuffle.
        """
        counts = col("counts")
        scores = (
            self._finder.of_counts(counts)
            if self.lda
            else self._equal_shares(vector_sum(counts))
        )
        return self._with_topics(vectorized, scores).drop("counts")

    def _terms_down_to(self, k: int) -> DataFrame:
        """Return each topic's top ``k`` ``topic_terms`` by weight, including ties."""
        matrix = (
            self.lda.topicsMatrix().toArray()
            if self.lda
            else np.zeros((0, len(self.labels)))
        )
        matrix = matrix / matrix.sum(axis=0)
        thresholds = np.partition(matrix, -k, axis=0)[-k] if 0 < k < len(matrix) else 0
        term_ids, topics = np.array(np.nonzero(matrix >= thresholds), np.int32)
        entries = pa.table(
            {"topic": topics, "term_id": term_ids, "weight": matrix[term_ids, topics]}
        )
        terms = self.dictionary.table
        weights = terms.sparkSession.createDataFrame(entries).join(
            broadcast(terms), "term_id"
        )
        return weights.select("topic", "term", "df", "weight")

    def _with_topics(self, texts: DataFrame, scores: Column) -> DataFrame:
        fields = {
            name: col("_scores")[name] for name in ("n_terms", "shares", "topics")
        }
        scored = texts.withColumn("_scores", scores).withColumns(fields).drop("_scores")
        return scored.withColumn(
            "labels", array_compact(transform("topics", self.label_of))
        )

    def _equal_shares(self, n_terms: Column) -> Column:
        shares = array_repeat(lit(1 / len(self.labels)), len(self.labels))
        no_topics = array().cast("array<int>")
        return struct(
            n_terms.cast("bigint").alias("n_terms"),
            shares.alias("shares"),
            no_topics.alias("topics"),
        )

    @cached_property
    def _finder(self) -> TopicInferencer:
        return TopicInferencer(self.lda, self.dictionary, self.min_share)

    def _label_array(self) -> Column:
        return lit(list(self.labels)).cast("array<string>")
