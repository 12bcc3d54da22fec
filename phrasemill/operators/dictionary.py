"""Build the topic model's dictionary and convert texts to term-count or TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from phrasemill.functions import bags, word_batches
from phrasemill.functions.packing import get_packed_if_available
from phrasemill.functions.scores import plain_idf
from phrasemill.functions.vectors import sparse_vector, vector_entries
from phrasemill.sources.scratch import materialize

# Cap the vocabulary size, because MLlib holds a topics-by-terms matrix in memory in every task.
MAX_TERMS = 1_000_000
_MAX_LANES = 128

BagOfWordsVectoriser = Callable[[pa.Array], tuple[pa.Array, pa.Array]]

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(bags)


def _count_stems(texts: DataFrame) -> DataFrame:
    """Return each ``term`` in ``stems`` with its total count ``n`` and document frequency ``df``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for [stems] in word_batches.coalesce_batches(
            batch.columns for batch in batches
        ):
            yield pa.record_batch(
                word_batches.word_counts(stems), names=["term", "n", "df"]
            )

    batch_counts = texts.select(get_packed_if_available(texts, "stems")).mapInArrow(
        count_terms, "term string, n bigint, df bigint"
    )
    return batch_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("df").alias("df")
    )


class Dictionary:
    """A materialized vocabulary of at most ``MAX_TERMS`` rows: ``term``, ``term_id``, ``df``, ``n`` and ``idf``.

    The size limit allows the table to be broadcast, so texts are vectorised without a shuffle.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        min_df: int = 15,
        max_df_ratio: float = 0.5,
        max_terms: int = 100_000,
    ) -> Dictionary:
        """Build a dictionary of the top ``max_terms`` ``stems`` in materialized texts, by document frequency.

        A term must occur in at least ``min_df`` texts and in at most a ``max_df_ratio`` fraction of all texts.
        """
        if not 0 < max_terms <= MAX_TERMS:
            raise ValueError(
                f"max_terms must be between 1 and {MAX_TERMS}, got {max_terms}"
            )
        counts = _count_stems(texts)
        n_texts = texts.agg(count("*")).scalar()
        sort_cols = [desc("df"), "term"]
        candidates = counts.filter(col("df").between(min_df, n_texts * max_df_ratio))
        # The final top-k merge reads k rows per partition, so limit the partition count because k can be large.
        n_partitions = min(
            texts.sparkSession.sparkContext.defaultParallelism, _MAX_LANES
        )
        top_terms = (
            candidates.repartition(n_partitions, "term")
            .orderBy(*sort_cols)
            .limit(max_terms)
        )
        term_id = row_number().over(Window.orderBy(*sort_cols)).cast("bigint") - 1
        table = top_terms.select(
            "term",
            term_id.alias("term_id"),
            "df",
            "n",
            plain_idf(col("df"), n_texts).alias("idf"),
        )
        return cls(materialize(table, "dictionary"))

    def __len__(self) -> int:
        return len(self._by_id["term"])

    @cached_property
    def _by_id(self) -> dict[str, list]:
        return (
            self.table.select("term_id", "term", "idf")
            .toArrow()
            .sort_by("term_id")
            .to_pydict()
        )

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        # from_vocabulary() makes one JVM call per term. Terms contain no whitespace, so pass them as a single string.
        # MLlib rejects an empty vocabulary, so use a space as a placeholder in that case.
        jvm = self.table.sparkSession._jvm
        terms = jvm.java.util.regex.Pattern.compile("\n").split(
            "\n".join(self._by_id["term"] or [" "]), -1
        )
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return model.setInputCol("stems").setOutputCol("counts")

    @cached_property
    def _terms_and_idf(self) -> Broadcast:
        terms = pa.array(self._by_id["term"], pa.string())
        idf = np.array(self._by_id["idf"])
        return self.table.sparkSession.sparkContext.broadcast((terms, idf))

    def bag_maker(self, feature_type: str) -> BagOfWordsVectoriser:
        """Return an executor-side function mapping an Arrow batch of ``stems`` to ``counts`` or ``weights`` entries."""
        broadcast_vocab = self._terms_and_idf
        is_weighted = {"counts": False, "weights": True}[feature_type]

        def vectorise_batch(stems: pa.Array) -> tuple[pa.Array, pa.Array]:
            terms, idf = broadcast_vocab.value
            return bags.build_bags_of_words(
                word_batches.to_word_lists(stems), terms, idf if is_weighted else None
            )

        return vectorise_batch

    def with_counts(self, texts: DataFrame) -> DataFrame:
        """Add a ``counts`` vector for each text's ``stems``. Out-of-vocabulary stems are ignored."""
        return self._vectorizer.transform(texts)

    def with_weights(self, count_vectors: DataFrame) -> DataFrame:
        """Add the TF-IDF vector ``weights``: ``counts`` multiplied by ``idf``, then L2-normalised."""
        idf = Vectors.dense(self._by_id["idf"] or [0.0])
        scaled = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="_scaled"
        ).transform(count_vectors)
        return (
            Normalizer(inputCol="_scaled", outputCol="weights")
            .transform(scaled)
            .drop("_scaled")
        )

    def summed_counts(self, texts: DataFrame, group_col: str) -> DataFrame:
        """Return ``n_texts`` and the summed ``counts`` vector for each group, such as a chat.

        Counts are aggregated before ``collect_list``, so even the largest group has at most one entry per term.
        """
        # Prepend a null sentinel entry so that every text is counted, even if it has no terms.
        entries = concat(array(lit(None)), vector_entries(col("counts")))
        exploded = self.with_counts(texts).select(group_col, inline(entries))
        term_counts = exploded.groupBy(group_col, "indices").agg(
            F.sum(coalesce("values", lit(1.0))).alias("values")
        )
        term_entry = when(isnotnull("indices"), struct("indices", "values"))
        aggregated = term_counts.groupBy(group_col).agg(
            F.sum(when(isnull("indices"), col("values")))
            .cast("bigint")
            .alias("n_texts"),
            sort_array(collect_list(term_entry)).alias("entries"),
        )
        counts = sparse_vector(
            max(len(self), 1), col("entries.indices"), col("entries.values")
        )
        return aggregated.select(group_col, "n_texts", counts.alias("counts"))

    def explode(
        self, texts: DataFrame, id_col: str, vector_col: str, value_col: str
    ) -> DataFrame:
        """Explode a vector column to long format: one row per text and ``term``, with the value in ``value_col``."""
        entries = texts.select(
            id_col, inline(vector_entries(col(vector_col))).alias("term_id", value_col)
        )
        return entries.join(
            broadcast(self.table.select("term_id", "term")), "term_id"
        ).select(id_col, "term", value_col)
