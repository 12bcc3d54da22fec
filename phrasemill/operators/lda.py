"""Online latent Dirichlet allocation (LDA) with a fixed number of full passes over the corpus.

MLlib's training loop samples mini-batches with replacement, so some texts would never be seen, and it runs inference
one text at a time. This module splits the texts into disjoint mini-batches, vectorises inference within each task, and
sums the expected counts in Spark. Updates and random initialisation match MLlib's, and the result is an MLlib model.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, unwrap_udt, xxhash64

from phrasemill.functions import bags, mixtures, word_batches
from phrasemill.functions.packing import get_packed_column, unpack
from phrasemill.operators.dictionary import BagOfWordsVectoriser, Dictionary
from phrasemill.sources.scratch import scratch_path

BATCHES_PER_PASS = 4

# Texts in a partition share one random initial mixture, so too few partitions bias the model towards single topics.
_MIN_PARTITIONS = 16
_TEXTS_PER_PARTITION = 100_000
_LEARNING_OFFSET = 16.0
_LEARNING_DECAY = 0.51
_GAMMA_SHAPE = 100.0
_DRAWS_PER_CALL = 100_000
_TEXTS_PER_TASK = 1_000_000

# Pickle the inference code by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(mixtures)


def fit_lda(
    texts: DataFrame,
    dictionary: Dictionary,
    features: str,
    n_topics: int,
    passes: int,
    seed: int,
) -> LocalLDAModel:
    """Fit LDA on the ``counts`` or ``weights`` of materialized texts with ``stems``. Both priors are 1 / ``n_topics``.

    The model depends only on the stems, regardless of their order, their partitioning or the cluster size.
    """
    spark, n_texts = texts.sparkSession, texts.count()
    # Each update blocks on its slowest task, so use equally sized tasks and a multiple of the core count.
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(
        n_texts / BATCHES_PER_PASS / _TEXTS_PER_TASK / n_cores
    )
    batches = split_mini_batches(texts, n_tasks, packed=True)
    bags_of = dictionary.bag_maker(features)

    rng = spark._jvm.java.util.Random(seed)
    topics = (
        _sample_initial_gamma(spark, [rng.nextLong()], n_topics * len(dictionary))
        .reshape(n_topics, -1)
        .T
    )
    scale = n_texts / math.ceil(n_texts / BATCHES_PER_PASS)
    for iteration, batch in enumerate(batches * passes, 1):
        base_seed = rng.nextLong()
        initial_gammas = _sample_initial_gamma(
            spark, range(base_seed, base_seed + _n_partitions(n_texts)), n_topics
        )
        counts = _expected_counts(batch, bags_of, topics, initial_gammas)
        if counts.any():
            learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
            topics = (1 - learning_rate) * topics + learning_rate * (
                counts * scale + 1 / n_topics
            )
    return _build_lda_model(spark, topics).setSeed(seed)


class TopicInferencer:
    """Infers topic distributions matching ``model.transform``, as a struct of ``n_terms``, ``shares`` and ``topics``.

    ``topics`` lists the topics whose share exceeds ``min_share``, largest first. It is empty for texts with no terms.
    """

    def __init__(self, model: LocalLDAModel, dictionary: Dictionary, min_share: float):
        spark = dictionary.table.sparkSession
        topics = model.topicsMatrix().toArray()
        self._dictionary = dictionary
        self._min_share = min_share
        self._affinities = spark.sparkContext.broadcast(
            mixtures.compute_term_affinities(topics)
        )
        [self._start] = _sample_initial_gamma(
            spark, [model._java_obj.oldLocalModel().seed()], topics.shape[1]
        )

    def of_counts(self, vector: Column) -> Column:
        """Infer topics from sparse term count vectors."""
        return self._scores(
            F.struct(*_unpack_sparse_vector(vector)), lambda vectors: vectors.flatten()
        )

    def of_stems(self, stems: Column) -> Column:
        """Infer topics from packed or unpacked stem lists, counting their terms in the same step."""
        return self._scores(stems, self._dictionary.bag_maker("counts"))

    def _scores(self, texts: Column, bags_of: BagOfWordsVectoriser) -> Column:
        affinities = self._affinities
        initial_gamma = self._start
        min_share = self._min_share

        @arrow_udf("n_terms bigint, shares array<double>, topics array<int>")
        def infer_topics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for [text_batch] in word_batches.coalesce_batches(
                [batch] for batch in batches
            ):
                indices, values = bags_of(text_batch)
                n_terms = bags.row_sums(values)
                shares = mixtures.shares(
                    indices, values, affinities.value, initial_gamma
                )
                topics = mixtures.select_topics_above_threshold(
                    shares, np.where(n_terms > 0, min_share, np.inf)
                )
                yield pa.StructArray.from_arrays(
                    [n_terms, shares, topics], ["n_terms", "shares", "topics"]
                )

        # Mark the UDF nondeterministic so Catalyst does not copy it into filters and run inference twice per text.
        return infer_topics.asNondeterministic()(texts)


def split_mini_batches(
    texts: DataFrame, n_tasks: int | None = None, packed: bool = False
) -> list[DataFrame]:
    """Split the ``stems`` of all texts into ``BATCHES_PER_PASS`` disjoint mini-batches by hashing the stems.

    Duplicate texts are salted so that they do not all end up in one task. Each ``partition`` of a mini-batch runs as
    its own task, unless ``n_tasks`` sets the number of tasks. With ``packed``, the stems are one string per text,
    which is much cheaper to store and to transfer to Python than an array.
    """
    n_partitions = _n_partitions(texts.count())
    n_salts = 4 * BATCHES_PER_PASS * n_partitions
    text_counts = texts.groupBy(
        get_packed_column(texts, "stems").alias("stems")
    ).count()
    stems = unpack(col("stems"))
    salted = text_counts.selectExpr(
        "*", f"explode(sequence(1, least(count, {n_salts}))) AS lot"
    ).select(
        "stems" if packed else stems.alias("stems"),
        xxhash64(stems, "lot").alias("key"),
        expr(f"(count - lot) DIV {n_salts} + 1 AS copies"),
    )
    salted = salted.withColumn("batch", pmod("key", lit(BATCHES_PER_PASS))).repartition(
        n_tasks or n_partitions, "key"
    )
    exploded = salted.selectExpr(
        "*",
        f"pmod(hash(key), {n_partitions}) AS partition",
        "explode(sequence(1, copies))",
    )
    exploded = exploded.select("stems", "partition", "key", "batch")
    path = scratch_path(texts.sparkSession, "batches")
    exploded.write.partitionBy("batch").parquet(path)
    materialized = texts.sparkSession.read.schema(exploded.schema).parquet(path)

    def read_batch(batch_id: int) -> DataFrame:
        batch = materialized.filter(col("batch") == batch_id)
        return (batch if n_tasks else batch.repartition(n_partitions, "key")).select(
            "stems", "partition"
        )

    return [read_batch(batch_id) for batch_id in range(BATCHES_PER_PASS)]


def _n_partitions(n_texts: int) -> int:
    return max(
        _MIN_PARTITIONS, math.ceil(n_texts / BATCHES_PER_PASS / _TEXTS_PER_PARTITION)
    )


def _unpack_sparse_vector(vector: Column) -> list[Column]:
    return [unwrap_udt(vector)[name].alias(name) for name in ("indices", "values")]


def _expected_counts(
    batch: DataFrame,
    bags_of: BagOfWordsVectoriser,
    topics: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Compute the expected term-topic counts for a mini-batch. The result has the same shape as ``topics``."""
    affinities = batch.sparkSession.sparkContext.broadcast(
        mixtures.compute_term_affinities(topics)
    )
    topic_cols = [f"topic_{topic_id}" for topic_id in range(topics.shape[1])]

    def accumulate_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(affinities.value.T.shape)
        for stems, partition_ids in word_batches.coalesce_batches(
            (rb["stems"], rb["partition"]) for rb in record_batches
        ):
            mixtures.add_expected_counts(
                totals,
                *bags_of(stems),
                affinities.value,
                starts[partition_ids.to_numpy()],
            )
        term_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [term_ids, *totals[:, term_ids]], names=["term_id", *topic_cols]
        )

    task_counts = batch.mapInArrow(
        accumulate_counts,
        ", ".join(["term_id bigint", *(f"{name} double" for name in topic_cols)]),
    )
    summed = task_counts.groupBy("term_id").sum(*topic_cols).toArrow()
    affinities.destroy()
    counts = np.zeros(topics.shape)
    counts[summed["term_id"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in summed.columns[1:]]
    )
    return counts


def _sample_initial_gamma(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Draw ``size`` gamma-distributed values with mean 1 for each 64-bit seed, reproducing MLlib's samples."""
    distributions = spark._jvm.breeze.stats.distributions
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    rows = []
    # Pass the seed as two ints: a small value would select the 32-bit setSeed overload, which gives different samples.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(
            ">ii", (seed % (1 << 64)).to_bytes(8)
        )
        rng.setSeed(seed_halves)
        chunks = (
            gamma.sample(min(size - offset, _DRAWS_PER_CALL))
            for offset in range(0, size, _DRAWS_PER_CALL)
        )
        rows.append(
            np.concatenate(
                [np.fromstring(samples.mkString(" "), sep=" ") for samples in chunks]
            )
        )
    return np.array(rows)


def _build_lda_model(spark: SparkSession, topics: np.ndarray) -> LocalLDAModel:
    """Build the model through the JVM classes, because PySpark exposes no constructor for it."""
    (n_terms, n_topics), spark_package = topics.shape, spark._jvm.org.apache.spark
    matrix = DenseMatrix(n_terms, n_topics, topics.ravel("F"))
    priors = DenseVector([1 / n_topics] * n_topics)
    java_args = (
        _py2java(spark.sparkContext, value)
        for value in (matrix, priors, 1 / n_topics, _GAMMA_SHAPE)
    )
    mllib_model = spark_package.mllib.clustering.LocalLDAModel(*java_args)
    return LocalLDAModel(
        spark_package.ml.clustering.LocalLDAModel(
            "lda", n_terms, mllib_model, spark._jsparkSession
        )
    )
