"""Single-pass estimates using mergeable sketches. Only the sketches are shuffled, never the vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from phrasemill.functions.tokens import explode_tokens, tail

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_TASKS = 256
_UNITS = ("words", "bigrams", "trigrams")


def estimate_vocabulary_sizes(texts: DataFrame, scope: Column) -> DataFrame:
    """Estimate distinct words, bigrams and trigrams per scope and for ``all``, with exact ``n_texts`` and ``n_words``."""
    word_windows = arrays_zip(
        *[tail(col("words"), offset).alias(unit) for offset, unit in enumerate(_UNITS)]
    )
    exploded = texts.select(
        scope.alias("scope"), posexplode_outer(word_windows).alias("position", "run")
    )
    # The sketch only needs a hash of each phrase, so skip building the phrase string.
    hashes = {
        unit: when(
            isnotnull(f"run.{unit}"),
            xxhash64(*[f"run.{name}" for name in _UNITS[:size]]),
        )
        for size, unit in enumerate(_UNITS, 1)
    }
    exploded = exploded.withColumns(hashes)
    scope_sketches = exploded.groupBy("scope").agg(
        count_if(expr("coalesce(position, 0) = 0")).alias("n_texts"),
        count("position").alias("n_words"),
        *[hll_sketch_agg(unit, _HLL_BITS).alias(unit) for unit in _UNITS],
    )
    global_sketches = scope_sketches.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_texts", "n_words")],
        *[hll_union_agg(unit).alias(unit) for unit in _UNITS],
    )
    labelled_sketches = scope_sketches.withColumn("scope", col("scope").cast("string"))
    all_sketches = labelled_sketches.unionByName(
        global_sketches.withColumn("scope", lit("all"))
    )
    estimates = [hll_sketch_estimate(unit).alias(f"distinct_{unit}") for unit in _UNITS]
    return all_sketches.select("scope", "n_texts", "n_words", *estimates)


def find_frequent_words(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every lowercased ``word`` with at least ``min_share`` of all ``words``, and none below half that share.

    The frequent-items sketch tracks 16 / ``min_share`` words, so the error in ``n`` is less than a quarter of
    ``min_share`` times ``total_words``. Filtering at three quarters of ``min_share`` satisfies both guarantees.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    words = texts.select(explode_tokens(col("words")).alias("word")).withColumn(
        "lane", spark_partition_id() % _MERGE_TASKS
    )
    # Merge sketches in two stages, so no task has to read a sketch from every input split.
    partial_sketches = words.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(lower(word), {max_items_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    # Group by a constant: a global aggregate can produce an empty sketch, which Spark cannot serialise.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("total_words"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, n)", "total_words"
    )
    return estimates.filter(col("n") >= col("total_words") * (0.75 * min_share))
