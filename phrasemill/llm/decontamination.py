"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards without a shuffle, indexes each shard's words, and runs a backward search for
every word window of the benchmark items. Matching is exact, apart from lowercasing A-Z and ignoring ASCII punctuation.
Tasks emit only the occurrences; Spark merges them into spans and joins them back to their benchmark items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from phrasemill.llm.corpus import ALNUM_WORD_PATTERN, DOC_KEY, Corpus, ascii_lower
from phrasemill.llm.kernels.fm_index import WindowFinder
from phrasemill.llm.spans import let, replace_spans, with_island_ids
from phrasemill.llm.totals import hashed_position, with_exclusive_running_total
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds and size limits for contamination detection.

    A document is contaminated if at least ``min_percent`` of its words are in matching windows of ``window_words``
    words. Each index covers ``shard_bytes`` of text. Benchmark items are broadcast in blocks of ``block_bytes`` plus at
    most one item, and each block requires one scan of the documents. Neither size affects the result.
    """

    window_words: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``contaminated``, merged ``spans`` and sorted matching ``item_ids`` to ``docs``.

    ``benchmark`` has columns ``item_id`` and ``text``. An item shorter than the window size counts as one window. Null
    and blank texts in either input have no words. Items with a null id count towards ``n_hit`` but are omitted from
    ``item_ids``. Duplicate rows get identical results, and an empty benchmark produces no matches.
    """
    corpus = Corpus(docs, id_col, text_col)
    # Count words before the join so the text column can be pruned from it, unless the caller uses it downstream.
    with_word_counts = corpus.rows.withColumn("n_words", _count_words(corpus))
    return corpus.result(
        corpus.attach(
            _find_overlaps(corpus, benchmark, settings),
            rows=with_word_counts,
            sifted=False,
        ),
        n_words=col("n_words"),
        n_hit=coalesce("n_hit", lit(0)),
        contaminated=_is_contaminated(col("n_words"), settings),
        spans=coalesce("spans", array()),
        item_ids=coalesce("item_ids", array()),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated documents (see ``find_contamination``) and remove the matching spans from the rest."""
    corpus = Corpus(docs, id_col, text_col)
    retained_docs = corpus.attach(_find_overlaps(corpus, benchmark, settings)).filter(
        ~_is_contaminated(_count_words(corpus), settings)
    )
    return corpus.result(
        retained_docs,
        **{text_col: replace_spans(corpus[text_col], col("spans"), lambda _: lit(""))},
    )


def _count_words(corpus: Corpus) -> Column:
    return regexp_count(corpus.text, lit(ALNUM_WORD_PATTERN)).cast("long")


def _is_contaminated(n_words: Column, settings: OverlapSettings) -> Column:
    return col("n_hit").isNotNull() & (
        100 * col("n_hit") >= settings.min_percent * n_words
    )


def _find_overlaps(
    corpus: Corpus, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return ``n_hit``, ``spans`` and ``item_ids`` for each document that contains a benchmark window."""
    block_matches = [
        _occurrences(corpus, block, settings)
        for block in _iter_item_blocks(benchmark, settings.block_bytes)
    ]
    matches = reduce(DataFrame.union, block_matches).distinct()

    islands = with_island_ids(
        matches, DOC_KEY, col("first_word"), col("end_word")
    ).groupBy(*DOC_KEY, "island")
    spans = islands.agg(
        (F.max("end_word") - F.min("first_word")).alias("n_hit"),
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span"),
    )
    hits = spans.groupBy(*DOC_KEY).agg(
        F.sum("n_hit").alias("n_hit"), sort_array(collect_list("span")).alias("spans")
    )

    item_lookup = Lookup(
        _build_benchmark_windows(benchmark, settings.window_words), ["phrase"]
    )
    matched_items = item_lookup.attach(
        matches.select(*DOC_KEY, "phrase").distinct(), item_id="item_id"
    )
    items_per_doc = matched_items.groupBy(struct(*DOC_KEY).alias("key")).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        hits.withColumn("key", struct(*DOC_KEY)).join(items_per_doc, "key").drop("key")
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Array]:
    """Yield the distinct item texts in size-bounded blocks. Always yields at least one block, which may be empty."""
    texts = benchmark.select("text").dropna().distinct()
    with_offsets = with_exclusive_running_total(
        texts, "offset", octet_length("text"), hashed_position("text"), ["text"]
    )
    blocks = materialize(
        with_offsets.select("text", floor(col("offset") / block_bytes).alias("block")),
        "items",
    )
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield blocks.filter(col("block") == block_id).toArrow()["text"].combine_chunks()


def _occurrences(
    corpus: Corpus, items: pa.Array, settings: OverlapSettings
) -> DataFrame:
    broadcast_items = corpus.spark.sparkContext.broadcast(items)
    window_words = settings.window_words
    shard_bytes = settings.shard_bytes
    key_fields = corpus.rows.select(*DOC_KEY).schema.toDDL()
    schema = f"{key_fields}, phrase string, first_word bigint, end_word bigint, start int, end int"
    texts = corpus.rows.select(*DOC_KEY, corpus.text.alias("text"))
    matches = texts.mapInArrow(
        lambda batches: WindowFinder(broadcast_items.value, window_words).scan(
            batches, shard_bytes
        ),
        schema,
    )
    materialized = materialize(matches, "occurrences")
    broadcast_items.destroy()
    return materialized


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window_words), " ")
        )

    words = regexp_extract_all(ascii_lower(col("text")), lit(ALNUM_WORD_PATTERN), 0)
    return benchmark.select(
        explode(let(words, build_ngrams)).alias("phrase"), "item_id"
    ).distinct()
