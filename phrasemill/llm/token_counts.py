"""Exact token counts for documents of any length, using overlap resynchronisation.

Long documents are split into overlapping chunks, which are distributed across tasks and encoded with offsets. Adjacent
chunks are spliced at a word start shared by both encodings, after which they are known to agree. If an overlap has no
such boundary, as inside a very long word, the document is retried with a larger overlap. Task memory therefore scales
with the chunk size and the longest word, not the longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lead,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    transform,
)

from phrasemill.llm.corpus import DOC_KEY, Corpus
from phrasemill.llm.kernels.encoders import HuggingFaceEncoder, SentencePieceEncoder
from phrasemill.llm.spans import let
from phrasemill.sources import filesystem
from phrasemill.sources.scratch import materialize

MAX_TOKENIZER_BYTES = 64 << 20

# Growth factor of the overlap on each retry, and the minimum ratio of chunk size to overlap.
_WIDENING_FACTOR = 8

_BOUNDARIES_TYPE = "array<struct<mark: bigint, n_before: bigint>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``n_chunks`` to ``docs``. The token count matches encoding the whole text in one call.

    ``tokenizer_path`` is a file that Spark can read: a SentencePiece ``.model`` or a Hugging Face tokenizers JSON file.
    No special tokens are added. One appearing in the text is plain text to SentencePiece and one token to Hugging Face.
    Null or empty text has zero tokens. Duplicate rows get identical results.
    """
    if overlap_chars < 1:
        raise ValueError("Chunks must overlap.")
    corpus = Corpus(docs, id_col, text_col)
    create_encoder = _encoder_factory(corpus.spark, tokenizer_path)

    @arrow_udf("bigint")
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(create_encoder().count, batches)

    is_long = length(corpus.text) > chunk_chars
    long_rows = pending = corpus.rows.filter(is_long)
    aligned_counts = []
    while True:
        attempt = materialize(
            _count_tokens_in_chunks(
                pending, corpus.text, create_encoder, chunk_chars, overlap_chars
            ),
            "token-counts",
        )
        aligned_counts.append(attempt.filter("is_aligned").drop("is_aligned"))
        unaligned_keys = attempt.filter("NOT is_aligned").select(*DOC_KEY)
        if unaligned_keys.isEmpty():
            break
        pending = corpus.attach(unaligned_keys, "semi", long_rows)
        overlap_chars *= _WIDENING_FACTOR

    unchunked = corpus.rows.filter(~is_long).withColumns(
        {"n_tokens": count_udf(corpus.text), "n_chunks": lit(1)}
    )
    chunked = corpus.attach(reduce(DataFrame.union, aligned_counts), "inner", long_rows)
    return corpus.result(
        unchunked.unionByName(chunked),
        n_tokens=col("n_tokens"),
        n_chunks=col("n_chunks"),
    )


def _count_tokens_in_chunks(
    docs: DataFrame,
    text: Column,
    create_encoder: Callable,
    chunk_chars: int,
    overlap: int,
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per document, and whether all its chunks could be aligned."""
    stride = max(chunk_chars, _WIDENING_FACTOR * overlap)

    @arrow_udf(f"n_tokens bigint, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = create_encoder()
        return (encoder.encode_chunks(chunks, stride, overlap) for chunks in batches)

    def add_overlap(segments: Column) -> Column:
        # A final segment that fits within the overlap does not need its own chunk.
        required = F.filter(
            segments, lambda segment, i: (i == 0) | (length(segment) > overlap)
        )
        return transform(
            required,
            lambda segment, i: concat_ws(
                "", segment, get(segments, i + 1).substr(1, overlap)
            ),
        )

    segments = regexp_extract_all(text, lit(f"(?s).{{1,{stride}}}+"), 0)
    chunks = docs.select(
        *DOC_KEY, posexplode(let(segments, add_overlap)).alias("no", "chunk")
    )
    encodings = (
        chunks.repartition(*DOC_KEY, "no")
        .distinct()
        .select(*DOC_KEY, "no", encode_udf("chunk").alias("encoding"))
    )

    next_head = lead("head").over(Window.partitionBy(*DOC_KEY).orderBy("no"))
    chunk_pairs = encodings.select(*DOC_KEY, "no", "encoding.*").withColumn(
        "next_head", next_head
    )
    chunk_pairs = chunk_pairs.withColumn(
        "joint", get(array_intersect("tail.mark", "next_head.mark"), 0)
    )

    def count_before_splice(boundaries_col: str) -> Column:
        return map_from_entries(boundaries_col)[col("joint")]

    # Each chunk contributes its tokens up to the splice point, minus the next chunk's tokens before that point.
    net_tokens = coalesce(
        count_before_splice("tail") - count_before_splice("next_head"), "n_tokens"
    )
    return chunk_pairs.groupBy(*DOC_KEY).agg(
        F.sum(net_tokens).alias("n_tokens"),
        count("*").alias("n_chunks"),
        (count("joint") == count("next_head")).alias("is_aligned"),
    )


def _encoder_factory(
    spark: SparkSession, path: str
) -> Callable[[], HuggingFaceEncoder | SentencePieceEncoder]:
    """Broadcast the tokenizer file and return a function that builds the encoder inside a task."""
    filesystem.require_path(spark, path, "tokenizer file")
    if filesystem.size_in_bytes(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"A tokenizer file may have up to {MAX_TOKENIZER_BYTES} bytes: {path}"
        )
    tokenizer_broadcast = spark.sparkContext.broadcast(
        filesystem.read_bytes(spark, path)
    )
    encoder_cls = (
        SentencePieceEncoder if path.endswith(".model") else HuggingFaceEncoder
    )
    return lambda: encoder_cls(tokenizer_broadcast.value)
