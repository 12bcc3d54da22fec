"""Near-duplicate document detection using one-permutation MinHash, LSH banding and star-shaped candidate edges.

Each document is represented as a set of word shingles, after lowercasing A-Z and splitting on ASCII whitespace. Every
match is verified against the full shingle sets, so there are no false positives. With the default bands, the
probability that a pair shares no bucket is about 4e-6 at the threshold and 4e-9 at a similarity of 0.8.

Only sketches are stored for all documents. Full shingle sets are built in a second scan, for documents that share a
bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    least,
    row_number,
    size,
    struct,
)

from phrasemill.llm import stars
from phrasemill.llm.corpus import DOC_KEY, Corpus, document_sort_key
from phrasemill.llm.kernels.minhash import build_shingle_lists, sketch_texts
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Documents match if their shingle sets have a Jaccard similarity >= ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 64
    band_rows: int = 6


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. A text shorter than the shingle size forms a single shingle. Null and blank texts have no shingles and never
    match. Duplicate rows get identical results. A null id sorts last, so it is kept only if its group has no other id.
    """
    doc_id = col("place.doc_id")
    component_id = col("group_first.doc_id")
    grouped = _group_documents(Corpus(docs, id_col, text_col), settings)
    return grouped.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``group_near_duplicates`` group, even if ids are null or duplicated."""
    corpus = Corpus(docs, id_col, text_col)
    duplicate_keys = (
        _group_documents(corpus, settings)
        .filter("place != group_first")
        .select("place.*")
        .select(*DOC_KEY)
        .distinct()
    )
    return corpus.result(corpus.attach(duplicate_keys, "anti", corpus.distinct_rows()))


def _group_documents(corpus: Corpus, settings: MinHashSettings) -> DataFrame:
    shingle_words = settings.shingle_words
    min_percent = settings.min_percent
    band_shape = (settings.n_bands, settings.band_rows)
    sketch_udf = arrow_udf(
        lambda texts: sketch_texts(texts, shingle_words, *band_shape),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    shingle_udf = arrow_udf(
        lambda texts: build_shingle_lists(texts, shingle_words), "array<bigint>"
    )

    def meets_jaccard_threshold(
        overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return (100 + min_percent) * overlap.cast("long") >= min_percent * (
            left_size.cast("long") + right_size
        )

    def is_match(left: Column, right: Column) -> Column:
        return meets_jaccard_threshold(
            size(array_intersect(left, right)), size(left), size(right)
        )

    def is_candidate_pair(left: Column, right: Column) -> Column:
        return meets_jaccard_threshold(
            least(left["n_left"], right["n_left"]),
            left["n_shingles"],
            right["n_shingles"],
        )

    sketches = corpus.rows.select(
        document_sort_key().alias("place"), sketch_udf(corpus.text).alias("sketch")
    )
    sketches = materialize(sketches.select("place", "sketch.*"), "sketches")
    nodes = stars.build_distinct_nodes(sketches.filter("n_shingles > 0"), "buckets")
    spokes = stars.spokes(nodes, settings.n_bands)

    candidate_nodes = (
        stars.filter_nodes_in_stars(spokes, nodes)
        .select("first.*", "node")
        .select(*DOC_KEY, "node")
    )
    shingle_sets = corpus.attach(
        candidate_nodes, "inner", corpus.distinct_rows()
    ).select("node", shingle_udf(corpus.text).alias("payload"))
    linker = stars.ComponentLinker(spokes, shingle_sets, is_match)

    unresolved = linker.unsettled(spokes.drop("hub"))
    if not unresolved.isEmpty():
        unresolved = Lookup(unresolved.select("node", "component").distinct(), ["node"])
        prefix_buckets = _build_prefix_buckets(
            unresolved.attach(linker.payloads.table, component="component"), min_percent
        )
        linker.settle(materialize(prefix_buckets, "rare-shingles"), is_candidate_pair)
    return linker.with_group_first(sketches.drop("buckets"), nodes)


def _build_prefix_buckets(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Build finer buckets for sets left unresolved by hub comparisons, using prefix filtering (Xiao et al., 2008).

    Thousands of documents can land in the same LSH bucket just because they share a passage. With shingles ordered from
    rarest to most frequent, the first shingle that two matching sets share is followed, in both, by the rest of their
    intersection. A set therefore only needs to be indexed under shingles followed by enough more frequent ones
    (``n_left``, which includes the shingle itself). A shared passage alone is too short to qualify.
    """
    postings = shingle_sets.select(
        "node",
        "component",
        size("payload").cast("long").alias("n_shingles"),
        explode("payload").alias("bucket"),
    )
    bucket_stats = postings.groupBy("bucket").agg(
        count("*").alias("uses"),
        F.min("n_shingles").alias("smallest_set"),
        (F.min("component") != F.max("component")).alias("bridges"),
    )
    cross_component_buckets = Lookup(
        bucket_stats.filter("bridges"), ["bucket"], uses="uses"
    )
    shared_postings = cross_component_buckets.attach(
        postings.drop("component"), uses="uses", smallest_set="smallest_set"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "bucket")
    n_remaining = col("n_left")
    n_shingles = col("n_shingles")
    return (
        shared_postings.withColumn(
            "n_left", row_number().over(frequency_window).cast("long")
        )
        .filter(100 * n_remaining >= min_percent * n_shingles)
        .filter(
            (100 + min_percent) * n_remaining
            >= min_percent * (n_shingles + col("smallest_set"))
        )
        .select("bucket", "node", struct(n_remaining, n_shingles).alias("hint"))
    )
