"""License text detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined against the template n-grams. A match votes for a diagonal: its
position in the document minus its position in the template. An exact copy of a template puts all its votes on one
diagonal, while insertions and deletions shift later votes to a nearby one. Bands of diagonals with enough votes become
candidate spans, which are then verified against the template's words.

Each match carries its n-gram text, so verification does not rescan the documents and full texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from phrasemill.llm.corpus import ALNUM_WORD_PATTERN, DOC_KEY, Corpus, ascii_lower
from phrasemill.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from phrasemill.llm.spans import with_island_ids
from phrasemill.sources.literals import literal_table

NGRAM_SIZE = 3

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 500_000

# Maximum gap, in words, between adjacent diagonals in a band. Also capped at a quarter of the template length.
MAX_DRIFT = 12


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with ``n_words`` and the verified ``licenses``, ordered by position in the text.

    Each license has zero-based ``first_word`` and ``end_word`` offsets, a ``template`` index, a ``label`` and a
    ``score``: the fraction of the template's words covered by exact n-gram matches. Matching ignores ASCII case and
    punctuation. Spans of different templates may overlap. Null and empty texts have no words and no licenses, and
    duplicate rows get identical results.
    """
    corpus = Corpus(docs, id_col, text_col)
    template_words = [
        re.findall(ALNUM_WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        min(map(len, template_words), default=0) == 0
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give one or more templates that have words, and at most {MAX_TEMPLATE_WORDS} in all."
        )
    rows = [
        (i, template.label, template_words[i], template.min_score, template.family)
        for i, template in enumerate(templates)
    ]
    templates_df = literal_table(
        corpus.spark,
        rows,
        template="int",
        label="string",
        words="array<string>",
        min_score="double",
        family="string",
    ).withColumn("gram_words", least(F.size("words"), lit(NGRAM_SIZE)))

    matches = _match_template_ngrams(
        corpus, templates_df, {min(len(words), NGRAM_SIZE) for words in template_words}
    )
    doc_spans = (
        _verify_bands(_aggregate_diagonal_bands(matches), templates_df)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    doc_spans = doc_spans.withColumn("spans", _select_best_spans(col("spans")))
    with_word_counts = corpus.rows.withColumn(
        "n_words", regexp_count(corpus.text, lit(ALNUM_WORD_PATTERN)).cast("long")
    )
    return corpus.result(
        corpus.attach(doc_spans, rows=with_word_counts, sifted=False),
        n_words=col("n_words"),
        licenses=coalesce("spans", array()),
    )


def _match_template_ngrams(
    corpus: Corpus, templates_df: DataFrame, ngram_sizes: set[int]
) -> DataFrame:
    """Return one row per n-gram match, with its document ``position``, template ``offset`` and text (``quote``).

    N-grams are hashed after full Unicode lowercasing, which is much faster than lowercasing only A-Z and loses no
    matches.
    """

    def explode_positions(df: DataFrame, last_position: Column) -> DataFrame:
        hashed = df.withColumn(
            "hashes", transform("words", lambda word: xxhash64(lower(word)))
        )
        return hashed.withColumn("position", explode(sequence(lit(0), last_position)))

    def hash_ngram(n_words: Column) -> Column:
        hashes = (
            when(n_words > i, get("hashes", col("position") + i))
            for i in range(NGRAM_SIZE)
        )
        return xxhash64(n_words, *hashes)

    drift = when(
        col("min_score") < 1, least(floor(F.size("words") / 4), lit(MAX_DRIFT))
    ).otherwise(0)
    template_ngrams = explode_positions(
        templates_df, F.size("words") - col("gram_words")
    ).select(
        hash_ngram(col("gram_words")).alias("gram"),
        "template",
        col("position").alias("offset"),
        "gram_words",
        drift.alias("drift"),
    )
    doc_words = corpus.rows.select(
        *DOC_KEY,
        regexp_extract_all(corpus.text, lit(ALNUM_WORD_PATTERN), 0).alias("words"),
    )
    ngram_hashes = explode(
        array(*(hash_ngram(lit(size)) for size in sorted(ngram_sizes)))
    )
    matches = (
        explode_positions(doc_words, F.size("words"))
        .withColumn("gram", ngram_hashes)
        .join(broadcast(template_ngrams), "gram")
    )
    ngram_text = array_join(
        F.slice("words", col("position") + 1, col("gram_words")), " "
    )
    return matches.select(
        *DOC_KEY,
        "template",
        "drift",
        "gram_words",
        "position",
        "offset",
        ngram_text.alias("quote"),
    )


def _aggregate_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Count matches per diagonal, then merge nearby diagonals into candidate spans with their n-grams (``quotes``)."""
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonals = matches.groupBy(*DOC_KEY, "template", "drift", diagonal).agg(
        count("*").alias("n_votes"),
        F.min("position").alias("first_word"),
        F.max(col("position") + col("gram_words")).alias("end_word"),
        collect_set(struct("offset", "quote")).alias("quotes"),
    )
    banded = with_island_ids(
        diagonals,
        [*DOC_KEY, "template"],
        col("diagonal"),
        col("diagonal") + col("drift"),
    )
    return banded.groupBy(*DOC_KEY, "template", "island").agg(
        F.sum("n_votes").alias("n_votes"),
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        flatten(collect_set("quotes")).alias("quotes"),
    )


def _verify_bands(bands: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the ``span`` of each band whose exact n-gram matches cover at least ``min_score`` of the template."""
    ngram_size = col("gram_words")
    template_length = F.size("words")

    def get_covered_offsets(match: Column) -> Column:
        is_exact = ascii_lower(match["quote"]) == array_join(
            F.slice("words", match["offset"] + 1, ngram_size), " "
        )
        return when(
            is_exact, sequence(match["offset"], match["offset"] + ngram_size - 1)
        ).otherwise(array())

    candidates = bands.join(broadcast(templates_df), "template").filter(
        "n_votes * gram_words / size(words) >= min_score"
    )
    scored = candidates.withColumn(
        "score",
        F.size(array_distinct(flatten(transform("quotes", get_covered_offsets))))
        / template_length,
    )
    span = struct(
        "first_word",
        "end_word",
        "template",
        "label",
        "score",
        "family",
        template_length.alias("length"),
    )
    return scored.filter("score >= min_score").select(*DOC_KEY, span.alias("span"))


def _select_best_spans(spans: Column) -> Column:
    """Drop spans that overlap a higher-ranked span of the same family, ranking by score and then template length."""

    def is_outranked(span: Column) -> Column:
        def outranks_span(other: Column) -> Column:
            overlaps = (other["first_word"] < span["end_word"]) & (
                span["first_word"] < other["end_word"]
            )
            span_rank, other_rank = (
                array(s["score"], s["length"]) for s in (span, other)
            )
            return (
                other["family"].eqNullSafe(span["family"])
                & overlaps
                & (other_rank > span_rank)
            )

        return span["family"].isNotNull() & exists(spans, outranks_span)

    return transform(
        F.filter(spans, lambda span: ~is_outranked(span)),
        lambda span: span.dropFields("family", "length"),
    )
