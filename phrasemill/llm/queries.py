"""Queries that run each operator on a full table with production settings and report one row per document or page."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from phrasemill.llm import credentials, personal_data
from phrasemill.llm.decontamination import find_contamination
from phrasemill.llm.license_templates import CORE_NAMES
from phrasemill.llm.licenses import find_licenses
from phrasemill.llm.line_dedup import dedupe_lines
from phrasemill.llm.mixing import SourceMixer, assign_cyclic_weights
from phrasemill.llm.near_duplicates import group_near_duplicates
from phrasemill.llm.quality import evaluate_quality
from phrasemill.llm.token_counts import count_tokens
from phrasemill.llm.url_filter import classify_urls
from phrasemill.sources.literals import literal_table
from phrasemill.sources.tables import read_table_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Verdict, host and path of each rule.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (75% overlap of 5-word shingles) and whether it is kept."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: rule match counts and digest, and all ``kind:start:end`` spans by kind and start."""
    detections = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(
        detections, personal_data.KINDS, lambda span: span["by_rule"], ("rank", "start")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of the three core license names, all matched labels and the best score per document."""
    matches = col("licenses")
    core_matches = F.filter(matches, lambda span: span["template"] < len(CORE_NAMES))

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches["first_word"]).cast("long").alias("first_word"),
        array_max(core_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word coverage by benchmark 13-grams, the matched items, and whether coverage is >= 5%."""
    overlap = find_contamination(
        _read_documents(spark, data_dir),
        read_table_inferred_schema(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(spans, ",").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's matching URL rule and verdict, falling back to site reputation if no rule matches."""
    rules = literal_table(
        spark, URL_RULES, verdict="string", host="string", path="string"
    )
    classified = classify_urls(
        read_table_inferred_schema(spark, data_dir, "pages"), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: high-confidence counts and digest, and all ``kind:start:end`` spans by start."""
    detections = credentials.find_credentials(_read_documents(spark, data_dir))
    kinds = credentials.STRONG_KINDS
    return _build_span_report(
        detections, kinds, lambda span: span["kind"].isin(*kinds), ("start", "rank")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report bytes, tokens and an over-limit flag per document. The default tokenizer is in ``$TOKENIZER_DIR``."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path or _default_tokenizer_path()
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_chunks",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the fixed and adaptive rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(_read_documents(spark, data_dir))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = _read_documents(spark, data_dir)
    report = SourceMixer(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed line counts, and its text without lines seen earlier in the corpus."""
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return dedupe_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", n_removed, "text"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_inferred_schema(spark, data_dir, "documents")


def _default_tokenizer_path() -> str:
    """Return the default tokenizer URI. A path with no scheme is local, whatever the cluster's default file system."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return path if "://" in path else f"file://{os.path.abspath(path)}"


def _build_span_report(
    detections: DataFrame,
    kinds: tuple[str, ...],
    is_base: Callable[[Column], Column],
    sort_by: tuple[str, str],
) -> DataFrame:
    """Count and digest the base spans, and format all spans. Sort keys are ``start`` and ``rank`` within ``kinds``."""

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(array(*map(lit, kinds), span["kind"]), span["kind"])
        sort_keys = {"rank": rank, "start": span["start"]}
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(sort_keys[name].alias(name) for name in sort_by), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_kind, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
