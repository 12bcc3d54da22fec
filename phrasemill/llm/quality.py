"""Quality filtering with adaptive thresholds per language and source, using only built-in functions.

Signal distributions vary: German words are longer than English ones, and a forum has more symbols than an encyclopedia.
Each signal is therefore summarised per group in a quantile sketch, and a document is rejected if it lies far outside
its group's quartiles. Unlike a percentile cutoff, this removes nothing from a group that is entirely clean.

A sketch counts values in buckets of equal relative width (Masson, Rim and Lee, 2019). Sketches merge by adding their
counts, so thresholds do not depend on partitioning, and sketches from different groups or runs can be combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from phrasemill.llm.corpus import DOC_KEY, WHITESPACE_WORD_PATTERN, Corpus
from phrasemill.llm.spans import let
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

# Ratio between consecutive bucket upper bounds, which also bounds the relative error of a quantile.
BUCKET_RATIO = 1.02

_SYMBOL = "[#*$%&|<>]"


class Signal(NamedTuple):
    """A quality metric defined by a SQL ``formula`` over the counts. ``min_spread`` is a floor on its IQR."""

    name: str
    formula: str
    min_spread: float
    has_lower_limit: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", min_spread=0.6, has_lower_limit=True),
    Signal("symbols", "n_symbols / n_words", min_spread=0.03),
    Signal("duplicate_lines", "n_dup_lines / n_lines", min_spread=0.17),
    Signal("repeated_words", "n_repeat_words / n_words", min_spread=0.15),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the fixed base rules and the outlier limits, which lie ``fence`` IQRs beyond the quartiles.

    A group with fewer than ``min_group_size`` texts falls back to the merged sketches of its parent group, found by
    dropping the last of ``group_cols``, and ultimately to those of the whole corpus.
    """

    group_cols: Sequence[str] = ("lang", "source")
    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    min_group_size: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``group``, the counts, ``base_failed``, ``outliers`` and ``kept`` for each row of ``docs``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in trigrams repeated within the text).
    ``outliers`` lists the signals outside their limits, which are inclusive. Null and blank texts have all-zero counts,
    are excluded from the sketches and fail the base rules. Null is a valid group value, and duplicate rows are counted
    separately.
    """
    return _apply_quality_rules(
        Corpus(docs, id_col, text_col, *settings.group_cols), settings
    ).drop("content")


def filter_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    corpus = Corpus(docs, id_col, text_col, *settings.group_cols)
    return corpus.result(
        corpus.attach(
            _apply_quality_rules(corpus, settings)
            .filter("NOT kept")
            .select(*DOC_KEY)
            .distinct(),
            "anti",
        )
    )


def sketch_signals(counts: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Count texts (``n``) per ``group``, ``signal`` and bucket upper bound ``edge``. Merge sketches with ``union``."""
    values = (
        struct(lit(signal.name).alias("signal"), expr(signal.formula).alias("value"))
        for signal in signals
    )
    edge = when(
        col("value") > 0, F.pow(BUCKET_RATIO, ceil(log(BUCKET_RATIO, "value")))
    ).otherwise(0.0)
    signal_values = counts.filter("n_words > 0").select("group", inline(array(*values)))
    return signal_values.groupBy("group", "signal", edge.alias("edge")).agg(
        F.count("*").alias("n")
    )


def derive_limits(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute ``size`` and ``limits`` per ``group``. ``limits`` holds ``low`` and ``high`` under each signal's name."""
    group_prefixes = array(
        *(F.slice("group", 1, depth) for depth in range(len(settings.group_cols) + 1))
    )
    scoped = sketches.withColumn("scope", explode(group_prefixes))
    merged = scoped.groupBy("scope", "signal", "edge").agg(F.sum("n").alias("n"))
    window = Window.partitionBy("scope", "signal")
    cdf = merged.withColumn(
        "share", F.sum("n").over(window.orderBy("edge")) / F.sum("n").over(window)
    )

    def compute_limits(signal: Signal) -> Column:
        edge = when(col("signal") == signal.name, col("edge"))
        q1, q3 = (
            F.min(when(col("share") >= quantile, edge)) for quantile in (0.25, 0.75)
        )
        margin = settings.fence * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.has_lower_limit else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    size = (F.sum("n") / len(settings.signals)).cast("long").alias("size")
    scope_limits = cdf.groupBy("scope").agg(
        size, struct(*map(compute_limits, settings.signals)).alias("limits")
    )
    eligible = scope_limits.filter(
        (col("size") >= settings.min_group_size) | (F.size("scope") == 0)
    )
    candidates = Lookup(eligible, ["scope"]).attach(
        scoped.groupBy("group", "scope").agg(size), limits="limits"
    )
    return candidates.groupBy("group", "size").agg(
        max_by("limits", F.size("scope")).alias("limits")
    )


def _apply_quality_rules(corpus: Corpus, settings: QualitySettings) -> DataFrame:
    counts = materialize(_counts(corpus, settings.group_cols), "quality-counts")
    sketches = materialize(sketch_signals(counts, settings.signals), "quality-sketches")
    limits_lookup = Lookup(derive_limits(sketches, settings), ["group"], uses="size")

    def flag_outlier(signal: Signal) -> Column:
        limits = col("limits")[signal.name]
        is_within_limits = expr(signal.formula).between(limits["low"], limits["high"])
        return when(col("n_words") > 0, when(~is_within_limits, signal.name))

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * n_words
    checks = {
        "base_failed": (n_words < settings.min_words) | is_repetitive,
        "outliers": array_compact(array(*map(flag_outlier, settings.signals))),
    }
    evaluated = (
        limits_lookup.attach(counts, how="left", limits="limits")
        .withColumns(checks)
        .drop("limits")
    )
    return evaluated.withColumn("kept", ~col("base_failed") & (F.size("outliers") == 0))


def _counts(corpus: Corpus, group_cols: Sequence[str]) -> DataFrame:
    tokenized = corpus.rows.select(
        *DOC_KEY,
        array(*(corpus[name].cast("string") for name in group_cols))
        .cast("array<string>")
        .alias("group"),
        regexp_count(corpus.text, lit(_SYMBOL)).alias("n_symbols"),
        regexp_extract_all(corpus.text, lit(WHITESPACE_WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(corpus.text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized.select(
        *DOC_KEY,
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Repeats are found by sorting the trigrams' 64-bit hashes."""

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == get(ngrams, i + 1)["hash"]
            )

        covered = transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: sequence(ngram["start"], ngram["start"] + 2),
        )
        return F.size(array_distinct(flatten(covered)))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = sort_array(
            transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
        )
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes),
            let(ngrams, count_covered_words),
        ).otherwise(0)

    third_words = F.slice(words, 3, F.size(words))
    return let(
        transform(third_words, lambda word, i: xxhash64(words[i], words[i + 1], word)),
        count_from_hashes,
    )
