"""Count unigrams and bigrams, merging case variants and simple plurals.

The corpus is scanned once to count exact spellings. All later steps operate on those counts.

A lowercase form and the same form with a trailing ``s`` share a ``base``. Each base maps to exactly one term: the base
itself if it occurs, otherwise the form with the ``s``. This makes merging plurals an aggregation, not a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    lit,
    lower,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import IntegralType

from phrasemill.operators.ranking import with_global_lag
from phrasemill.sources.scratch import materialize

_MIN_ID_SENTINEL = Decimal(-(10**19))

# Strip the plural "s" from a spelling, preserving its case.
_ROOT_EXPR = "if(has_s, left(word, length(word) - 1), word)"


def occurrences(texts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``words`` into rows of ``position``, ``word`` and ``previous`` (null for the first word)."""
    word_pairs = arrays_zip(
        col("words").alias("word"), concat(array(lit(None)), "words").alias("previous")
    )
    exploded = texts.select(
        *keep_cols, posexplode(word_pairs).alias("position", "pair")
    )
    return exploded.select(*keep_cols, "position", "pair.previous", "pair.word").filter(
        "word IS NOT NULL"
    )


def chained_occurrences(texts: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return ``occurrences`` across concatenated texts, pairing each first word with the previous text's last word."""
    texts = materialize(texts.select(*order_cols, "words"), "words").filter(
        size("words") > 0
    )
    boundaries = texts.select(
        *order_cols,
        element_at("words", 1).alias("word"),
        element_at("words", -1).alias("last"),
    )
    first_words = (
        with_global_lag(boundaries, order_cols, "last", "previous")
        .drop("last")
        .withColumn("position", lit(0))
    )
    return (
        occurrences(texts, order_cols).filter("position > 0").unionByName(first_words)
    )


def count_occurrences(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``occurrences`` per key as ``n``. With ``order_cols``, also add ``first_seen`` to break spelling ties.

    Spark uses a sort-based aggregation for a struct minimum, so an integer id and position are packed into one number.
    """
    if not order_cols:
        return df.groupBy(*key_cols).agg(count("*").alias("n"))
    sort_key = struct(*order_cols, "position")
    if len(order_cols) == 1 and isinstance(
        df.schema[order_cols[0]].dataType, IntegralType
    ):
        text_id = coalesce(
            col(order_cols[0]).cast("decimal(20)"), lit(_MIN_ID_SENTINEL)
        )
        sort_key = text_id * lit(Decimal(1 << 31)) + col("position")
    return df.groupBy(*key_cols).agg(
        count("*").alias("n"), F.min(sort_key).alias("first_seen")
    )


def to_bigrams(df: DataFrame) -> DataFrame:
    """Keep rows that have a ``previous`` word and replace ``word`` with the space-separated bigram."""
    return df.filter("previous IS NOT NULL").withColumn(
        "word", concat_ws(" ", "previous", "word")
    )


def with_base_form(
    df: DataFrame, word_col: str = "word", merge_plurals: bool = True
) -> DataFrame:
    """Add ``has_s`` (the lowercase form ends in ``s`` but not ``ss``) and ``base`` (that form without the ``s``)."""
    has_s = (
        expr("endswith(base, 's') AND NOT endswith(base, 'ss')")
        if merge_plurals
        else lit(False)
    )
    lowercased = df.withColumn("base", lower(word_col)).withColumn("has_s", has_s)
    return lowercased.withColumn(
        "base", expr("if(has_s, left(base, length(base) - 1), base)")
    )


def merge_term_counts(
    counts: DataFrame, key_cols: Sequence[str] = (), merge_plurals: bool = True
) -> DataFrame:
    """Aggregate counts by lowercase ``term``, returning the total ``n`` and the merged plural count ``n_plural``."""
    grouped = with_base_form(counts, merge_plurals=merge_plurals).groupBy(
        *key_cols, "base"
    )
    base_counts = grouped.agg(
        F.sum("n").alias("n"), expr("sum(if(has_s, n, 0)) AS n_with_s")
    )
    return _with_term(base_counts).select(*key_cols, "term", "n", "n_plural")


def merge_spellings(
    counts: DataFrame,
    key_cols: Sequence[str] = (),
    merge_plurals: bool = True,
    is_partitioned: bool = False,
) -> DataFrame:
    """Aggregate like ``merge_term_counts``, adding the canonical spelling ``word`` and variant count ``n_spellings``.

    The canonical spelling is the most frequent one, counting merged plurals without their ``s``. Ties prefer
    non-plurals, then the earliest occurrence. Input already partitioned by one of its keys needs no shuffle.
    """
    spellings = with_base_form(counts, merge_plurals=merge_plurals).withColumn(
        "root", expr(_ROOT_EXPR)
    )
    if not is_partitioned:
        # Each base has one row per spelling, so frequent words cause no skew. Both aggregations reuse this shuffle.
        spellings = spellings.repartition(*key_cols, "base")
    root_counts = spellings.groupBy(*key_cols, "base", "root").agg(
        F.sum("n").alias("n"),
        expr("sum(if(has_s, n, 0)) AS n_with_s"),
        count("*").alias("n_spellings"),
        expr("min(struct(has_s, first_seen)) AS first_seen"),
        expr("min(struct(-n, first_seen, word)) AS best_whole"),
    )
    base_counts = root_counts.groupBy(*key_cols, "base").agg(
        *[F.sum(name).alias(name) for name in ("n", "n_with_s", "n_spellings")],
        expr("min(struct(-n, first_seen, root)).root AS best_root"),
        expr("min(best_whole).word AS best_whole"),
    )
    canonical_word = expr("if(n > n_with_s, best_root, best_whole) AS word")
    return _with_term(base_counts).select(
        *key_cols, "term", canonical_word, "n", "n_plural", "n_spellings"
    )


def find_tied_spellings(
    counts: DataFrame, key_cols: Sequence[str], merge_plurals: bool = True
) -> DataFrame:
    """Return the keys and ``word`` of per-spelling counts where ``merge_spellings`` breaks a tie by ``first_seen``."""
    base_window = Window.partitionBy(*key_cols, "base")
    roots = with_base_form(counts, merge_plurals=merge_plurals).withColumn(
        "root", expr(_ROOT_EXPR)
    )
    roots = roots.repartition(*key_cols, "base")
    roots = roots.withColumn(
        "n", F.sum("n").over(Window.partitionBy(*key_cols, "base", "root"))
    )
    top_roots = roots.withColumn("most", F.max("n").over(base_window)).filter(
        "n = most"
    )
    is_tied = F.min("root").over(base_window) != F.max("root").over(base_window)
    return (
        top_roots.withColumn("is_tied", is_tied)
        .filter("is_tied")
        .select(*key_cols, "word")
    )


def explode_lowercase_forms(terms: DataFrame) -> DataFrame:
    """Explode each merged term into one row per ``lower_form``: the term itself and its plural, if merged."""
    return terms.withColumn(
        "lower_form",
        expr("explode(if(n_plural > 0, array(term, term || 's'), array(term)))"),
    )


def _with_term(base_counts: DataFrame) -> DataFrame:
    return base_counts.selectExpr(
        "*",
        "if(n > n_with_s, base, base || 's') AS term",
        "if(n > n_with_s, n_with_s, 0) AS n_plural",
    )
