"""Count bigrams and trigrams, weight them by TF-IDF and rank them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from phrasemill.functions.dates import next_month
from phrasemill.functions.scores import smoothed_idf
from phrasemill.functions.tokens import (
    explode_tokens,
    extract_lowercase_words,
    ngrams,
    tail,
    treebank_tokens,
)
from phrasemill.operators.lookup import Lookup, with_group_total
from phrasemill.operators.ranking import with_global_row_number, top_k_per_group
from phrasemill.operators.wordlists import Stopwords
from phrasemill.session import task_count
from phrasemill.sources.scratch import materialize

SIZES = (2, 3)

# A phrase that makes up one entire text has rank 1. The tolerance excludes it despite floating-point error.
MIN_RANK = 1.000000001

# Size tasks by phrase count: aggregating and sorting phrases takes far more memory than storing their texts.
PHRASES_PER_TASK = 500_000


def with_phrase_words(
    texts: DataFrame, text_col: str, stopwords: Stopwords
) -> DataFrame:
    """Add ``words`` for phrase extraction. Stopwords are removed before lowercasing, so ``The`` is kept as ``the``."""
    tokenized = stopwords.drop_from(
        texts.withColumn("words", treebank_tokens(col(text_col))), "words"
    )
    return tokenized.withColumn("words", extract_lowercase_words(col("words")))


def explode_phrases(
    texts: DataFrame, keep_cols: Sequence[str], sizes: Sequence[int] = SIZES
) -> DataFrame:
    """Return one row per occurrence of a ``phrase`` in the ``words`` of a text.

    Words are zipped with their successors, exploded and then concatenated, so every step supports code generation.
    """
    word_cols = [f"_word_{offset}" for offset in range(max(sizes))]
    word_windows = arrays_zip(
        *[
            tail(col("words"), offset).alias(name)
            for offset, name in enumerate(word_cols)
        ]
    )
    phrases = array(
        *[
            when(isnotnull(word_cols[size - 1]), concat_ws(" ", *word_cols[:size]))
            for size in sizes
        ]
    )
    exploded = texts.select(*keep_cols, inline(word_windows)).select(
        *keep_cols, explode(phrases).alias("phrase")
    )
    return exploded.filter("phrase IS NOT NULL")


def document_frequencies(
    texts: DataFrame, group_cols: Sequence[str], sizes: Sequence[int] = SIZES
) -> DataFrame:
    """Return the ``count`` of texts whose ``words`` contain each ``phrase``, per group."""
    distinct_phrases = array_distinct(
        concat(*[ngrams(col("words"), size) for size in sizes])
    )
    exploded = texts.withColumn("_phrases", distinct_phrases).select(
        *group_cols, explode_tokens(col("_phrases")).alias("phrase")
    )
    return exploded.groupBy(*group_cols, "phrase").count()


def phrase_size() -> Column:
    """Return the number of words in ``phrase``."""
    return expr("octet_length(phrase) - octet_length(replace(phrase, ' ', '')) + 1")


def phrase_counts(
    texts: DataFrame, id_col: str, sizes: Sequence[int] = SIZES
) -> DataFrame:
    """Compute the term frequency ``tf`` of each phrase in each text, including overlapping occurrences."""
    counts = explode_phrases(texts, [id_col], sizes).groupBy(id_col, "phrase").count()
    return counts.select(
        id_col,
        "phrase",
        phrase_size().alias("n_words"),
        col("count").cast("int").alias("tf"),
    )


def phrase_weights(
    texts: DataFrame,
    sizes: Sequence[int] = SIZES,
    group_cols: Sequence[str] = (),
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the smoothed TF-IDF ``weight`` of each phrase in ``words``, L2-normalised per row and phrase size.

    Each group is treated as a separate corpus. ``keep_cols`` are passed through; rows do not need a unique key.
    """
    passthrough_cols = [*group_cols, *keep_cols, "_text"]
    texts = materialize(
        texts.withColumn("_text", monotonically_increasing_id()).select(
            *passthrough_cols, "words"
        ),
        "words",
    )
    n_words = texts.agg(F.sum(array_size("words"))).first()[0] or 0
    n_tasks = task_count(texts.sparkSession, n_words * len(sizes), PHRASES_PER_TASK)

    # Most phrases occur in only one text. Excluding them makes the lookup table much smaller.
    doc_freqs = document_frequencies(
        texts.repartition(n_tasks, "_text"), group_cols, sizes
    )
    doc_freq_lookup = Lookup(
        doc_freqs.filter("count > 1"), [*group_cols, "phrase"], uses="count"
    )

    # The count and the norm share one shuffle by text. A broadcast join preserves partitioning, so in that case
    # the texts can be shuffled before they are exploded.
    texts = with_group_total(texts, texts, group_cols, "n_texts", count("*"))
    texts = texts.repartition(n_tasks, "_text") if doc_freq_lookup.is_small else texts
    occurrences = doc_freq_lookup.attach(
        explode_phrases(texts, [*passthrough_cols, "n_texts"], sizes),
        how="left",
        df="count",
    )
    occurrences = (
        occurrences
        if doc_freq_lookup.is_small
        else occurrences.repartition(n_tasks, "_text")
    )

    counts = (
        occurrences.fillna(1, "df")
        .groupBy(*passthrough_cols, "n_texts", "phrase", "df")
        .count()
    )
    raw_weights = counts.select(
        *passthrough_cols,
        "phrase",
        phrase_size().alias("n_words"),
        col("count").cast("int").alias("tf"),
        "df",
        (col("count") * smoothed_idf(col("df"), col("n_texts"))).alias("weight"),
    )
    l2_norm = sqrt(
        F.sum(expr("weight * weight")).over(Window.partitionBy("_text", "n_words"))
    )
    return raw_weights.withColumn("weight", col("weight") / l2_norm).drop("_text")


def rank_phrases(
    texts: DataFrame,
    sizes: Sequence[int] = SIZES,
    group_cols: Sequence[str] = (),
    min_rank: float = MIN_RANK,
) -> DataFrame:
    """Return the phrases whose ``rank`` (total weight over all texts in the group) exceeds ``min_rank``."""
    weights = phrase_weights(texts, sizes, group_cols)
    # Weights are at most 1, so a phrase must occur in more than min_rank texts. Drop the rest before the shuffle.
    grouped = weights.filter(col("df") > min_rank).groupBy(
        *group_cols, "phrase", "n_words", "df"
    )
    return grouped.agg(F.sum("weight").alias("rank")).filter(col("rank") > min_rank)


def score_desc_order(score_col: str = "rank") -> list[Column]:
    """Return sort keys for descending score, then phrase. Rounding makes them independent of summation order."""
    return [F.round(score_col, 6).desc(), col("phrase")]


def with_phrase_positions(ranked: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based position of each phrase among phrases with the same word count."""
    numbered = with_global_row_number(ranked, [col("n_words"), *score_desc_order()])
    first_positions = numbered.groupBy("n_words").agg(F.min("place").alias("_first"))
    joined = numbered.join(broadcast(first_positions), "n_words")
    return joined.select(*ranked.columns, expr("place - _first + 1 AS place"))


def key_phrases(
    texts: DataFrame, owner_col: str, k: int, sizes: Sequence[int] = (2,)
) -> DataFrame:
    """Return the top ``k`` phrases by total weight (``score``) for each owner, such as a chat."""
    weights = phrase_weights(texts, sizes, keep_cols=[owner_col])
    scores = weights.groupBy(owner_col, "phrase").agg(F.sum("weight").alias("score"))
    return top_k_per_group(scores, score_desc_order("score"), k, [owner_col])


def monthly_trends(
    texts: DataFrame, month_col: str, k: int, sizes: Sequence[int] = (2,)
) -> DataFrame:
    """Return the top ``k`` rising and falling phrases per ``yyyymm`` month, by month-over-month change in text share."""
    month = col(month_col)

    def with_previous_month_counts(counts: DataFrame, *keys: str) -> DataFrame:
        current_row = struct(
            month.alias(month_col), col("count").alias("n"), lit(0).alias("n_before")
        )
        shifted_row = struct(
            next_month(month).alias(month_col),
            lit(0).alias("n"),
            col("count").alias("n_before"),
        )
        grouped = counts.select(*keys, inline(array(current_row, shifted_row))).groupBy(
            month_col, *keys
        )
        return grouped.agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))

    doc_freqs = document_frequencies(texts, [month_col], sizes)
    totals = with_previous_month_counts(texts.groupBy(month_col).count()).toDF(
        month_col, "total", "total_before"
    )
    # Four-digit years span only 108,000 months, which bounds the broadcast size.
    monthly_counts = with_previous_month_counts(doc_freqs, "phrase").join(
        broadcast(totals.filter("total > 0 AND total_before > 0")), month_col
    )
    # Changes within a month have a common denominator, so sorting by the numerator is exact.
    numerator = expr(
        "CAST(n AS decimal(18)) * total_before - CAST(n_before AS decimal(18)) * total"
    )
    changes = monthly_counts.withColumns(
        {
            "gain": numerator,
            "direction": when(numerator > 0, "rising").otherwise("falling"),
        }
    )
    top_changes = top_k_per_group(
        changes.filter("gain <> 0"),
        [F.abs("gain").desc(), "phrase"],
        k,
        [month_col, "direction"],
    )
    share_change = expr("n / total - n_before / total_before AS share_change")
    return top_changes.select(
        month_col, "phrase", "direction", "place", "n", "n_before", share_change
    )
