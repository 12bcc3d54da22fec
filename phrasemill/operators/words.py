"""Tokenize texts and count words for word clouds."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lower,
    split,
    transform,
)

from phrasemill.errors import InvalidPatternError
from phrasemill.functions.text import NOT_SPACE, SPACE, is_number, trim_white_space
from phrasemill.functions.tokens import (
    WORD_CHARS,
    WORD_PATTERN,
    cut_possessive,
    explode_tokens,
    find_all,
    slash_segments,
)
from phrasemill.operators.wordlists import Stopwords

_UNICODE_CLASSES = {
    "w": f"[{WORD_CHARS}]",
    "W": f"[^{WORD_CHARS}]",
    "d": r"\p{Nd}",
    "D": r"\P{Nd}",
    "s": SPACE,
    "S": NOT_SPACE,
}

# Words with these prefixes are excluded from the plain frequency table.
SKIPPED_PREFIXES = (
    "a",
    "the",
    "to",
    "in",
    "for",
    "of",
    "or",
    "by",
    "with",
    "is",
    "on",
    "that",
    "be",
)


@dataclass(frozen=True)
class WordRules:
    """Tokenization rules: a word must match ``pattern``, meet ``min_length`` and, by default, not be a number."""

    pattern: str = WORD_PATTERN
    include_numbers: bool = False
    min_length: int = 0


def to_unicode_pattern(spark: SparkSession, pattern: str) -> str:
    """Expand ``\\w``, ``\\d`` and ``\\s`` in a Java regex to Unicode classes and validate it without reading data."""
    expanded = re.sub(
        r"\\Q.*?(?:\\E|\Z)|\\(.)",
        lambda match: _UNICODE_CLASSES.get(match[1], match[0]),
        pattern,
    )
    try:
        spark._jvm.java.util.regex.Pattern.compile(expanded)
    except IllegalArgumentException as error:
        raise InvalidPatternError(
            f"Invalid word pattern {pattern!r}: {str(error).splitlines()[0]}"
        ) from None
    return expanded


def with_cloud_words(
    texts: DataFrame,
    text_col: str,
    stopwords: Stopwords,
    rules: WordRules = WordRules(),
) -> DataFrame:
    """Add the regex ``matches`` and the ``words`` left after removing stopwords and possessives and applying ``rules``.

    Stopwords are not rechecked after stripping possessives, so ``The's`` yields ``The``.
    """
    matched = texts.withColumn("matches", find_all(col(text_col), rules.pattern))
    matched = matched.withColumn("words", col("matches"))
    words = transform("words", cut_possessive)
    if not rules.include_numbers:
        words = F.filter(words, lambda word: ~is_number(word))
    if rules.min_length:
        words = F.filter(words, lambda word: length(word) >= rules.min_length)
    return stopwords.drop_from(matched, "words", ignore_case=True).withColumn(
        "words", words
    )


def with_segments(
    texts: DataFrame,
    text_col: str,
    stopwords: Stopwords,
    segmenter: Callable[[Column], Column] = slash_segments,
) -> DataFrame:
    """Add ``segments`` for a language written without spaces, excluding stopwords and single characters.

    ``segmenter`` maps the text column to an array of strings; it may be an expression or a pandas UDF.
    """
    trimmed = transform(coalesce(segmenter(col(text_col)), array()), trim_white_space)
    segments = texts.withColumn(
        "segments", F.filter(trimmed, lambda segment: length(segment) > 1)
    )
    return stopwords.drop_from(segments, "segments")


def element_counts(
    texts: DataFrame, words: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the total count ``n`` and document frequency ``n_texts`` of each ``word`` in the ``words`` arrays.

    Each row emits both its full and its deduplicated array, so both counts are simple sums and no text ID is shuffled.
    """
    arrays = texts.select(*group_cols, words.alias("words"))
    stacked = arrays.selectExpr(
        *group_cols,
        "stack(2, false, words, true, array_distinct(words)) AS (once, words)",
    )
    exploded = stacked.select(*group_cols, "once", explode("words").alias("word"))
    count_exprs = count_if(~col("once")).alias("n"), count_if("once").alias("n_texts")
    return exploded.groupBy(*group_cols, "word").agg(*count_exprs)


def lower_word_counts(texts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``element_counts`` for the lowercased ``words``."""
    return element_counts(texts, transform("words", lower), group_cols)


def space_split_counts(
    texts: DataFrame, text_col: str, prefixes: Sequence[str] = SKIPPED_PREFIXES
) -> DataFrame:
    """Split on single spaces, drop tokens that start with any of ``prefixes``, then lowercase and count the rest."""
    tokens = texts.select(explode_tokens(split(text_col, " ")).alias("piece"))
    for prefix in prefixes:
        tokens = tokens.where(~col("piece").startswith(prefix))
    return tokens.groupBy(lower("piece").alias("word")).agg(count("*").alias("n"))
