"""Tokenisers and n-gram builders. All of them run in the JVM on whole texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from phrasemill.functions.text import NOT_SPACE, SPACE

# Character class body for Unicode word characters. Java's \w is ASCII-only, and (?U)\w includes combining marks.
WORD_CHARS = r"\p{L}\p{N}_"

WORD_PATTERN = rf"[{WORD_CHARS}][{WORD_CHARS}']++"
ART_PATTERN = r"\p{Punct}{2,}"
SYMBOL_PATTERN = rf"[^\p{{ASCII}}{SPACE}{WORD_CHARS}]"
EMOJI_PATTERN = f"{WORD_PATTERN}|{ART_PATTERN}|{SYMBOL_PATTERN}"

# Penn Treebank conventions: standalone punctuation tokens, the sentence-final period, and clitics.
_TREEBANK_MARKS = r"""\.\.\.|--|[;@#$%&?!()\[\]{}<>"“”‘’«»]|[,:](?![0-9])"""
_FINAL_PERIOD = rf"\.(?<=[^.{SPACE}]\.)(?={SPACE}*+\z)"
_CLITIC = rf"(?i)(?=[n'])(?<={NOT_SPACE})(?:n't|'s|'m|'d|'ll|'re|'ve|')(?!{NOT_SPACE})"

# Rejecting the most common characters first is much cheaper than trying every punctuation pattern. They are enumerated
# because Java matches listed characters with a single lookup, but tests ranges sequentially.
_ALNUM_OR_SPACE = f"[{string.ascii_letters}{string.digits} ]"
_NOT_ALNUM_OR_SPACE = f"(?!{_ALNUM_OR_SPACE})"

# Fast-path checks: text with no punctuation to split off, and text whose only whitespace is the ASCII space.
_ONLY_WORDS = rf"\A{_ALNUM_OR_SPACE}*+\z"
_ONLY_PRINTABLE_ASCII = r"\A[ -~]*+\z"


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens. Return null for null text."""
    return regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0)


def slash_segments(text: Column) -> Column:
    """Split text on the ``/`` delimiters inserted by an external word segmenter."""
    return split(coalesce(text, lit("")), "/")


def treebank_tokens(text: Column) -> Column:
    """Tokenise text into words and punctuation, splitting contractions: ``can't!`` gives ``ca``, ``n't``, ``!``.

    Only the final period of a text is split off, so abbreviations and decimals stay intact.
    """
    return find_all(
        _separate_clitics(_separate_final_period(_separate_punctuation(text))),
        f"{NOT_SPACE}+",
    )


def with_treebank_line(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add a non-null string column ``name`` with the text's ``treebank_tokens`` separated by one or more spaces.

    Each rule only runs on rows containing a character that could trigger it.
    """
    text = col(text_col).cast("string")
    line = col(name)
    has_special_chars = col("_has_others")
    steps = [
        (has_special_chars, _separate_punctuation(line)),
        (has_special_chars & text.contains("."), _separate_final_period(line)),
        (has_special_chars & text.contains("'"), _separate_clitics(line)),
        (
            has_special_chars & ~text.rlike(_ONLY_PRINTABLE_ASCII),
            array_join(split_on_whitespace(line), " "),
        ),
    ]
    df = df.withColumns(
        {name: coalesce(text, lit("")), "_has_others": ~text.rlike(_ONLY_WORDS)}
    )
    for condition, transformed in steps:
        df = df.withColumn(name, when(condition, transformed).otherwise(line))
    return df.drop("_has_others")


def _separate_punctuation(text: Column) -> Column:
    return regexp_replace(text, f"{_NOT_ALNUM_OR_SPACE}(?:{_TREEBANK_MARKS})", " $0 ")


def _separate_final_period(text: Column) -> Column:
    return regexp_replace(text, _FINAL_PERIOD, " .")


def _separate_clitics(text: Column) -> Column:
    return regexp_replace(text, _CLITIC, " $0")


def extract_lowercase_words(tokens: Column) -> Column:
    """Extract lowercased runs of two or more word characters from ``tokens``."""
    return find_all(lower(array_join(tokens, " ")), f"[{WORD_CHARS}]{{2,}}")


def cut_possessive(word: Column) -> Column:
    """Remove one trailing ``'s`` or ``'S``."""
    return when(
        word.endswith("'s") | word.endswith("'S"), left(word, length(word) - 2)
    ).otherwise(word)


def token_kind(token: Column) -> Column:
    """Classify a token as ``word``, ``art`` or ``symbol`` by the ``EMOJI_PATTERN`` alternative it matches."""
    return (
        when(token.rlike(rf"\A{WORD_PATTERN}"), "word")
        .when(token.rlike(rf"\A{ART_PATTERN}"), "art")
        .when(token.rlike(rf"\A{SYMBOL_PATTERN}"), "symbol")
        .otherwise("word")
    )


def ngrams(words: Column, n: int) -> Column:
    """Return all n-grams as space-joined strings, or an empty array if there are fewer than ``n`` words.

    ``words`` is evaluated several times, so pass a column rather than a tokeniser expression.
    """

    def build_ngram(word: Column, index: Column) -> Column:
        return concat_ws(" ", word, *[words[index + offset] for offset in range(1, n)])

    return transform(
        F.slice(words, 1, greatest(size(words) - (n - 1), lit(0))), build_ngram
    )


def tail(tokens: Column, offset: int) -> Column:
    """Drop the first ``offset`` elements of an array."""
    return F.slice(tokens, 1 + offset, 1 << 30)


def explode_tokens(tokens: Column) -> Column:
    """Explode a computed array without evaluating it twice.

    When exploding a plain column reference, Catalyst infers a non-empty filter that would tokenise every text a
    second time. Wrapping the column in an expression prevents this.
    """
    return explode(tail(tokens, 0))
