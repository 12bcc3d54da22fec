"""Pack word arrays into delimited strings, which are much cheaper to store, shuffle and transfer to Python."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)

from phrasemill.functions import word_batches
from phrasemill.functions.word_batches import ESCAPE, ESCAPES, SEPARATOR

_SOURCE_METADATA_KEY = "unpacked_from"

# Pickle the Arrow helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(word_batches)


def pack(words: Column) -> Column:
    """Encode each word array as an escaped, space-delimited string, or null if it is empty."""
    escaped = transform(words, lambda word: _apply_replacements(word, ESCAPES))
    return when(size(words) > 0, array_join(escaped, SEPARATOR))


def unpack(packed: Column) -> Column:
    """Decode a packed column into non-null word arrays."""
    words = split(packed, SEPARATOR)
    unescaped = transform(
        words,
        lambda word: _apply_replacements(
            word, [rule[::-1] for rule in reversed(ESCAPES)]
        ),
    )
    return coalesce(when(packed.contains(ESCAPE), unescaped).otherwise(words), array())


def with_unpacked(df: DataFrame, **source_cols: str) -> DataFrame:
    """Add a word array column for each ``name=packed_column`` pair. Columns are only unpacked when read."""
    array_cols = [
        unpack(col(source_col)).alias(name, metadata={_SOURCE_METADATA_KEY: source_col})
        for name, source_col in source_cols.items()
    ]
    return df.select("*", *array_cols)


def get_packed_column(df: DataFrame, array_col: str) -> Column:
    """Return ``array_col`` in packed form, reusing its source column if available."""
    source_col = _get_source_column(df, array_col)
    return col(source_col) if source_col else pack(col(array_col))


def get_packed_if_available(df: DataFrame, array_col: str) -> Column:
    """Return the input for ``word_batches.to_word_lists``: the packed source column if any, else ``array_col``."""
    return col(_get_source_column(df, array_col) or array_col)


def _get_source_column(df: DataFrame, array_col: str) -> str | None:
    """Look up the packed source of ``array_col`` in its metadata. Transforming the arrays drops this metadata."""
    source_col = df.select(array_col).schema[0].metadata.get(_SOURCE_METADATA_KEY)
    return source_col if df.columns.count(source_col) == 1 else None


def _apply_replacements(word: Column, rules: Iterable[tuple[str, str]]) -> Column:
    for old, new in rules:
        word = replace(word, lit(old), lit(new))
    return word
