"""Apply stopword lists and lexicons to token arrays.

These lists are usually small enough to inline and apply per row without a shuffle. A list that exceeds the size limit
is joined to the exploded tokens instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from phrasemill.functions.text import trim_white_space
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

MAX_INLINE_WORDS = 20_000


def parse_word_list(lines: DataFrame) -> DataFrame:
    """Replace the ``entry`` column of a word list with a trimmed ``word`` column, dropping blank lines."""
    return (
        lines.withColumn("word", trim_white_space(col("entry")))
        .filter("word <> ''")
        .drop("entry")
    )


class Stopwords:
    """A stopword set built from a DataFrame of ``entry`` lines."""

    def __init__(self, lines: DataFrame):
        self.words = parse_word_list(lines).select("word")
        head = self.words.take(MAX_INLINE_WORDS + 1)
        self.inline = (
            sorted({row.word for row in head})
            if len(head) <= MAX_INLINE_WORDS
            else None
        )

    def drop_from(
        self, texts: DataFrame, column: str, ignore_case: bool = False
    ) -> DataFrame:
        """Remove stopwords from the array ``column``, preserving token order."""
        case_fn = "lower" if ignore_case else "string"
        if self.inline is None:
            lookup = Lookup(
                self.words.selectExpr(
                    f"{case_fn}(word) AS key", "true AS value"
                ).distinct(),
                ["key"],
            )
            return rewrite_tokens(
                texts,
                column,
                lookup,
                expr(f"{case_fn}(token)"),
                expr("if(value, NULL, token)"),
            )
        if not self.inline:
            return texts
        # Binary literals need no escaping. Catalyst constant-folds them into a single hash set.
        literals = ", ".join(
            f"{case_fn}(string(X'{word.encode().hex()}'))" for word in self.inline
        )
        return texts.withColumn(
            column,
            expr(f"filter(`{column}`, token -> {case_fn}(token) NOT IN ({literals}))"),
        )


def rewrite_tokens(
    texts: DataFrame, column: str, lookup: Lookup, key: Column, replacement: Column
) -> DataFrame:
    """Rewrite each element of the array ``column`` using a ``(key, value)`` lookup table of any size.

    ``key`` is the join key, computed from ``token``. ``replacement`` can reference ``token`` and ``value``, which is
    null for unmatched tokens. A null replacement drops the token.
    """
    indexed = materialize(
        texts.withColumn("_row", monotonically_increasing_id()), "texts"
    )
    tokens = indexed.select(
        "_row", posexplode(column).alias("position", "token")
    ).withColumn("key", key)
    rewritten = (
        lookup.attach(tokens, how="left", value="value")
        .withColumn("token", replacement)
        .dropna(subset="token")
    )
    ordered_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    token_arrays = rewritten.groupBy("_row").agg(ordered_tokens.alias("_tokens"))
    joined = indexed.join(token_arrays, "_row", "left").withColumn(
        column, coalesce("_tokens", array())
    )
    return joined.select(*texts.columns)
