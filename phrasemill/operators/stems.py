"""Preprocessing for the topic model: tokenization, verb lemmatization and stemming."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lower,
    min_by,
    sort_array,
    struct,
    transform,
)

from phrasemill.functions import stemmer, word_batches
from phrasemill.functions.packing import get_packed_if_available, pack, unpack
from phrasemill.functions.tokens import (
    explode_tokens,
    treebank_tokens,
    with_treebank_line,
)
from phrasemill.operators.lookup import Lookup
from phrasemill.operators.wordlists import Stopwords, rewrite_tokens

MAX_BROADCAST_FORMS = 200_000
_CACHED_STEMS = 1 << 18

PACKED_COLUMNS = {"tokens": "_packed_tokens", "stems": "_packed_stems"}

# Pickle the stemmer by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(stemmer)


def with_topic_tokens(
    texts: DataFrame, text_col: str, stopwords: Stopwords
) -> DataFrame:
    """Add ``tokens``: the distinct tokens without stopwords, lowercased and sorted.

    Stopword removal and deduplication run before lowercasing, so ``The`` is kept and ``Storm storm`` yields ``storm``
    twice.
    """
    tokenized = stopwords.drop_from(
        texts.withColumn("tokens", treebank_tokens(col(text_col))), "tokens"
    )
    return tokenized.withColumn(
        "tokens", sort_array(transform(array_distinct("tokens"), lower))
    )


def token_counts(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the ``tokens`` arrays with its occurrence count ``n``."""
    return (
        texts.select(explode_tokens(col("tokens")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n"))
    )


def select_shortest_lemmas(verb_forms: DataFrame) -> DataFrame:
    """Select the shortest ``lemma`` for each ``form`` in a lexicon, breaking ties lexicographically."""
    return verb_forms.groupBy("form").agg(
        min_by("lemma", struct(length("lemma"), "lemma")).alias("lemma")
    )


def with_lemmas(vocabulary: DataFrame, verb_forms: DataFrame) -> DataFrame:
    """Add ``lemma`` and ``in_lexicon`` to a table of distinct ``token`` values. The lemma defaults to the token."""
    joined = vocabulary.join(
        select_shortest_lemmas(verb_forms), col("token") == col("form"), "left"
    )
    return joined.withColumns(
        {"lemma": coalesce("lemma", "token"), "in_lexicon": isnotnull("form")}
    ).drop("form")


def stem_tokens(tokens: Column, lemmas: Broadcast | None = None) -> Column:
    """Stem each element of a non-null token array, after an optional lookup in ``lemmas``.

    Each Arrow batch is dictionary-encoded and each task caches its stems, so the work in Python scales with vocabulary
    size rather than corpus size, and no tokens are shuffled.
    """
    create_stemmer = _make_stemmer_factory(lemmas)

    @arrow_udf("array<string>")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stem_array = create_stemmer()
        for token_lists in batches:
            encoded = token_lists.values.dictionary_encode()
            yield pa.ListArray.from_arrays(
                token_lists.offsets,
                stem_array(encoded.dictionary).take(encoded.indices),
            )

    return stem_batches(tokens)


def _make_stemmer_factory(
    lemmas: Broadcast | None,
) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    """Return a factory that each task calls to create its own LRU-cached stemmer for Arrow arrays."""

    def create_stemmer() -> Callable[[pa.Array], pa.Array]:
        lemma_by_form = lemmas.value if lemmas else {}
        stem_token = lru_cache(_CACHED_STEMS)(
            lambda token: stemmer.stem(lemma_by_form.get(token, token))
        )
        return lambda words: pa.array(
            list(map(stem_token, words.to_numpy(zero_copy_only=False))), words.type
        )

    return create_stemmer


def _packed_tokens_and_stems(
    line: Column, stopwords: Sequence[str], lemmas: Broadcast | None
) -> Column:
    """Combine ``with_topic_tokens`` and ``stem_tokens`` in one UDF over a line of tokens, avoiding arrays in the JVM."""
    create_stemmer = _make_stemmer_factory(lemmas)

    @arrow_udf("tokens string, stems string")
    def tokenize_and_stem(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        stem_array = create_stemmer()
        for lines, lowercase_lines in word_batches.coalesce_batches(batches):
            offsets, codes, vocabulary = word_batches.distinct_tokens(
                lines, lowercase_lines, stopwords
            )
            fields = [
                word_batches.packed(offsets, codes, words)
                for words in (vocabulary, stem_array(vocabulary))
            ]
            yield pa.StructArray.from_arrays(fields, ["tokens", "stems"])

    return tokenize_and_stem(line, lower(line))


class Preprocessor:
    """Converts texts into stem lists for topic model training and inference."""

    def __init__(self, stopwords: Stopwords, verb_forms: DataFrame | None = None):
        self.stopwords = stopwords
        self._small_lexicon = self._large_lexicon = None
        if verb_forms is not None:
            lemmas = select_shortest_lemmas(verb_forms).toDF("key", "value")
            head = lemmas.take(MAX_BROADCAST_FORMS + 1)
            if len(head) <= MAX_BROADCAST_FORMS:
                self._small_lexicon = verb_forms.sparkSession.sparkContext.broadcast(
                    dict(head)
                )
            else:
                self._large_lexicon = Lookup(lemmas, ["key"])

    def with_stems(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Add ``tokens`` and a parallel ``stems`` array with the stem of each token's lemma."""
        array_cols = {
            name: unpack(col(packed_name))
            for name, packed_name in PACKED_COLUMNS.items()
        }
        return (
            self.with_packed_stems(texts, text_col)
            .withColumns(array_cols)
            .drop(*PACKED_COLUMNS.values())
        )

    def with_packed_stems(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Add the arrays from ``with_stems`` as packed strings, in the columns named by ``PACKED_COLUMNS``."""
        if self.stopwords.inline is None or self._large_lexicon:
            packed_cols = {
                packed_name: pack(col(name))
                for name, packed_name in PACKED_COLUMNS.items()
            }
            return self._with_joined_stems(texts, text_col).withColumns(packed_cols)
        tokens_and_stems = _packed_tokens_and_stems(
            col("_line"), self.stopwords.inline, self._small_lexicon
        )
        packed_cols = {
            packed_name: col("_both")[name]
            for name, packed_name in PACKED_COLUMNS.items()
        }
        lines = with_treebank_line(texts, text_col, "_line")
        return (
            lines.withColumn("_both", tokens_and_stems)
            .withColumns(packed_cols)
            .drop("_line", "_both")
        )

    def _with_joined_stems(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Add ``tokens`` and ``stems`` using joins, for word lists too large to inline or broadcast."""
        texts = with_topic_tokens(texts, text_col, self.stopwords).withColumn(
            "stems", col("tokens")
        )
        if self._large_lexicon:
            texts = rewrite_tokens(
                texts,
                "stems",
                self._large_lexicon,
                col("token"),
                coalesce("value", "token"),
            )
        return texts.withColumn("stems", stem_tokens(col("stems"), self._small_lexicon))


def stem_words(texts: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Map each ``stem`` (or those in ``only``) to a display ``word``: its most frequent token other than the stem."""
    selected_stems = None if only is None else list(only)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in word_batches.coalesce_batches(
            batch.columns for batch in batches
        ):
            pairs = pa.table(
                [word_batches.to_word_lists(column).flatten() for column in columns],
                ["stem", "word"],
            )
            if selected_stems is not None:
                pairs = pairs.filter(
                    pc.is_in(
                        pairs["stem"], pa.array(selected_stems, pairs["stem"].type)
                    )
                )
            pairs = pairs.filter(pc.not_equal(pairs["word"], pairs["stem"]))
            yield from pairs.group_by(["stem", "word"], use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    stems_and_tokens = texts.select(
        get_packed_if_available(texts, "stems"),
        get_packed_if_available(texts, "tokens"),
    )
    batch_counts = stems_and_tokens.mapInArrow(
        count_pairs, "stem string, word string, count_all bigint"
    )
    counts = batch_counts.groupBy("stem", "word").agg(F.sum("count_all").alias("count"))
    return counts.groupBy("stem").agg(
        min_by("word", struct(-col("count"), "word")).alias("word"),
        F.max("count").alias("n"),
        count("*").cast("int").alias("n_words"),
    )
