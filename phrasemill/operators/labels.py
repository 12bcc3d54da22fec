"""Build human-readable topic labels from weighted terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    length,
    sort_array,
    struct,
    when,
)

from phrasemill.operators.ranking import top_k_per_group

TERMS_PER_TOPIC = 20


def heaviest_terms(topic_terms: DataFrame, k: int = TERMS_PER_TOPIC) -> DataFrame:
    """Return the top ``k`` rows per ``topic`` by ``weight``, with their position in ``place``."""
    return top_k_per_group(topic_terms, [desc("weight"), "term"], k, ["topic"])


def label_topics(
    topic_terms: DataFrame,
    stem_words: DataFrame,
    k: int = TERMS_PER_TOPIC,
    min_length: int = 4,
    max_words: int = 5,
) -> DataFrame:
    """Return a ``label`` of underscore-joined words (null if none) per ``topic``, with their stems in ``terms``.

    The top ``k`` terms are sorted by weight rounded to three decimals, then by term, both descending. Stems shorter
    than ``min_length`` are skipped. The rest are displayed as their word in ``stem_words``, falling back to the stem.
    """
    candidates = heaviest_terms(topic_terms, k).join(
        stem_words.selectExpr("stem AS term", "word"), "term", "left"
    )
    term_struct = struct(
        F.round("weight", 3), "term", coalesce("word", "term").alias("word")
    )
    sorted_terms = sort_array(
        collect_list(when(length("term") >= min_length, term_struct)), asc=False
    )
    label_terms = candidates.groupBy("topic").agg(
        F.slice(sorted_terms, 1, max_words).alias("chosen")
    )
    return label_terms.selectExpr(
        "topic",
        "nullif(array_join(chosen.word, '_'), '') AS label",
        "chosen.term AS terms",
    )
