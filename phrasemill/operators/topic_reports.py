"""Reports on a fitted topic model and the texts it has scored."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType

from phrasemill.functions import word_batches
from phrasemill.functions.packing import get_packed_if_available
from phrasemill.functions.text import string_lists
from phrasemill.operators.labels import TERMS_PER_TOPIC
from phrasemill.operators.lookup import Lookup
from phrasemill.operators.ranking import top_k_per_group
from phrasemill.operators.topics import TopicModel
from phrasemill.sources.scratch import materialize


def leading_terms(model: TopicModel, k: int) -> list[list[str]]:
    """Return the top ``k`` terms of each topic in descending order of weight."""
    rows = sorted(model.heaviest_terms(k).select("topic", "place", "term").collect())
    return [
        [row.term for row in rows if row.topic == topic]
        for topic in range(len(model.labels))
    ]


def evaluate_topic_quality(
    model: TopicModel, texts: DataFrame, k: int = 10
) -> DataFrame:
    """Return each topic's top ``k`` ``terms``, their ``coherence``, and the ``n_texts`` in which it is dominant.

    Coherence (Mimno et al., 2011) is the mean of ln((D(a, b) + 1) / D(a)) over term pairs with a ranked above b, where
    D is the number of texts containing the terms. Texts are first aggregated by the top terms they contain across all
    topics, then by the subset for each topic, which leaves at most 2^k rows per topic.
    """
    top_terms = leading_terms(model, k)
    term_arrays = string_lists(top_terms)
    distinct_terms = sorted({term for terms in top_terms for term in terms})
    stems = sort_array(F.filter("stems", lambda stem: stem.isin(distinct_terms)))
    main_topic = when(
        col("n_terms") > 0, array_position("shares", array_max("shares")) - 1
    )
    counts = (
        model.score(texts)
        .select(main_topic.alias("main"), stems.alias("stems"))
        .groupBy("main", "stems")
        .count()
    )
    matched_terms = transform(
        term_arrays, lambda terms: array_intersect(terms, "stems")
    )
    exploded = counts.select(
        "main", "count", posexplode(matched_terms).alias("topic", "held")
    )
    count_exprs = F.sum("count").alias("n"), expr(
        "sum(if(main = topic, count, 0)) AS n_led"
    )
    subsets = exploded.groupBy("topic", "held").agg(*count_exprs)

    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(k), 2)
    )
    pair_rows = subsets.withColumn("terms", term_arrays[col("topic")]).selectExpr(
        "*", f"inline(array({pairs_sql}))"
    )
    has_a, has_b = (
        array_contains("held", get("terms", index_col)) for index_col in ("a", "b")
    )
    pairs = pair_rows.groupBy("topic", "terms", "a", "b").agg(
        F.sum(when(has_a, col("n")).otherwise(0)).alias("with_a"),
        F.sum(when(has_a & has_b, col("n")).otherwise(0)).alias("with_both"),
        F.sum("n_led").alias("n_texts"),
    )
    coherence = expr(
        "avg(if(b < size(terms), ln(try_divide(with_both + 1, with_a)), NULL)) AS coherence"
    )
    return (
        pairs.groupBy("topic", "terms", "n_texts")
        .agg(coherence)
        .select("topic", "terms", "coherence", "n_texts")
    )


def aggregate_topic_shares(
    model: TopicModel, scored: DataFrame, group_col: str
) -> DataFrame:
    """Compute ``n_texts``, ``mean_share`` and ``n_above`` the threshold per group and ``topic``.

    Texts without terms are excluded.
    """
    shares = scored.filter("n_terms > 0").select(
        group_col, posexplode("shares").alias("topic", "share")
    )
    totals = shares.groupBy(group_col, "topic").agg(
        count("*").alias("n_texts"),
        avg("share").alias("mean_share"),
        count_if(col("share") > model.min_share).alias("n_above"),
    )
    label = model.label_of(col("topic")).alias("label")
    return totals.select(group_col, "topic", label, "n_texts", "mean_share", "n_above")


def select_diverse_examples(
    model: TopicModel, scored: DataFrame, id_col: str, text_col: str, k: int = 10
) -> DataFrame:
    """Select up to ``k`` diverse example texts per topic.

    Texts are grouped by dominant topic and ``facet``: the rarest of the topic's top terms that the text contains, or
    null if it contains none. For each of the ``k`` largest facets (by ``n_texts``), the text with the highest ``share``
    is selected. This gives examples with different key terms and prevents duplicates from dominating the result.
    """
    candidates = materialize(
        _top_texts_per_facet(
            scored, id_col, text_col, leading_terms(model, TERMS_PER_TOPIC)
        ),
        "members",
    )
    # Spark sorts all rows to compute min(struct), so apply it only to texts tied for their facet's highest share.
    facets = candidates.groupBy("topic", "facet").agg(
        F.sum("_n").alias("n_texts"), F.max("share").alias("share")
    )
    top_facets = Lookup(
        top_k_per_group(facets, [desc("n_texts"), "facet"], k, ["topic"]),
        ["topic", "facet", "share"],
    )
    tied_texts = top_facets.attach(
        candidates, place="place", n_texts="n_texts"
    ).groupBy(*top_facets.table.columns)
    return tied_texts.agg(F.min(struct(id_col, text_col)).alias("best")).select(
        "topic",
        model.label_of(col("topic")).alias("label"),
        "place",
        "facet",
        "n_texts",
        "best.*",
        "share",
    )


def _top_texts_per_facet(
    scored: DataFrame, id_col: str, text_col: str, top_terms: list[list[str]]
) -> DataFrame:
    """Return the texts with the highest ``share`` per ``topic`` and ``facet`` within each batch.

    ``_n`` holds the facet's text count for the batch on one of these rows, and 0 on the others.
    """
    stride = max(map(len, top_terms)) + 1
    facet_names = [
        name
        for terms in top_terms
        for name in [None, *terms, *[None] * stride][:stride]
    ]

    def select_top_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *passthrough, topics, shares, stems in word_batches.coalesce_batches(
            batch.columns for batch in batches
        ):
            topic = topics.to_numpy()
            share = shares.to_numpy()
            facets = topic * stride + word_batches.find_last_match_positions(
                stems, top_terms, topic
            )
            max_shares = np.full(len(facet_names), -np.inf)
            np.maximum.at(max_shares, facets, share)
            rows = np.flatnonzero(share == max_shares[facets])
            (unique_facets, first_idx), counts = np.unique(
                facets[rows], return_index=True
            ), np.zeros(len(rows), np.int64)
            counts[first_idx] = np.bincount(facets)[unique_facets]
            columns = [column.take(rows) for column in (*passthrough, topics, shares)]
            yield pa.record_batch(
                [
                    *columns,
                    pa.array(facet_names, pa.string()).take(facets[rows]),
                    counts,
                ],
                names=schema.names,
            )

    main_topic = get("topics", 0).alias("topic")
    share = array_max("shares").alias("share")
    assigned = scored.filter(size("topics") > 0).select(
        id_col, text_col, main_topic, share, get_packed_if_available(scored, "stems")
    )
    schema = assigned.schema[:-1].add("facet", StringType()).add("_n", LongType())
    return assigned.mapInArrow(select_top_rows, schema)
