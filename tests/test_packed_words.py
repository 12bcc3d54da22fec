"""Tests that topic operators give the same results with packed word lists (one string per text) as with arrays."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from phrasemill.functions import mixtures, packing, word_batches
from phrasemill.operators import lda, stems, topic_reports
from phrasemill.operators.dictionary import Dictionary
from phrasemill.operators.labels import heaviest_terms
from phrasemill.operators.topics import TopicCorpus, TopicModel, TopicSettings
from phrasemill.operators.words import element_counts
from tests.support import assert_same_rows, collect_rows, make_stopwords

EDGE_CASE_LISTS = [
    [],
    [""],
    ["", ""],
    ["give up", "\t", "\ts", "\tt \t"],
    ["rain\nwind", "雨"],
]


def test_pack_unpack_round_trip(spark):
    texts_df = spark.createDataFrame(
        [(words,) for words in EDGE_CASE_LISTS], "words array<string>"
    )
    packed_df = texts_df.select(packing.pack(col("words")).alias("packed"))
    assert [
        row[0] for row in packed_df.select(packing.unpack(col("packed"))).collect()
    ] == EDGE_CASE_LISTS
    packed_strings = packed_df.toArrow()["packed"].combine_chunks()
    word_lists = pa.array(EDGE_CASE_LISTS)
    assert [
        words or [] for words in word_batches.to_word_lists(packed_strings).to_pylist()
    ] == EDGE_CASE_LISTS
    assert (
        word_batches.packed(
            word_lists.offsets.to_numpy(),
            np.arange(len(word_lists.values)),
            word_lists.values,
        )
        == packed_strings
    )


def test_corpus_stores_no_arrays_and_matches_array_based_results(spark):
    # Build synthetic texts from fragments that are edge cases for tokenization or lowercasing.
    fragments = [
        *" .,:'-\t\n\xa0\u2028\x1c\x00“(7ΣİÉ𝒜",
        "  ",
        " the ",
        " The ",
        "n't",
        "'S",
        "Storms",
        " quit ",
        " gone ",
    ]
    rng = random.Random(3)
    lemmas = {"quit": "give up", "gone": ""}
    lines = [
        None,
        "",
        "the",
        "Storm storm storm",
        *("".join(rng.choices(fragments, k=i % 14)) for i in range(3000)),
    ]
    texts_df = spark.createDataFrame(list(enumerate(lines)), "id int, text string")
    stopwords = make_stopwords(spark, "the")
    preprocessor = stems.Preprocessor(
        stopwords, spark.createDataFrame(list(lemmas.items()), ["form", "lemma"])
    )
    corpus = TopicCorpus.prepare(
        texts_df, "text", preprocessor, ["id"], TopicSettings(min_df=1, max_share=1)
    )

    stems_expr = stems.stem_tokens(col("tokens"), spark.sparkContext.broadcast(lemmas))
    expected_df = stems.with_topic_tokens(texts_df, "text", stopwords).withColumn(
        "stems", stems_expr
    )
    assert_same_rows(
        collect_rows(preprocessor.with_stems(texts_df, "text")),
        collect_rows(expected_df),
    )
    assert_same_rows(
        collect_rows(corpus.texts.select("id", "tokens", "stems")),
        collect_rows(expected_df.drop("text")),
    )
    counts_df = element_counts(expected_df, col("stems")).toDF("term", "n", "df")
    assert_same_rows(
        collect_rows(corpus.dictionary.table.select(*counts_df.columns)),
        collect_rows(counts_df),
    )
    assert_same_rows(
        collect_rows(stems.stem_words(corpus.texts)),
        collect_rows(stems.stem_words(expected_df)),
    )
    assert {
        dtype for _, dtype in spark.read.parquet(*corpus.texts.inputFiles()).dtypes
    } == {"int", "string"}


def test_modified_arrays_are_not_read_from_stale_packed_column(spark):
    texts_df = packing.with_unpacked(
        spark.createDataFrame([("rain wind",)], ["packed"]), stems="packed"
    )
    sliced_df = texts_df.withColumn("stems", F.slice("stems", 1, 1))
    for df, expected in [
        (texts_df, "rain wind"),
        (texts_df.select("stems"), ["rain", "wind"]),
        (sliced_df, ["rain"]),
    ]:
        assert (
            df.select(packing.get_packed_if_available(df, "stems")).first()[0]
            == expected
        )


def test_topics_above_threshold_are_sorted_by_share_then_index():
    shares = pa.array(
        [[0.2, 0.35, 0.45], [0.4, 0.2, 0.4], [0.33, 0.33, 0.34], [0.5, 0.5, 0.0]]
    )
    topics = mixtures.select_topics_above_threshold(
        shares, np.array([0.33, 0.33, 0.33, np.inf])
    )
    assert topics.to_pylist() == [[2, 1], [0, 2], [2], []]


def test_only_top_example_candidates_per_batch_are_materialized(spark, monkeypatch):
    share_expr = "0.5 + id % 250 / 1000D"
    columns = (
        "string(id) AS text",
        "array(if(id % 2 = 0, 'rain', 'wind'), 'rain') AS stems",
        "array(1) AS topics",
    )
    scored_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id", *columns, f"array(0.1D, {share_expr}) AS shares"
    )
    materialized_dfs = []
    original_materialize = topic_reports.materialize
    monkeypatch.setattr(
        topic_reports,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(
        topic_reports, "leading_terms", lambda model, k: [["wind"], ["rain", "wind"]]
    )
    examples_df = topic_reports.select_diverse_examples(
        TopicModel(None, None, ("a", "b")), scored_df, "id", "text"
    )
    assert sorted(examples_df.select("facet", "n_texts", "id").collect()) == [
        ("rain", 500, 248),
        ("wind", 500, 249),
    ]
    assert materialized_dfs[0].count() == 8


def test_top_term_candidates_are_pruned_before_creating_dataframe(spark, monkeypatch):
    terms_df = spark.range(50).selectExpr(
        "string(99 - id) AS term", "id AS term_id", "1L AS df", "1D AS idf"
    )
    weights = np.column_stack([np.arange(50.0) + 1, np.arange(50) // 5 + 1.0])
    model = TopicModel(
        Dictionary(terms_df), lda._build_lda_model(spark, weights), ("a", "b")
    )
    expected = collect_rows(heaviest_terms(model.topic_terms(), 3))
    row_counts = []
    original_create_df = spark.createDataFrame
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda data: row_counts.append(len(data)) or original_create_df(data),
    )
    assert_same_rows(collect_rows(model.heaviest_terms(3)), expected)
    assert row_counts == [3 + 5]
