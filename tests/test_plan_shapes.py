"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from phrasemill.operators import collocations
from phrasemill.operators.clouds import word_cloud
from phrasemill.operators.phrases import phrase_weights
from phrasemill.plans import clouds, housekeeping, phrases, terms, words
from phrasemill.sources import tables
from tests.support import (
    assert_same_rows,
    executed_plan,
    optimized_plan,
    collect_rows,
    make_stopwords,
)


@pytest.fixture(autouse=True)
def as_large_tables(spark, monkeypatch):
    monkeypatch.setattr(tables, "MIN_BYTES_PER_CORE", 0)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (words.cloud_words, 1),
        (words.custom_pattern_counts, 1),
        (words.long_word_and_number_counts, 1),
        (words.fused_word_counts, 2),
        (words.fused_pair_counts, 2),
        (words.approx_top_words, 2),
        (terms.preprocess_headlines, 1),
        (terms.stem_vocabulary, 2),
        (housekeeping.yearly_headline_means, 2),
    ],
)
def test_query_tokenizes_once_with_expected_shuffle_count(
    spark, small_tables, query, shuffles
):
    result_df = query(spark, small_tables)
    assert optimized_plan(result_df).count("regexp_extract_all") == 1
    assert executed_plan(result_df).count("Exchange ") == shuffles


def test_word_count_aggregation_avoids_sort(spark, small_tables, monkeypatch):
    assert (
        "Sort"
        not in executed_plan(words.fused_word_counts(spark, small_tables)).split(
            "Exchange ", 1
        )[1]
    )
    plans = {}
    original_materialize = collocations.materialize

    def record_plan_and_materialize(df, label):
        plans[label] = executed_plan(df)
        return original_materialize(df, label)

    monkeypatch.setattr(collocations, "materialize", record_plan_and_materialize)
    clouds.monthly_word_clouds(spark, small_tables)
    post_explode_plan = plans["tallies"].split("Generate ")[0]
    assert "HashAggregate" in post_explode_plan and "Sort" not in post_explode_plan


def test_per_text_counts_reuse_deduplication_shuffle(spark, small_tables):
    assert (
        executed_plan(phrases.ngram_counts(spark, small_tables)).count("Exchange ") == 1
    )


def test_snapshot_diff_reuses_cleaning_shuffles(spark, small_tables):
    assert (
        executed_plan(housekeeping.snapshot_changes(spark, small_tables)).count(
            "Exchange "
        )
        == 3
    )


def test_deduplication_uses_partial_aggregation_and_filters_are_pushed_down(
    spark, small_tables
):
    pre_shuffle_plan = executed_plan(terms.topic_tokens(spark, small_tables)).split(
        "Exchange "
    )[1]
    assert "partial_min" in pre_shuffle_plan and re.search(
        r"PushedFilters: .*IsNotNull\(publish_date\)", pre_shuffle_plan
    )
    assert "EqualTo(kind,segmented)" in executed_plan(
        words.segmented_text_filter(spark, small_tables)
    )


def test_unused_columns_are_pruned(spark, small_tables):
    plan = executed_plan(words.cloud_words(spark, small_tables))
    assert "ReadSchema: struct<utterance_id:bigint,utterance_text:string>" in plan


def test_per_text_cloud_partition_count_scales_with_input_size(spark, monkeypatch):
    texts_df = spark.range(40).selectExpr("id", "repeat('storm rain', 10) AS text")
    expected = collect_rows(
        word_cloud(texts_df, "text", ["id"], make_stopwords(spark), ["id"])
    )
    monkeypatch.setattr("phrasemill.operators.clouds.TEXT_BYTES_PER_TASK", 250)
    cloud_df = word_cloud(texts_df, "text", ["id"], make_stopwords(spark), ["id"])
    assert cloud_df.rdd.getNumPartitions() == 16
    assert_same_rows(collect_rows(cloud_df), expected)


def test_phrase_weights_partition_count_scales_with_input_size(spark, monkeypatch):
    texts_df = spark.range(40).selectExpr(
        "array('storm', string(id % 7), string(id % 3), 'rain') AS words"
    )
    expected = collect_rows(phrase_weights(texts_df, [2]))
    monkeypatch.setattr("phrasemill.operators.phrases.PHRASES_PER_TASK", 10)
    weights_df = phrase_weights(texts_df, [2])
    assert weights_df.rdd.getNumPartitions() == 16
    assert_same_rows(collect_rows(weights_df), expected)
