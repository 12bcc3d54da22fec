"""Tests that per-text optimizations skip unnecessary work without changing results."""

import pickle
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from phrasemill.functions import mixtures, stemmer, text, tokens
from phrasemill.jobs import daily_clouds
from phrasemill.operators import collocations, lda, topic_reports
from phrasemill.operators.dictionary import Dictionary
from phrasemill.operators.topics import TopicModel
from tests.support import assert_same_rows, executed_plan, collect_rows, make_stopwords


def test_broadcast_model_counts_accumulate_without_dtype_conversion(monkeypatch):
    affinities = pickle.loads(pickle.dumps(np.full((3, 2), 0.3)))
    totals = np.zeros((2, 3))
    dtype_matches = []

    def add_at(target, target_indices, increments):
        dtype_matches.append(increments.dtype is target.dtype)
        np.add.at(target, target_indices, increments)

    monkeypatch.setattr(
        mixtures,
        "np",
        SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=add_at)}),
    )
    indices = pa.array([[0, 2], [2]])
    values = pa.array([[1.0, 2.0], [4.0]])
    mixtures.add_expected_counts(totals, indices, values, affinities, np.ones((2, 2)))
    assert totals == pytest.approx(np.array([[0.5, 0, 3]] * 2))
    assert dtype_matches == [True, True]


def test_daily_refresh_partitions_by_day_and_splits_skewed_days(
    spark, tmp_path, monkeypatch
):
    columns = (
        "string(id) AS headline_id",
        "int(if(id % 5 < 3, 0, id % 23)) AS publish_date",
        "'storm' AS headline_text",
    )
    partitions_per_day = {}
    original_word_cloud = daily_clouds.word_cloud

    def record_partition_counts(texts_df, *args):
        day_partitions_df = texts_df.select(
            "publish_date", spark_partition_id()
        ).distinct()
        partitions_per_day.update(
            day_partitions_df.groupBy("publish_date").count().collect()
        )
        return original_word_cloud(texts_df, *args)

    monkeypatch.setattr(daily_clouds, "word_cloud", record_partition_counts)
    store = daily_clouds.DailyCloudStore(spark, str(tmp_path), make_stopwords(spark))
    store.refresh(spark.range(1000, numPartitions=4).selectExpr(*columns))
    assert sum(row.n for row in store.read().collect()) == 1000
    assert (
        partitions_per_day[0] > 1
        and sum(partitions_per_day.values())
        < 23 + spark.sparkContext.defaultParallelism
    )


def test_low_scoring_top_word_pairs_are_pruned_before_vocabulary_join(
    spark, monkeypatch
):
    rng = random.Random(2)
    word_lists = [
        [f"word{rng.randrange(12)}" for _ in range(30)] for _ in range(20)
    ] + [["acid", "rain"]] * 20
    texts_df = spark.createDataFrame(
        list(enumerate(word_lists)), "id long, words array<string>"
    )
    expected = collect_rows(
        collocations.PairStatistics.of_texts(texts_df)
        .scored_pairs()
        .filter("score > 30")
    )
    monkeypatch.setattr("phrasemill.operators.lookup.MAX_BROADCAST_BYTES", 0)
    scored_rows = collect_rows(
        collocations.TopWordPairs(
            texts_df, ["id"], [], True, False, 30.0, 20
        ).scored_pairs()
    )
    assert [row["term"] for row in scored_rows] == ["acid rain"]
    assert_same_rows(scored_rows, expected)


def test_is_blank_skips_regex_when_text_starts_with_visible_character(
    spark, monkeypatch
):
    cases = {
        "storm": False,
        "!": False,
        "~ ": False,
        "\x00": False,
        "é": False,
        "\xa0": True,
        " \t": True,
        None: True,
    }
    texts_df = spark.createDataFrame([(case,) for case in cases], "text string")
    assert dict(texts_df.select("text", text.is_blank(col("text"))).collect()) == cases
    monkeypatch.setattr(text, "NOT_SPACE", "(?!)")
    assert {
        row.text for row in texts_df.filter(~text.is_blank(col("text"))).collect()
    } == {"storm", "!"}


def test_treebank_punctuation_patterns_skip_ascii_alphanumerics(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_TREEBANK_MARKS", ".")
    texts_df = tokens.with_treebank_line(
        spark.createDataFrame([("STORM Hits 42!",)], ["text"]), "text", "line"
    )
    token_list, line = texts_df.select(
        tokens.treebank_tokens(col("text")), "line"
    ).first()
    assert token_list == line.split() == ["STORM", "Hits", "42", "!"]


@pytest.fixture(scope="module")
def odd_stems(spark):
    stem_lists = [
        [],
        [""],
        ["", "rain"],
        ["rain", "wind", "rain"],
        ["wind", "雨"],
        ["雨", "once"],
        ["rain\nwind"],
    ]
    texts_df = spark.createDataFrame(
        pa.table({"id": range(len(stem_lists)), "stems": stem_lists})
    ).coalesce(1)
    return texts_df, Dictionary.build(texts_df, min_df=2)


def test_scoring_stems_skips_vectorization_and_matches_vector_scores(
    spark, odd_stems, request
):
    texts_df, dictionary = odd_stems
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    model = TopicModel(
        dictionary,
        lda._build_lda_model(spark, np.array([[9.0, 1], [1, 7], [5, 2], [1, 3]])),
        ("a", None),
    )
    scored_rows = collect_rows(model.score(texts_df))
    assert scored_rows == collect_rows(
        model.score_counts(dictionary.with_counts(texts_df))
    )
    assert [row["n_terms"] for row in scored_rows] == [0, 1, 2, 3, 2, 1, 0]
    assert "UDF(stems" not in executed_plan(model.score(texts_df))


def test_only_texts_with_max_share_per_facet_are_sorted(spark, monkeypatch):
    rows = [
        (1, "rain", 0.6),
        (3, "rain", 0.9),
        (2, "rain", 0.9),
        (4, "fog", 0.7),
        (5, "sun", 0.8),
        (6, "wind", 0.9),
    ]
    rows = [
        (text_id, word, [word], [share, 1 - share], [0])
        for text_id, word, share in rows
    ]
    scored_df = spark.createDataFrame(rows, ["id", "text", "stems", "shares", "topics"])
    monkeypatch.setattr(
        topic_reports, "leading_terms", lambda model, k: [["rain", "wind"], []]
    )
    examples_df = topic_reports.select_diverse_examples(
        TopicModel(None, None, ("a", "b")), scored_df, "id", "text", k=2
    )
    post_join_plan, _, pre_join_plan = executed_plan(examples_df).partition(
        "BroadcastHashJoin"
    )
    assert (
        "SortAggregate" in post_join_plan
        and pre_join_plan
        and "Sort" not in pre_join_plan
    )
    assert sorted(examples_df.collect()) == [
        (0, "a", 1, "rain", 3, 2, "rain", 0.9),
        (0, "a", 2, None, 2, 5, "sun", 0.8),
    ]


def test_topic_shares_are_aggregated_before_labels_are_added(spark):
    rows = [(1, 2, [0.75, 0.25]), (1, 1, [0.5, 0.5]), (1, 0, [0.5, 0.5])]
    scored_df = spark.createDataFrame(rows, ["month", "n_terms", "shares"])
    shares_df = topic_reports.aggregate_topic_shares(
        TopicModel(None, None, ("storms", None)), scored_df, "month"
    )
    assert "storms" not in executed_plan(shares_df).split("Exchange ")[1]
    assert sorted(shares_df.collect()) == [
        (1, 0, "storms", 2, 0.625, 2),
        (1, 1, None, 2, 0.375, 1),
    ]


def test_stemmer_skips_rules_for_words_without_known_suffix(monkeypatch):
    monkeypatch.setattr(
        stemmer,
        "_region_after",
        lambda word, start: pytest.fail(f"{word} was analysed"),
    )
    assert [stemmer.stem(word) for word in ("storm", "'flood", "yacht", "2024")] == [
        "storm",
        "flood",
        "yacht",
        "2024",
    ]


@pytest.mark.parametrize("features", ["counts", "weights"])
def test_fit_lda_on_packed_stems_skips_vectorization_and_matches_vector_counts(
    odd_stems, features, monkeypatch
):
    (texts_df, dictionary), recorded_counts, original_expected_counts = (
        odd_stems,
        [],
        lda._expected_counts,
    )
    vectors = dictionary.with_weights(dictionary.with_counts(texts_df)).collect()
    monkeypatch.setattr(
        Dictionary, "with_counts", lambda *args: pytest.fail("Vectors were made")
    )
    monkeypatch.setattr(
        lda,
        "_expected_counts",
        lambda *args: recorded_counts.append(original_expected_counts(*args))
        or recorded_counts[-1],
    )
    lda.fit_lda(texts_df, dictionary, features, n_topics=2, passes=1, seed=1)
    assert sum(recorded_counts).sum(axis=1) == pytest.approx(
        sum(row[features].toArray() for row in vectors), rel=1e-12
    )


def test_exp_digamma_uses_lookup_table_in_range_and_series_otherwise(monkeypatch):
    in_range_values = np.geomspace(2**-4, 2**12, 200_000, endpoint=False)
    expected = mixtures._by_series(in_range_values)
    for out_of_range_value in (0.01, 2.0**12, 1e9):
        assert np.array_equal(
            mixtures._exp_digamma(np.array([1, out_of_range_value])),
            mixtures._by_series(np.array([1, out_of_range_value])),
        )
    mixtures._exp_digamma(np.ones(1))
    monkeypatch.setattr(
        mixtures, "_by_series", lambda x: pytest.fail("The series was summed")
    )
    assert np.abs(mixtures._exp_digamma(in_range_values) / expected - 1).max() < 3e-10
