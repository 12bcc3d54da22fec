"""Tests that word clouds whose vocabulary is too large to broadcast match those computed from all bigrams."""

import random

from phrasemill.operators import collocations
from phrasemill.operators.clouds import CloudOptions, heaviest, word_cloud
from tests.support import assert_same_rows, collect_rows, make_stopwords


def assert_cloud_is_exact(spark, rows, max_words, monkeypatch):
    """Assert that the cloud matches the all-bigram baseline. Return the size of each count table, baseline first."""
    texts_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "id long, lang string, text string"
    )
    row_counts = []
    original_materialize = collocations.materialize

    def materialize_and_count(df, label):
        materialized_df = original_materialize(df, label)
        if label == "tallies":
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(collocations, "materialize", materialize_and_count)
    stats = collocations.PairStatistics.of_texts(
        texts_df.selectExpr("*", "split(text, ' ') AS words"), ["id"], ["lang"]
    )
    expected = collect_rows(
        stats.with_spellings(
            heaviest(stats.entries(), "term", "n", ["lang"], max_words)
        )
    )
    monkeypatch.setattr("phrasemill.operators.lookup.MAX_BROADCAST_BYTES", 20_000)
    cloud_df = word_cloud(
        texts_df,
        "text",
        ["id"],
        make_stopwords(spark),
        ["lang"],
        CloudOptions(max_words=max_words),
    )
    assert_same_rows(
        collect_rows(cloud_df),
        [{name: row[name] for name in cloud_df.columns} for row in expected],
    )
    return row_counts


def test_rare_word_pairs_are_pruned_but_collocations_with_rare_words_still_discount_unigrams(
    spark, monkeypatch
):
    rng = random.Random(1)
    noise = [
        " ".join(f"rare{rng.randrange(1000)}" for _ in range(50)) for _ in range(200)
    ]
    texts = (
        noise
        + ["storm", "Storms", "rain", "flood warning"] * 100
        + ["storm petrel", "acid rain"] * 6
    )
    rows = [(lang, text) for lang in ("en", None) for text in texts] + [("fr", "orage")]
    n_baseline, n_after_pruning = assert_cloud_is_exact(spark, rows, 3, monkeypatch)
    assert n_after_pruning < n_baseline / 3


def test_cloud_falls_back_to_all_bigrams_when_top_words_are_discounted(
    spark, monkeypatch
):
    # The top four words are fully discounted by collocations with many rarer words, each less frequent than "calm sea".
    texts = [f"hub{i % 4} partner{i}" for i in range(80)] * 10 + ["calm sea"] * 20
    rows = [(None, text) for text in texts + [f"rare{i}" for i in range(1000)]] + [
        ("en", "storm")
    ]
    assert len(assert_cloud_is_exact(spark, rows, 1, monkeypatch)) == 3
