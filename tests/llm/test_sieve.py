"""Tests for the Bloom filter that limits the shuffle to candidate documents when matches are too large to broadcast."""

import pytest

from phrasemill.llm import sieve


@pytest.mark.parametrize(
    "max_words, most_strays", [(sieve.MAX_WORDS, 0.02), (90, 0.4), (10, 1)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_words, most_strays
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    split_dfs = sieve.split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), ["id"]
    )
    candidate_ids, excluded_ids = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(candidate_ids + excluded_ids) == list(range(20_000))
    assert (
        all(row_id % 10 for row_id in excluded_ids)
        and len(candidate_ids) - 2_000 <= most_strays * 18_000
    )
