"""Tests that fuzzy matching and grouping match a brute-force pairwise comparison."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from phrasemill.operators import grouping
from phrasemill.plans import streams
from phrasemill.plans.housekeeping_sql import CLEANED_HEADLINES
from phrasemill.plans.phrases_sql import CHAT_TOP_PHRASES, TOP_BIGRAMS, TOP_TRIGRAMS
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql

HEADLINE_RANKING = f"SELECT *, 2 AS n_words FROM ({TOP_BIGRAMS}) UNION ALL SELECT *, 3 FROM ({TOP_TRIGRAMS})"


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def ranking(tables):
    return run_sql(tables, CHAT_TOP_PHRASES).to_pylist()


@pytest.fixture
def messages(tables):
    return run_sql(tables, "SELECT DISTINCT * FROM utterances").to_pylist()


def make_phrase_table(spark, phrases):
    rows = [(text, text.count(" ") + 1, 2.0) for text in phrases]
    return spark.createDataFrame(rows, "phrase string, n_words int, rank double")


@st.composite
def string_lists(draw):
    alphabet = draw(
        st.sampled_from(
            ["ab", "ab ", "abcde \x00é𝒜", "".join(map(chr, range(0x4E00, 0x4E80)))]
        )
    )
    list_strategy = st.lists(
        st.text(alphabet, min_size=1, max_size=draw(st.sampled_from([6, 40, 90]))),
        min_size=1,
        max_size=8,
    )
    return draw(list_strategy), draw(list_strategy)


@pytest.mark.parametrize("query, column", [(streams.stream_tag_utterances, "sent_at")])
def test_message_tags_match_brute_force(
    spark, tables, ranking, messages, query, column
):
    expected = [
        {
            "utterance_id": row["utterance_id"],
            column: row[column],
            "ngrams": brute_force.expected_tags(row["utterance_text"], ranking),
        }
        for row in messages
    ]
    assert_same_rows(collect_rows(query(spark, tables)), expected)


def leaders_by_phrase(ranking):
    leaders = defaultdict(list)
    for row in brute_force.groups(ranking):
        leaders[row["member"]].append(row["leader"])
    return leaders


def test_multi_block_grouping_bounds_passes_and_materialized_pairs(
    spark, small_tables, no_broadcasts, monkeypatch
):
    ranking = run_sql(small_tables, CHAT_TOP_PHRASES)
    original_walk_blocks = grouping._walk_blocks
    edge_counts = []
    monkeypatch.setattr(
        grouping,
        "_walk_blocks",
        lambda edges, size: edge_counts.append(edges.count())
        or original_walk_blocks(edges, size),
    )
    grouped_df = grouping.group_phrases(
        spark.createDataFrame(ranking), block_size=len(ranking) // 64
    )
    assert_same_rows(collect_rows(grouped_df), brute_force.groups(ranking.to_pylist()))
    n_pairs = len(brute_force.similar_pairs(ranking.to_pylist()))
    assert (
        len(edge_counts) <= 16
        and sum(edge_counts) < n_pairs
        and max(edge_counts) < n_pairs / 2
    )


def test_long_similarity_chain_alternates_leaders_and_members(spark):
    # Use a sliding window over distinct letters so that each phrase is similar only to its two neighbours.
    letters = "".join(map(chr, range(0x4E00, 0x4F00)))
    chain = [f"{letters[start : start + 10]} x" for start in range(0, 180, 3)]
    grouped_rows = collect_rows(
        grouping.group_phrases(make_phrase_table(spark, chain), block_size=13)
    )
    assert {row["leader"] for row in grouped_rows} == set(chain[::2])
    assert_same_rows(
        grouped_rows,
        brute_force.groups([{"phrase": phrase, "n_words": 2} for phrase in chain]),
    )
