"""Tests that the kernels run in Python workers match their reference definitions."""

import os
import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phrasemill.llm.kernels import buckets, edits, fm_index, minhash
from phrasemill.llm.kernels.encoders import HuggingFaceEncoder
from phrasemill.llm.kernels.forest import label_nodes
from phrasemill.llm.kernels.lines import (
    PrefixFilter,
    find_shared_buckets_in_range,
    sketch_lines,
)
from phrasemill.llm.kernels.words import (
    ALNUM_BYTE_TABLE,
    WHITESPACE_BYTE_TABLE,
    TokenisedBatch,
    mix64,
)
from tests.llm import brute_force

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("abAB19 \n\t.'\x00\x1c\x85É漢😀", max_size=30),
    min_size=1,
    max_size=6,
)


@hypothesis_settings
@given(texts)
def test_tokenises_sliced_batch(batch):
    for byte_table, tokenise in [
        (WHITESPACE_BYTE_TABLE, brute_force.spaced_words),
        (ALNUM_BYTE_TABLE, brute_force.bare_words),
    ]:
        words = TokenisedBatch(pa.array(["skipped", *batch])[1:], byte_table)
        expected = [tokenise(brute_force.lower(text)) for text in batch]
        strings = words.strings().to_pylist()
        hashes = words.hashes().tolist()
        assert strings == sum(expected, []) and words.counts.tolist() == list(
            map(len, expected)
        )
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@hypothesis_settings
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    text = [*text, 4]
    suffix_array = fm_index.build_suffix_array(np.array([*text, 0]))
    assert suffix_array.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])
    index = fm_index.FMIndex(np.array(text, np.int32))
    [start], [end] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, end)).tolist()) == expected


@pytest.mark.parametrize("union_size", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(union_size):
    hasher = minhash.OnePermutationHasher(384)
    matches = []
    for trial in range(200):
        union = mix64(
            np.arange(union_size, dtype=np.uint64) + np.uint64(trial * union_size)
        )
        full_set = np.sort(union)
        subset = np.sort(union[: union_size * 3 // 4])
        matches.append(hasher.signature(full_set) == hasher.signature(subset))
    assert np.mean(matches) == pytest.approx(0.75, abs=0.01)
    assert np.reshape(matches, (200, 64, 6)).all(axis=2).any(axis=1).all()


def line_buckets(lines, min_percent=80):
    """Return the set of buckets each line shares with other lines."""
    prefix_filter = PrefixFilter(pa.array(lines[::3]), min_percent, True)
    packed = pa.Table.from_batches(
        prefix_filter.pack_by_range([pa.record_batch({"line": lines})], n_ranges=3)
    )
    tags = sketch_lines(pa.array(lines), True).field("tag").to_pylist()
    ranges = packed["range"].to_numpy()
    buckets_by_tag = {tag: set() for tag in tags}
    for range_id in set(ranges):
        for row in find_shared_buckets_in_range(
            packed.filter(ranges == range_id), min_percent
        ).to_pylist():
            buckets_by_tag[row["tag"]].add(row["bucket"])
    return [buckets_by_tag[tag] for tag in tags]


@pytest.mark.parametrize("few_edits", [0, 20], ids=["arrays", "loops"])
@hypothesis_settings
@given(one=st.text("abc", max_size=12), other=st.text("abc", max_size=12))
def test_bounded_edit_distance(few_edits, one, other):
    distance = brute_force.edit_distance(one, other)
    with patch.object(edits, "_FEW_EDITS", few_edits):
        assert [
            edits.is_within_edit_distance(one, other, limit) for limit in range(14)
        ] == [distance <= n for n in range(14)]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([-(2**63), -5, -1, 0, 7, 2**62, 2**63 - 1]), min_size=1
        ),
        min_size=1,
    )
)
def test_buckets_are_counted_across_batches_and_ranges(bucket_lists):
    batches = (
        pa.record_batch({"buckets": [bucket_ids]}) for bucket_ids in bucket_lists
    )
    packed = pa.Table.from_batches(buckets.pack_by_range(batches, n_ranges=3))
    ranges = packed["range"].to_numpy()
    actual = [
        row
        for i in set(ranges)
        for row in buckets.repeated_in_range(packed.filter(ranges == i)).to_pylist()
    ]
    expected = [
        (bucket, count)
        for bucket, count in Counter(sum(bucket_lists, [])).items()
        if count > 1
    ]
    assert sorted((row["bucket"], row["count"]) for row in actual) == sorted(expected)


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_nodes_are_labelled_with_min_id_in_component(edges):
    [labels] = label_nodes(
        [pa.record_batch(list(zip(*edges)), names=["node", "other"])]
    )
    components = brute_force.groups(31, edges)
    assert dict(zip(*labels.to_pydict().values())) == {
        node: min(components[node]) for edge in edges for node in edge
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_from_distinct_words_match_full_text_encoding(name):
    content = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    encoder = HuggingFaceEncoder(content)
    tokenizer = Tokenizer.from_buffer(content)
    fragments = st.sampled_from(
        [
            " ",
            " ",
            "\n",
            "\u00a0",
            "\x1f",
            "the",
            "'",
            "ll",
            "é",
            "😀",
            "42",
            ".",
            "<|endoftext|>",
        ]
    )

    @hypothesis_settings
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5)
    )
    def assert_token_counts_match(batch):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in batch
        ]
        assert encoder.count(pa.array(batch)).to_pylist() == expected

    assert_token_counts_match()
