"""Tests that near-duplicate clustering finds complete clusters without comparing all pairs within a cluster."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from phrasemill.llm import stars
from phrasemill.llm.components import connected_components
from phrasemill.llm.kernels.edits import is_within_edit_distance
from phrasemill.llm.kernels.line_tiles import PackedLines
from phrasemill.llm.near_duplicates import group_near_duplicates
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each round of star comparisons."""
    pair_counts = []
    original_materialize = stars.materialize

    def materialize_and_count(df, label):
        materialized_df = original_materialize(df, label)
        if label == "pairs":
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(stars, "materialize", materialize_and_count)
    return pair_counts


def assert_groups_match_brute_force(docs_df):
    rows = collect_rows(group_near_duplicates(docs_df))
    assert_same_rows(rows, list(brute_force.near_duplicates(collect_rows(docs_df))))
    return rows


def test_connected_components_converges_on_long_paths_and_large_stars(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((300, leaf) for leaf in range(301, 500)),
        (500, 501),
        (501, 500),
        (502, 502),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), max_task_edges=40
        ).collect()
    )
    assert sorted(labels) == list(range(503)) and len(set(labels.values())) == 4
    assert all(labels[src] == labels[dst] for src, dst in edges)


def test_packed_lines_computes_exact_edit_distances():
    rng = random.Random(0)
    lines = [rng.choices("abc", k=rng.randint(1, 20)) for _ in range(40)]
    for left in lines:
        for right, distance in zip(lines, PackedLines(lines).distances(left).tolist()):
            assert is_within_edit_distance(
                left, right, distance
            ) and not is_within_edit_distance(left, right, distance - 1)
