"""Tests for quality thresholds derived from per-group quartiles and for link-based site reputation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from phrasemill.llm import queries
from phrasemill.llm.quality import (
    BUCKET_RATIO,
    QualitySettings,
    Signal,
    derive_limits,
    sketch_signals,
)
from phrasemill.llm.url_filter import (
    PropagationSettings,
    classify_urls,
    propagate_trust,
)
from tests.support import collect_rows


def test_merged_sketches_approximate_quartiles_of_combined_data(spark):
    values = np.random.default_rng(0).lognormal(size=2_000)
    settings = QualitySettings(
        (), [Signal("x", "x", min_spread=0.0, has_lower_limit=True)], fence=0.0
    )
    split_dfs = (
        spark.createDataFrame(pa.table({"x": part}))
        for part in (values[values < 2], values[values >= 2])
    )
    counts_dfs = (
        part.selectExpr("x", "1 AS n_words", "array('') AS group") for part in split_dfs
    )
    low_sketch_df, high_sketch_df = (
        sketch_signals(part, settings.signals) for part in counts_dfs
    )
    [row] = collect_rows(derive_limits(low_sketch_df.union(high_sketch_df), settings))
    ratios = list(row["limits"]["x"].values()) / np.quantile(
        values, [0.25, 0.75], method="inverted_cdf"
    )
    assert row["size"] == len(values) and all(
        1 <= ratio <= BUCKET_RATIO for ratio in ratios
    )


def test_adaptive_rules_match_held_out_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    rows = collect_rows(
        queries.quality_verdicts(spark, medium_tables)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row["kept"] == quality for row in rows if row["quality"] == quality]
            )
            >= 0.99
        )


def test_scores_solve_the_pagerank_equations(spark, no_broadcasts):
    rng, n = random.Random(0), 30
    edges = sorted(
        {tuple(rng.sample(range(n), 2)) for _ in range(60)}
        | {(site, 0) for site in range(1, 20)}
    )
    seeds = np.zeros((n, 2))
    seeds[[1, 2], 0], seeds[[0, 2], 1] = (1, 0.5), (1, 0.25)
    adjacency = np.zeros((n, n))
    adjacency[*zip(*edges)] = 1
    expected = [
        np.linalg.solve(
            np.eye(n)
            - 0.4 * (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T,
            0.6 * seed,
        )
        for matrix, seed in zip((adjacency, adjacency.T), seeds.T)
    ]
    scores_df = propagate_trust(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["origin", "site"])),
        spark.createDataFrame(
            pa.table({"site": range(n), "trust": seeds[:, 0], "distrust": seeds[:, 1]})
        ),
        PropagationSettings(damping=0.4),
    )
    actual = np.zeros((2, n))
    for row in scores_df.collect():
        actual[:, row.site] = row.trust, row.distrust
    assert actual == pytest.approx(np.array(expected), abs=1e-3)


def test_sites_are_classified_by_outbound_links(spark):
    def make_page(url, *targets):
        return url, "".join(
            f'<A class="x" HREF="{target}">link</a>' for target in targets
        )

    cases = {
        make_page("http://good.example/", "//friend.example/", "/relative"): "allow",
        make_page(
            "http://friend.example/",
            "https://www.spam.example/",
            "http://good.example/",
        ): "allow",
        make_page("http://farm.example/", "https://casino.example/win"): "block",
        make_page("http://me@FARM.example:8080/other"): "block",
        make_page("http://farm.example/about"): "allow",
        **{make_page(f"http://farm.example/{i}"): "block" for i in range(7)},
        make_page("http://feeder.example/", "http://farm.example/"): "block",
        make_page("http://www.spam.example/", "http://victim.example/"): "block",
        make_page("http://victim.example/"): "allow",
        make_page("http://tie.example/"): "block",
        **{
            make_page(f"http://crowd{i}.example/", "https://www.spam.example/"): "allow"
            for i in range(20)
        },
    }
    rules = [
        ("good.example", "/", "allow"),
        ("farm.example", "/about", "allow"),
        ("tie.example", "/", "allow"),
    ]
    rules += [
        (host, "/", "block")
        for host in ("spam.example", "Casino.example", "tie.example", None)
    ]
    classified_df = classify_urls(
        spark.createDataFrame(list(cases), "url string, html string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        PropagationSettings(damping=0.5, tolerance=0.01, min_distrust=0.02),
    )
    assert {
        (row.url, row.html): row.verdict for row in classified_df.collect()
    } == cases


def test_small_distrust_scores_accumulate_at_hub(spark):
    doorway_urls = [f"http://door{i}.example/" for i in range(200)]
    pages = [(url, '<a href="http://spam.example/">link</a>') for url in doorway_urls]
    pages.append(
        (
            "http://hub.example/",
            "".join(f'<a href="{url}">link</a>' for url in doorway_urls),
        )
    )
    classified_df = classify_urls(
        spark.createDataFrame(pages, "url string, html string"),
        spark.createDataFrame(
            [("spam.example", "/", "block")], "host string, path string, verdict string"
        ),
    )
    hub = classified_df.filter("host = 'hub.example'").first()
    assert (hub.verdict, hub.distrust) == ("block", pytest.approx(0.15 * 0.85**2))
