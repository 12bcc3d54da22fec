"""Tests that topic queries recover the ground-truth subjects of synthetic texts, including unseen texts."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from phrasemill.plans import streams, topics
from tests.odd_tables import EDGE_CASE_TEXTS, write_tables
from tests.support import collect_rows

N_SUBJECTS, N_TEXTS = 4, 1200

# Synthetic words that stemming leaves unchanged. The first letter identifies the subject.
WORDS = [
    [
        f"{initial}{vowel}{suffix}"
        for vowel in "aou"
        for suffix in ("rk", "mp", "sk", "ft")
    ]
    for initial in "bdfk"
]


def subject_of(text):
    return "bdfk".index(text[0])


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write tables in which text n, its month and its chat have subject n % 4. Edge-case rows have negative IDs."""
    rng = random.Random(5)
    now = datetime(2024, 1, 1, tzinfo=UTC)

    def generate_texts(n_words):
        regular_rows = [
            (n, " ".join(rng.sample(WORDS[n % N_SUBJECTS], n_words)))
            for n in range(N_TEXTS)
        ]
        return (
            regular_rows
            + regular_rows[:50]
            + [(-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
        )

    data_dir = str(tmp_path_factory.mktemp("planted"))
    headlines = [
        (str(n), 20240101 + 100 * (n % N_SUBJECTS), text, now)
        for n, text in generate_texts(5)
    ]
    utterances = [
        (n, n % 200 if n >= 0 else -1, None, now, text) for n, text in generate_texts(4)
    ]
    write_tables(
        data_dir,
        {"headlines": [*headlines, (None, None, None, now)], "utterances": utterances},
    )
    return data_dir


@pytest.mark.parametrize(
    "query, id_col",
    [
        (topics.label_chat_topics, "chat_id"),
        (topics.score_unseen_utterances, "utterance_id"),
        (streams.stream_topic_labels, "utterance_id"),
    ],
)
def test_labels_match_ground_truth_subject(spark, planted, query, id_col):
    rows = collect_rows(query(spark, planted))
    labels_by_id = {int(row[id_col]): row["labels"] for row in rows}
    assert len(labels_by_id) == len(rows)
    assert (
        fraction_true(
            bool(labels) and subject_of(labels[0]) == n % N_SUBJECTS
            for n, labels in labels_by_id.items()
            if n >= 0
        )
        >= 0.9
    )
    assert {len(labels) for n, labels in labels_by_id.items() if n < 0} == {0}


def test_topic_mixtures_separate_subjects(spark, planted):
    rows = collect_rows(topics.topic_mixtures(spark, planted))
    topic_subject_counts = Counter(
        (row["topics"][0], int(row["headline_id"]) % N_SUBJECTS)
        for row in rows
        if row["topics"]
    )
    assert (
        sum(
            max(topic_subject_counts[topic, subject] for subject in range(N_SUBJECTS))
            for topic in range(10)
        )
        >= 0.9 * N_TEXTS
    )
    assert {
        (row["n_terms"], *row["shares"]) for row in rows if row["headline_id"][0] == "-"
    } == {(0, *[0.1] * 10)}


@pytest.mark.parametrize("query", [topics.topic_model_tfidf, topics.topic_model_counts])
def test_each_subject_has_dedicated_topic(spark, planted, query):
    weights = Counter()
    for row in collect_rows(query(spark, planted)):
        weights[row["topic"], subject_of(row["term"])] += row["weight"]
    assert {
        subject for (_, subject), weight in weights.items() if weight >= 0.9
    } == set(range(N_SUBJECTS))


def test_large_topics_are_pure_in_both_models(spark, planted):
    headlines_in_pure_topics = Counter()
    for row in collect_rows(topics.compare_topic_models(spark, planted)):
        headlines_in_pure_topics[row["model"]] += row["n_headlines"] * (
            len(set(map(subject_of, row["terms"]))) == 1
        )
    assert (
        headlines_in_pure_topics.keys() == {"lda", "lda_tfidf"}
        and min(headlines_in_pure_topics.values()) >= 0.9 * N_TEXTS
    )


def test_monthly_topic_shares_match_ground_truth_subject(spark, planted):
    subject_share_by_month = Counter()
    for row in collect_rows(topics.monthly_topic_shares(spark, planted)):
        subject_share_by_month[row["publish_month"]] += row["mean_share"] * (
            subject_of(row["label"]) == row["publish_month"] - 202401
        )
    # For a five-word text, the prior alone spreads 1/6 of the probability mass across all topics.
    assert (
        len(subject_share_by_month) == N_SUBJECTS
        and min(subject_share_by_month.values()) >= 0.8
    )


@pytest.mark.parametrize(
    "query, column",
    [(topics.topic_examples, "headline_text"), (topics.topic_key_phrases, "phrase")],
)
def test_examples_and_key_phrases_match_topic_label(spark, planted, query, column):
    rows = collect_rows(query(spark, planted))
    assert {subject_of(row[column]) for row in rows} == set(range(N_SUBJECTS))
    assert (
        fraction_true(
            subject_of(row[column]) == subject_of(row["label"]) for row in rows
        )
        >= 0.9
    )
