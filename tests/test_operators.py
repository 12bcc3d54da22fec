"""Tests for operators on handwritten rows, including fallback paths for inputs that exceed size limits."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, pandas_udf, spark_partition_id

from phrasemill.errors import EmptyCorpusError, InvalidPatternError
from phrasemill.operators import cleaning, stems, wordlists
from phrasemill.operators.clouds import (
    CloudOptions,
    find_groups_without_cloud,
    require_words,
    word_cloud,
)
from phrasemill.operators.fingerprint import fingerprint
from phrasemill.operators.lookup import Lookup
from phrasemill.operators.ranking import (
    with_global_row_number,
    top_k_per_group,
    with_global_lag,
)
from phrasemill.operators.sketches import find_frequent_words
from phrasemill.operators.words import WordRules, to_unicode_pattern, with_segments
from phrasemill.plans import clouds, housekeeping, phrases, terms, words
from phrasemill.plans.inputs_sql import HEADLINES, with_cloud_words, with_phrase_words
from phrasemill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    collect_rows,
    run_sql,
    make_stopwords,
)
from tests.test_queries_against_sql import SQL


def build_cloud(spark, *texts, stop=(), **options):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return word_cloud(
        df,
        "text",
        ["id"],
        make_stopwords(spark, *stop),
        options=CloudOptions(**options),
    )


def get_cloud_counts(spark, *texts, **options):
    return {row.word: row.n for row in build_cloud(spark, *texts, **options).collect()}


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("collocations", [True, False])
def test_plural_merging_requires_single_trailing_s(spark, collocations):
    text = "flo flos floss flosss"
    assert get_cloud_counts(spark, text, collocations=collocations) == {
        "flo": 2,
        "floss": 1,
        "flosss": 1,
    }
    assert get_cloud_counts(
        spark, text, collocations=collocations, merge_plurals=False
    ) == dict.fromkeys(text.split(), 1)


def test_spelling_tiebreak_prefers_first_non_plural(spark):
    assert get_cloud_counts(spark, "CATS dogS", "Cat cat dogs Birds Birds bird") == {
        "Cat": 3,
        "dogS": 2,
        "Bird": 3,
    }


def test_collocation_replaces_component_words(spark):
    texts = [f"w{n}a New York w{n}b" for n in range(20)] + ["new"]
    counts = get_cloud_counts(spark, *texts)
    assert (counts["New York"], counts["New"]) == (20, 1) and "York" not in counts
    assert "New York" not in get_cloud_counts(spark, *texts, collocations=False)


def test_chained_texts_form_bigrams_across_empty_texts(spark):
    texts = [part for n in range(20) for part in (f"w{n}a ice", None, f"cream w{n}b")]
    assert get_cloud_counts(spark, *texts, chain_texts=True)["ice cream"] == 20
    assert "ice cream" not in get_cloud_counts(spark, *texts)


def test_word_rules(spark):
    text = "The's the 14 1's Beautiful beautiful tiny"
    assert get_cloud_counts(spark, text, stop=["the", "BEAUTIFUL"]) == {
        "The": 1,
        "tiny": 1,
    }
    assert get_cloud_counts(
        spark, text, stop=["the"], rules=WordRules(include_numbers=True)
    ).keys() >= {"14", "1"}
    assert get_cloud_counts(spark, text, rules=WordRules(min_length=5)) == {
        "Beautiful": 2
    }
    custom_rules = WordRules(to_unicode_pattern(spark, r"\Q\w\E|[^\W]{2,}"))
    assert get_cloud_counts(spark, "naïve x² a\\w", rules=custom_rules).keys() == {
        "naïve",
        "x²",
        "\\w",
    }


def test_frequencies_are_normalized_by_max_count(spark):
    cloud_df = build_cloud(spark, "Some short text with text", max_words=3).orderBy(
        "place"
    )
    assert [(row.word, row.frequency) for row in cloud_df.collect()] == [
        ("text", 1.0),
        ("short", 0.5),
        ("Some", 0.5),
    ]


def test_require_words_raises_on_empty_cloud(spark):
    with pytest.raises(EmptyCorpusError, match="No word remains"):
        require_words(
            build_cloud(spark, "", None, "the 12", stop=["the"], chain_texts=True)
        )


def test_groups_without_words_are_reported(spark):
    files_df = spark.createDataFrame(
        [(1, "storm"), (2, "the"), (3, None)], "id int, text string"
    )
    clouds_df = word_cloud(
        files_df, "text", ["id"], make_stopwords(spark, "the"), ["id"]
    )
    assert sorted(
        row.id for row in find_groups_without_cloud(files_df, clouds_df, "id").collect()
    ) == [2, 3]


@pytest.mark.parametrize("merge_plurals", [True, False])
def test_per_text_cloud_shuffles_once_and_matches_per_group_cloud(
    spark, odd_tables, merge_plurals
):
    files_df = read_table(spark, odd_tables, "text_files").withColumn(
        "same_id", col("file_id")
    )
    stopwords = make_stopwords(spark, "the")
    options = CloudOptions(merge_plurals=merge_plurals, min_score=10)
    per_text_df = word_cloud(
        files_df, "body", ["file_id"], stopwords, ["file_id"], options
    )
    per_group_df = word_cloud(
        files_df, "body", ["same_id"], stopwords, ["file_id"], options
    )
    assert executed_plan(per_text_df).count("Exchange") == 1
    assert_same_rows(collect_rows(per_text_df), collect_rows(per_group_df))


def test_invalid_pattern_raises_before_reading_tables(spark):
    with pytest.raises(InvalidPatternError, match="Unclosed"):
        words.custom_pattern_counts(spark, "/no/such/folder", pattern=r"[\w")


def test_with_segments_accepts_custom_segmenter(spark):
    segmenter_udf = pandas_udf(lambda texts: texts.str.findall("..?"), "array<string>")
    texts_df = spark.createDataFrame([("山川的话河流水",), (None,)], "body string")
    segmented_df = with_segments(
        texts_df, "body", make_stopwords(spark, "的话"), segmenter_udf
    )
    assert [row.segments for row in segmented_df.collect()] == [["山川", "河流"], []]


def test_fingerprint_depends_only_on_content(spark):
    def fingerprint_rows(*rows):
        schema = "headline_id string, publish_date int, headline_text string"
        return fingerprint(spark.createDataFrame(list(rows), schema))

    a, b = ("a", 1, "x"), ("b", 1, "y")
    assert fingerprint_rows(a, b) == fingerprint_rows(b, a)
    digests = [
        fingerprint_rows(a, b),
        fingerprint_rows(a),
        fingerprint_rows(),
        fingerprint_rows(a, b, b, b),
        fingerprint_rows(a, ("b", 1, "Y")),
        fingerprint_rows(("a", 1, "y"), ("b", 1, "x")),
    ]
    digests += [
        fingerprint_rows(("a1", None, "x")),
        fingerprint_rows(("x", None, None)),
        fingerprint_rows((None, None, "x")),
    ]
    assert len(set(digests)) == len(digests) and {
        len(digest) for digest in digests
    } == {8}


def test_dataset_fingerprint_is_computed_per_scope(spark, odd_tables):
    cleaned_df = spark.createDataFrame(
        run_sql(odd_tables, f"FROM {HEADLINES} ORDER BY headline_text")
    )
    months = {row.publish_month for row in cleaned_df.collect()}
    scopes = {"all": cleaned_df} | {
        str(month): cleaned_df.where(cleaned_df.publish_month == month)
        for month in months
    }
    expected = [(scope, df.count(), fingerprint(df)) for scope, df in scopes.items()]
    assert sorted(
        housekeeping.dataset_fingerprint(spark, odd_tables).collect()
    ) == sorted(expected)


def test_lookup_spreads_skewed_keys_across_partitions(
    spark, no_broadcasts, many_partitions
):
    skewed_df = spark.range(3000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    )
    lookup = Lookup(
        spark.createDataFrame([("hot", 1), ("4", 2)], "key string, value int"), ["key"]
    )
    joined_df = lookup.attach(skewed_df, how="left", value="value").withColumn(
        "task", spark_partition_id()
    )
    rows = joined_df.collect()
    assert Counter(row.value for row in rows) == {1: 1000, 2: 1, None: 1999}
    for key in ("hot", None):
        assert max(Counter(row.task for row in rows if row.key == key).values()) < 400


def test_lookup_spreads_duplicate_rows_across_partitions(
    spark, no_broadcasts, many_partitions
):
    duplicates_df = spark.range(0, 3000, 1, 10).selectExpr(
        "'hot' AS key", "map(1, 2) AS unhashable"
    )
    lookup = Lookup(
        spark.createDataFrame([("hot", 1)], "key string, value int"), ["key"]
    )
    partition_sizes = Counter(
        row[0]
        for row in lookup.attach(duplicates_df, value="value")
        .select(spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) <= 1200


def test_global_order_across_partitions(spark, many_partitions):
    values = random.Random(1).sample(range(10_000), 2500)
    df = spark.createDataFrame(
        [(value, value % 2) for value in values], "value int, parity int"
    )
    sorted_values = sorted(values)
    assert [
        row.value
        for row in with_global_row_number(df, ["value"]).orderBy("place").collect()
    ] == sorted_values
    assert sorted(
        row.place for row in with_global_row_number(df, ["value"]).collect()
    ) == list(range(1, 2501))
    lagged_df = with_global_lag(df, ["value"], "value", "before").orderBy("value")
    assert [row.before for row in lagged_df.collect()] == [None, *sorted_values[:-1]]
    for k in (3, 1100):
        top_rows = top_k_per_group(df, ["value"], k).collect()
        assert sorted((row.place, row.value) for row in top_rows) == list(
            enumerate(sorted_values[:k], 1)
        )
        top_odd_df = (
            top_k_per_group(df, ["value"], k, ["parity"])
            .where("parity = 1")
            .orderBy("place")
        )
        assert [row.value for row in top_odd_df.collect()] == [
            value for value in sorted_values if value % 2
        ][:k]


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("group", col("id") % 3), [desc("id")], 5, ["group"]
    )
    assert "row_number(), 5, Partial" in executed_plan(top_df)


@pytest.mark.parametrize(
    "query",
    [
        clouds.speaker_emoji_clouds,
        words.headline_collocations,
        words.pairs_across_headlines,
        phrases.monthly_top_phrases,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_without_broadcasts(
    spark, odd_tables, no_broadcasts, many_partitions, query
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, SQL[query])


@pytest.mark.parametrize(
    "query",
    [words.cloud_words, terms.stem_to_word, housekeeping.replace_literals],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_when_word_lists_exceed_size_limits(
    spark, odd_tables, monkeypatch, query
):
    monkeypatch.setattr(wordlists, "MAX_INLINE_WORDS", 2)
    monkeypatch.setattr(stems, "MAX_BROADCAST_FORMS", 2)
    monkeypatch.setattr(cleaning, "RULES_PER_PASS", 2)
    assert_matches_sql(query(spark, odd_tables), odd_tables, SQL[query])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_vocabulary_estimates(spark, request, tables):
    tables = request.getfixturevalue(tables)
    tokenized_sql = with_phrase_words(HEADLINES, "headline_text")
    texts = run_sql(
        tables, f"SELECT publish_month::VARCHAR AS month, words FROM {tokenized_sql}"
    )
    estimates = collect_rows(phrases.approx_vocabulary_size(spark, tables))
    assert sorted(row["scope"] for row in estimates) == sorted(
        {"all", *texts["month"].to_pylist()}
    )
    for row in estimates:
        token_lists = [
            text["words"]
            for text in texts.to_pylist()
            if row["scope"] in ("all", text["month"])
        ]
        assert (row["n_headlines"], row["n_words"]) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        for size, unit in enumerate(["words", "bigrams", "trigrams"], 1):
            exact_count = len(
                {
                    tuple(tokens[i : i + size])
                    for tokens in token_lists
                    for i in range(len(tokens) - size + 1)
                }
            )
            assert abs(row[f"distinct_{unit}"] - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_frequent_word_estimates(spark, request, tables):
    tables = request.getfixturevalue(tables)
    tokenized_sql = with_cloud_words("headlines", "headline_text")
    tokens = run_sql(
        tables, f"SELECT lower(unnest(words)) AS word FROM {tokenized_sql}"
    )
    exact_counts = Counter(tokens["word"].to_pylist())
    total = tokens.num_rows
    estimates = collect_rows(words.approx_top_words(spark, tables))
    assert {row["word"] for row in estimates} >= {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in estimates:
        assert (
            row["total_words"] == total
            and abs(row["n"] - exact_counts[row["word"]])
            <= 0.0005 * total
            <= exact_counts[row["word"]]
        )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, many_partitions):
    word_expr = "CASE WHEN id % 1000 = 0 THEN 'Just' WHEN id % 2100 = 1 THEN 'below' ELSE string(id) END"
    texts_df = spark.range(0, 300_000, 1, 2).selectExpr(f"array({word_expr}) AS words")
    [row] = find_frequent_words(texts_df).collect()
    assert (row.word, row.total_words) == ("just", 300_000) and abs(row.n - 300) <= 150
    assert find_frequent_words(texts_df.where("id < 0")).collect() == []
