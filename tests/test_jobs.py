"""Tests for job idempotency and recovery: complete outputs are reused; partial ones are recomputed and never read."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from phrasemill.errors import SettingsChangedError
from phrasemill.jobs.analysis import (
    HeadlineAnalysis,
    WordLists,
    label_topics,
    run_analysis,
)
from phrasemill.jobs.upsert import HeadlineTable
from phrasemill.operators.fingerprint import fingerprint
from phrasemill.operators.topics import TopicSettings
from phrasemill.plans import analysis_sql, housekeeping_sql, inputs
from phrasemill.sources import outputs
from phrasemill.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

DAY = date(2024, 3, 2)


@pytest.fixture
def deliveries(spark, odd_tables):
    return read_table(spark, odd_tables, "headlines")


def make_failing_deliveries(deliveries):
    """Return a copy of ``deliveries`` that raises an error when evaluated."""
    return deliveries.withColumn(
        "publish_date", expr("if(headline_id = 'hot', raise_error('stopped'), 1)")
    )


def get_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*")}


def test_interrupted_write_leaves_no_files(spark, tmp_path):
    def write_then_fail(target):
        spark.range(3).write.parquet(target)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        outputs.write_once(spark, str(tmp_path / "result"), write_then_fail)
    assert not get_file_mtimes(tmp_path)
    assert outputs.write_once(
        spark, str(tmp_path / "result"), spark.range(5).write.parquet
    )
    assert [path.name for path in tmp_path.iterdir()] == ["result"]
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_failed_or_repeated_upsert_leaves_headlines_unchanged(
    spark, odd_tables, deliveries, tmp_path
):
    table = HeadlineTable(spark, str(tmp_path))
    table.upsert(deliveries)
    rows_before = collect_rows(table.read())
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(make_failing_deliveries(deliveries))
    assert_same_rows(collect_rows(table.read()), rows_before)
    table.upsert(deliveries.filter("received_at < '2024-02-01'"))
    assert {row.outcome for row in table.read().collect()} == {"kept", "resent"}
    assert_matches_sql(
        table.read().drop("outcome"), odd_tables, housekeeping_sql.CLEANED_HEADLINES
    )


def test_failed_run_resumes_from_incomplete_stage(
    spark, odd_tables, deliveries, tmp_path, monkeypatch
):
    def run():
        word_lists = WordLists.from_tables(spark, odd_tables)
        return run_analysis(
            spark, deliveries, word_lists, str(tmp_path), DAY, ["cloud"]
        )[1]

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            HeadlineAnalysis,
            "word_table",
            lambda self: make_failing_deliveries(deliveries),
        )
        run()
    mtimes_before = get_file_mtimes(tmp_path / "snapshots") | get_file_mtimes(
        tmp_path / "topics"
    )
    monkeypatch.setattr(
        HeadlineAnalysis, "topic_labels", lambda self: pytest.fail("fitted again")
    )
    results = run()
    actions = [(result.stage, result.action) for result in results]
    assert actions == [("clean", "reused"), ("topics", "reused"), ("cloud", "computed")]
    assert (
        get_file_mtimes(tmp_path / "snapshots") | get_file_mtimes(tmp_path / "topics")
        == mtimes_before
    )
    assert_matches_sql(results[-1].rows, odd_tables, analysis_sql.HEADLINE_CLOUD)


def test_analysis_recomputes_only_when_data_changes(spark, odd_tables, tmp_path):
    cleaned_df = inputs.headlines(spark, odd_tables)
    word_lists = WordLists.from_tables(spark, odd_tables)
    edited_df = cleaned_df.withColumn(
        "headline_text",
        expr("if(headline_id = 'hot', headline_text || '!', headline_text)"),
    )
    versions = [cleaned_df, cleaned_df.repartition(3), edited_df, cleaned_df]
    results = [
        HeadlineAnalysis(df, word_lists, str(tmp_path)).run("cloud") for df in versions
    ]
    assert [result.computed for result in results] == [True, False, True, False]
    assert len({result.path for result in results}) == 2

    assert (
        not HeadlineAnalysis(
            cleaned_df, word_lists, str(tmp_path), TopicSettings("lda", 3)
        )
        .run("cloud")
        .computed
    )
    with pytest.raises(SettingsChangedError, match="other settings or word lists"):
        HeadlineAnalysis(
            cleaned_df, WordLists(word_lists.stopword_lists.limit(0)), str(tmp_path)
        ).run("cloud")


def test_label_topics_preserves_columns_that_collide_with_internal_names(
    spark, odd_tables
):
    columns = [
        "shares",
        "topics",
        "counts",
        "weights",
        "tokens",
        "n_terms",
        "row",
        "a.b",
    ]
    df = spark.range(40).selectExpr(
        "if(id < 20, 'storm flood', 'court judge') AS text", "0 AS labels"
    )
    df = df.select("*", *(lit(name).alias(name) for name in columns))
    rows = collect_rows(
        label_topics(
            df,
            "text",
            WordLists.from_tables(spark, odd_tables),
            TopicSettings(n_topics=2),
        )
    )
    assert list(rows[0]) == ["text", *columns, "stems", "labels"]
    assert all(
        row["labels"] and [row[name] for name in columns] == columns for row in rows
    )


def test_unknown_stages_are_rejected(spark, deliveries, tmp_path):
    with pytest.raises(ValueError, match="Choose one or more stages"):
        run_analysis(spark, deliveries, None, str(tmp_path), DAY, ["clouds"])
