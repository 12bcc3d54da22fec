"""End-to-end CLI tests, from raw input files to persisted results."""

import json
import logging

import pytest

from phrasemill.cli import main

# Synthetic headlines covering two topics.
TEXTS = [
    "storm floods river town",
    "river town storm warning",
    "judge grants jury bail",
    "jury trial judge bail",
]


@pytest.fixture
def feed(tmp_path):
    lines = [f"20240101,{TEXTS[i % 4]},{i:03d}" for i in range(80)]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "day.csv").write_text(
        "\n".join(["publish_date,headline_text,headline_id", *lines])
    )
    return tmp_path / "feed"


def run(*args):
    main([str(arg) for arg in args])


def test_analyse_logs_outputs_and_ingests_once_per_run_date(
    spark, feed, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "phrasemill")
    for source in (feed, tmp_path / "gone"):
        options = ["--run-date", "2024-01-02", "--stages", "clean"]
        run("analyse", "--source", source, "--output", tmp_path / "out", *options)
    assert [message.split(" in ")[0] for message in caplog.messages] == [
        "clean: computed",
        "clean: reused",
    ]
    assert spark.read.parquet(caplog.messages[-1].split(" at ")[1]).count() == 80


def test_missing_source_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="source folder does not exist"):
        run("analyse", "--source", tmp_path / "gone", "--output", tmp_path / "out")


def test_cloud_builds_word_clouds_from_directory(spark, tmp_path):
    (tmp_path / "texts").mkdir()
    for name, body in {
        "a 1.txt": "Cats cat 14 the :)",
        "empty+.txt": "",
        "stop.txt": "The",
    }.items():
        (tmp_path / "texts" / name).write_text(body)
    (tmp_path / "stop").write_text("the\r\n")
    options = [
        "--stopwords",
        tmp_path / "stop",
        "--include-numbers",
        "--emoji",
        "--no-collocations",
    ]
    run("cloud", "--source", tmp_path / "texts", "--output", tmp_path / "out", *options)
    clouds_df, report_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("clouds", "without-words")
    )
    assert {
        row.word: row.n for row in clouds_df.filter("file_name = 'a 1.txt'").collect()
    } == {"cat": 2, "14": 1, ":)": 1}
    assert sorted(row.file_name for row in report_df.collect()) == [
        "empty+.txt",
        "stop.txt",
    ]


def test_named_query_prints_first_rows(spark, small_tables, capsys):
    run("query", "yearly_headline_means", "--source", small_tables)
    assert "mean_words" in capsys.readouterr().out
