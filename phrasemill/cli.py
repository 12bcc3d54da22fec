"""The command line: ``python -m phrasemill <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from phrasemill import __version__
from phrasemill.errors import (
    EmptyCorpusError,
    InvalidPatternError,
    MissingSourceError,
    SettingsChangedError,
)
from phrasemill.functions.tokens import EMOJI_PATTERN, WORD_PATTERN
from phrasemill.jobs.analysis import STAGES, WordLists, run_analysis, tag_phrases
from phrasemill.jobs.file_clouds import write_file_clouds
from phrasemill.jobs.text_folders import label_folder, write_folder_cloud
from phrasemill.operators.clouds import MAX_WORDS, CloudOptions
from phrasemill.operators.topics import MODEL_INPUTS, TopicSettings
from phrasemill.operators.wordlists import Stopwords
from phrasemill.operators.words import WordRules, to_unicode_pattern
from phrasemill.plans import (
    analysis,
    clouds,
    housekeeping,
    ingest,
    matching,
    phrases,
    streams,
    terms,
    topics,
    words,
)
from phrasemill.session import build_session
from phrasemill.sources.folders import FILE_TYPES, read_folder, write_folder
from phrasemill.sources.text_files import read_word_list

QUERIES = {
    name: function
    for module in (
        analysis,
        clouds,
        housekeeping,
        ingest,
        matching,
        phrases,
        streams,
        terms,
        topics,
        words,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_PREVIEW_ROWS = 10

_TOPIC_OPTIONS = {
    "n_topics": "number of topics",
    "min_share": "share of a text that a topic must exceed",
    "terms_per_topic": "number of a topic's heaviest terms that its label is made from",
    "min_df": "least number of texts that a term must be in",
    "max_share": "largest share of the texts that a term may be in",
    "max_terms": "largest size of the dictionary",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors in the input end it with a one-line message."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("phrasemill").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(args.local), args)
    except (
        EmptyCorpusError,
        InvalidPatternError,
        MissingSourceError,
        SettingsChangedError,
    ) as error:
        raise SystemExit(f"phrasemill: {error}") from None


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the headline feed into the day's snapshot and run the analyses that are not yet stored."""
    lists = _load_word_lists(spark, args)
    settings = _build_topic_settings(args)
    run_analysis(
        spark, args.source, lists, args.output, args.run_date, args.stages, settings
    )


def _label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a topic model on the text column of a folder and label every row, unless the data is unchanged."""
    lists = _load_word_lists(spark, args)
    settings = _build_topic_settings(args)
    result = label_folder(
        spark, args.source, args.format, args.text_column, lists, args.output, settings
    )
    result.rows.show(_PREVIEW_ROWS, truncate=60)


def _tag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the phrases in the text column of a folder, and add to each row those it resembles."""
    texts = read_folder(spark, args.source, args.format)
    _write_or_show(
        tag_phrases(texts, args.text_column, _load_word_lists(spark, args)), args
    )


def _cloud(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a word-cloud table for a text file, for each file of a folder, or for the text column of a folder."""
    rules = WordRules(
        to_unicode_pattern(spark, args.pattern),
        args.include_numbers,
        args.min_word_length,
    )
    options = CloudOptions(rules, args.max_words, args.merge_plurals, args.collocations)
    if args.text_column:
        stopwords = Stopwords(read_word_list(spark, args.stopwords))
        cloud = write_folder_cloud(
            spark,
            args.source,
            args.format,
            args.text_column,
            stopwords,
            args.output,
            options,
        )
    else:
        cloud = write_file_clouds(
            spark, args.source, args.stopwords, args.output, options
        )
    cloud.show(_PREVIEW_ROWS)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.source), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_folder(result, args.output, args.format)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


def _build_topic_settings(args: argparse.Namespace) -> TopicSettings:
    return TopicSettings(
        args.model, **{name: getattr(args, name) for name in _TOPIC_OPTIONS}
    )


def _load_word_lists(spark: SparkSession, args: argparse.Namespace) -> WordLists:
    if args.word_lists:
        return WordLists.from_tables(spark, args.word_lists)
    every_list = explode(lit(["topic", "ngram", "cloud"]))
    return WordLists(
        read_word_list(spark, args.stopwords).withColumn("list_name", every_list)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="phrasemill", description="Text analytics on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not the submitted master",
    )
    commands = parser.add_subparsers(required=True)

    def add(command, source_help: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__[1:], help=command.__doc__, description=command.__doc__
        )
        own.add_argument("--source", required=True, help=source_help)
        own.set_defaults(command=command)
        return own

    analyse = add(_analyse, "folder of *.csv feed files")
    cloud = add(_cloud, "UTF-8 text file, or folder of them")
    label = add(_label, "folder of CSV or Parquet files")
    tag = add(_tag, "folder of CSV or Parquet files")
    query = add(_query, "folder of <table>.parquet inputs")

    for own in (analyse, cloud, label):
        own.add_argument("--output", required=True, help="folder for the results")
    for own in (tag, query):
        own.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
    for own in (cloud, label, tag, query):
        own.add_argument("--format", choices=FILE_TYPES, default="parquet")
    for own in (analyse, cloud, label, tag):
        own.add_argument(
            "--stopwords",
            metavar="FILE",
            help="one word per line (default: Spark's English list)",
        )
    for own in (analyse, label, tag):
        own.add_argument(
            "--word-lists",
            metavar="FOLDER",
            help="use the tables stopword_lists and verb_forms instead",
        )
    for own in (analyse, label):
        own.add_argument("--model", choices=MODEL_INPUTS, default=TopicSettings.kind)
        for name, meaning in _TOPIC_OPTIONS.items():
            default = getattr(TopicSettings, name)
            own.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help=meaning,
            )
    for own in (label, tag):
        own.add_argument("--text-column", required=True)

    analyse.add_argument("--stages", nargs="+", choices=STAGES, default=["all"])
    analyse.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        metavar="YYYY-MM-DD",
    )
    cloud.add_argument(
        "--text-column",
        help="read the source as a table in --format, and count this column",
    )
    cloud.add_argument(
        "--pattern", default=WORD_PATTERN, help="regular expression of a word"
    )
    cloud.add_argument(
        "--emoji",
        dest="pattern",
        action="store_const",
        const=EMOJI_PATTERN,
        help="count emoji too",
    )
    cloud.add_argument("--max-words", type=int, default=MAX_WORDS)
    cloud.add_argument("--min-word-length", type=int, default=0)
    cloud.add_argument("--include-numbers", action="store_true")
    cloud.add_argument(
        "--collocations", action=argparse.BooleanOptionalAction, default=True
    )
    cloud.add_argument(
        "--merge-plurals", action=argparse.BooleanOptionalAction, default=True
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    return parser
