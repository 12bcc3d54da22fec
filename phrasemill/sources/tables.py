"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.errors import MissingSourceError
from phrasemill.sources import filesystem

SCHEMAS = {
    "headlines": "headline_id string, publish_date int, headline_text string, received_at timestamp",
    "feed_lines": "file_name string, line_no int, line_text string",
    "utterances": "utterance_id bigint, chat_id bigint, speaker string, sent_at timestamp, utterance_text string",
    "text_files": "file_id bigint, file_name string, kind string, body string",
    "word_weights": "list_id bigint, word string, weight double",
    "stopword_lists": "list_name string, entry string",
    "verb_forms": "form string, lemma string",
    "word_groups": "group_no bigint, color string, words array<string>",
    "replace_rules": "rule_no bigint, old_text string, new_text string",
    "documents": "doc_id bigint, text string, lang string",
    "conversations": "conv_id bigint, text string",
}

# Below this many bytes per core, Spark scans or shuffles a table with fewer tasks than cores.
MIN_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    filesystem.require_path(spark, _path(data_dir, name), f"table '{name}'")
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_table_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    filesystem.require_path(spark, _path(data_dir, name), f"table '{name}'")
    return spark.read.parquet(_path(data_dir, name))


def require_column(rows: DataFrame, name: str, source: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``MissingSourceError`` if column ``name`` is missing."""
    if name not in rows.columns:
        raise MissingSourceError(
            f"The {source} has no column {name!r}; it has {', '.join(rows.columns)}"
        )
    return rows


def repartition_if_small(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a small table across all cores to parallelize tokenization. Large tables are returned unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        filesystem.size_in_bytes(rows.sparkSession, _path(data_dir, name))
        < parallelism * MIN_BYTES_PER_CORE
    )
    return rows.repartition(parallelism) if is_small else rows


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
