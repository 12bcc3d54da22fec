"""Build one word cloud per text file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.clouds import (
    CloudOptions,
    find_groups_without_cloud,
    word_cloud,
)
from phrasemill.operators.wordlists import Stopwords
from phrasemill.sources.scratch import materialize_to_parquet
from phrasemill.sources.text_files import list_files, read_whole_files, read_word_list

log = logging.getLogger(__name__)


def write_file_clouds(
    spark: SparkSession,
    source: DataFrame | str,
    stopword_file: str | None,
    output_dir: str,
    options: CloudOptions = CloudOptions(),
) -> DataFrame:
    """Write and return one word cloud per file.

    ``source`` is either a DataFrame with ``file_id`` and ``body`` columns or a folder of UTF-8 files, keyed by name.
    """
    if isinstance(source, str):
        key_col = "file_name"
        files = read_whole_files(spark, source)
        all_keys = list_files(spark, source)
    else:
        key_col = "file_id"
        files = source
        all_keys = source
    clouds = word_cloud(
        files,
        "body",
        [key_col],
        Stopwords(read_word_list(spark, stopword_file)),
        [key_col],
        options,
    )
    return store_clouds(clouds, all_keys, key_col, output_dir)


def store_clouds(
    clouds: DataFrame, source: DataFrame, group_col: str, output_dir: str
) -> DataFrame:
    """Write the clouds to ``clouds/``, and the groups of ``source`` that have none to ``without-words/``."""
    stored_clouds = materialize_to_parquet(clouds, f"{output_dir}/clouds")
    find_groups_without_cloud(source, stored_clouds, group_col).write.parquet(
        f"{output_dir}/without-words"
    )
    log.info("The clouds, and every %s without words, are in %s", group_col, output_dir)
    return stored_clouds
