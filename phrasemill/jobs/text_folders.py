"""Topic labelling and word cloud jobs for a text column in any folder of CSV or Parquet files."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, monotonically_increasing_id, struct

from phrasemill.jobs.analysis import WordLists, label_topics
from phrasemill.operators.clouds import CloudOptions, require_words, word_cloud
from phrasemill.operators.fingerprint import fingerprint
from phrasemill.operators.topics import TopicSettings
from phrasemill.operators.wordlists import Stopwords
from phrasemill.sources import outputs
from phrasemill.sources.folders import read_folder, write_folder
from phrasemill.sources.scratch import scratch_scope
from phrasemill.sources.tables import require_column

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelledFolder:
    """The stored ``rows``, model path and input ``fingerprint``, and whether this run ``computed`` the output."""

    rows: DataFrame
    model_path: str
    fingerprint: str
    computed: bool


def label_folder(
    spark: SparkSession,
    folder: str,
    filetype: str,
    text_col: str,
    lists: WordLists,
    output_dir: str,
    settings: TopicSettings = TopicSettings(),
) -> LabelledFolder:
    """Fit a topic model on all rows in a folder and label them, reusing existing output for the same data.

    Writes ``rows/`` (CSV with all input columns plus ``stems`` and ``labels``) and ``model/`` under
    ``<output_dir>/topics-<fingerprint>``. Fails if existing output was built with different settings or word lists.
    """
    texts = require_column(
        read_folder(spark, folder, filetype), text_col, f"folder {folder}"
    )
    values = texts.toDF(*(f"value_{i}" for i in range(len(texts.columns))))
    data_fingerprint = fingerprint(
        values.select(*(col(name).cast("string") for name in values.columns)),
        values.columns,
    )
    path = f"{output_dir}/topics-{data_fingerprint}"

    def write_output(target_dir: str) -> None:
        write_folder(
            label_topics(texts, text_col, lists, settings, f"{target_dir}/model"),
            f"{target_dir}/rows",
            "csv",
        )

    with scratch_scope(spark):
        computed = outputs.write_once(
            spark, path, write_output, f"{text_col} {lists.recipe('topics', settings)}"
        )
    log.info("topics: %s, at %s", "computed" if computed else "reused", path)
    empty_array = array().cast("array<string>")
    schema = (
        texts.drop("stems", "labels")
        .withColumns({"stems": empty_array, "labels": empty_array})
        .schema
    )
    return LabelledFolder(
        read_folder(spark, f"{path}/rows", "csv", schema),
        f"{path}/model",
        data_fingerprint,
        computed,
    )


def write_folder_cloud(
    spark: SparkSession,
    folder: str,
    filetype: str,
    text_col: str,
    stopwords: Stopwords,
    output_path: str,
    options: CloudOptions = CloudOptions(),
) -> DataFrame:
    """Write and return a single word cloud of a folder's text column, concatenated in file and record order."""
    rows = require_column(
        read_folder(spark, folder, filetype), text_col, f"folder {folder}"
    )
    # Each split is read sequentially by a single task, so the generated ids follow record order within the split.
    sort_keys = {
        "file": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
        "record": monotonically_increasing_id(),
    }
    texts = rows.select(
        struct("*")[text_col].alias("text"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    cloud = require_words(
        word_cloud(
            texts,
            "text",
            list(sort_keys),
            stopwords,
            options=replace(options, chain_texts=True),
        )
    )
    write_folder(cloud.coalesce(1).sortWithinPartitions("place"), output_path, filetype)
    return read_folder(spark, output_path, filetype, cloud.schema)
