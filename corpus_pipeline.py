"""Build a training mix from raw documents: quality filtering, line dedup, near-dedup, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the previous
stage's full output. Extra columns pass through, ``n_chars`` stays in sync with the text, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from phrasemill.llm.decontamination import decontaminate
from phrasemill.llm.line_dedup import drop_repeated_lines
from phrasemill.llm.mixing import SourceMixer, assign_cyclic_weights
from phrasemill.llm.near_duplicates import drop_near_duplicates
from phrasemill.llm.quality import filter_quality
from phrasemill.llm.queries import SOURCE_WEIGHTS
from phrasemill.session import build_session
from phrasemill.sources.outputs import write_once
from phrasemill.sources.scratch import scratch_path, scratch_scope
from phrasemill.sources.tables import read_table_inferred_schema


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence. Drop documents left with no words."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove overlapping passages from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_table_inferred_schema(spark, sf_dir, "benchmark"))
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``epoch``, ``slot`` and word count ``taken``."""
    return _recompute_n_chars(
        SourceMixer(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written before the next stage reads it, and its intermediate tables are then removed. If
    ``output_dir`` is set, outputs are kept there by stage name, and a restart resumes after the last completed stage.
    """
    docs = read_table_inferred_schema(spark, sf_dir, "documents")
    output_dir = output_dir or scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            write_once(
                spark,
                f"{output_dir}/{name}",
                lambda path: stage(spark, docs, sf_dir).write.parquet(path),
            )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for each stage's result; take a new one for new data",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not the submitted master",
    )
    args = parser.parse_args()
    run(build_session(args.local), args.source, args.output)
