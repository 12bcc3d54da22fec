"""Headline analysis pipeline: cleaning, topic labelling, phrase tagging and word cloud counts, each written to storage.

::

    <output>/snapshots/headlines-9_5_2024/    cleaned headlines, gzip Parquet
    <output>/topics/headlines-1f2e3d4c/       stems and topic labels, CSV
    <output>/ngrams/headlines-1f2e3d4c/       phrase tags, CSV
    <output>/cloud/headlines-1f2e3d4c/        word frequencies, CSV

Analysis paths include the fingerprint of the cleaned data. Stages with complete output are skipped, so unchanged data
is not reprocessed and an interrupted run can resume. Output built with different word lists or settings is rejected.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sort_array, struct

from phrasemill.jobs.concurrency import map_concurrently
from phrasemill.jobs.snapshots import Snapshot
from phrasemill.operators.clouds import CloudOptions, require_words, word_cloud
from phrasemill.operators.fingerprint import fingerprint
from phrasemill.operators.phrases import rank_phrases, with_phrase_words
from phrasemill.operators.stems import Preprocessor
from phrasemill.operators.tagging import with_tags
from phrasemill.operators.topics import TopicCorpus, TopicModel, TopicSettings
from phrasemill.operators.wordlists import Stopwords, parse_word_list
from phrasemill.sources import outputs
from phrasemill.sources.folders import read_folder, write_folder
from phrasemill.sources.scratch import materialize, scratch_scope
from phrasemill.sources.tables import read_table

log = logging.getLogger(__name__)

# Maps each requested stage to the stages it runs, in order.
STAGES = {
    "clean": ("clean",),
    "topics": ("clean", "topics"),
    "ngrams": ("clean", "topics", "ngrams"),
    "cloud": ("clean", "topics", "cloud"),
    "all": ("clean", "topics", "ngrams", "cloud"),
}

SCHEMAS = {
    "topics": "headline_id string, headline_text string, stems array<string>, labels array<string>",
    "ngrams": "headline_id string, headline_text string, ngrams array<string>",
    "cloud": "term string, word string, n bigint, place int, frequency double",
}

_STOPWORD_LISTS = {"topics": "topic", "ngrams": "ngram", "cloud": "cloud"}

# Per-row SQL expression that each stage's summary sums into n_items.
_ITEM_COUNT_EXPRS = {
    "clean": "length(headline_text)",
    "topics": "array_size(stems)",
    "ngrams": "array_size(ngrams)",
    "cloud": "n",
}


@dataclass(frozen=True)
class WordLists:
    """Stopword lists and an optional verb lexicon.

    ``stopword_lists`` has columns ``list_name`` (``topic``, ``ngram`` or ``cloud``) and ``entry``. ``verb_forms`` has
    columns ``form`` and ``lemma``.
    """

    stopword_lists: DataFrame
    verb_forms: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> WordLists:
        """Load the ``stopword_lists`` and ``verb_forms`` tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "stopword_lists"),
            read_table(spark, data_dir, "verb_forms"),
        )

    def stopwords(self, *names: str) -> Stopwords:
        """Return the union of the named stopword lists."""
        return Stopwords(self.stopword_lists.filter(col("list_name").isin(*names)))

    def preprocessor(self) -> Preprocessor:
        """Build the preprocessor for the topic model."""
        return Preprocessor(self.stopwords("topic"), self.verb_forms)

    def recipe(self, stage: str, settings: TopicSettings) -> str:
        """Return a signature of the word lists and settings used by the ``topics``, ``ngrams`` or ``cloud`` stage."""
        stage_stopwords = self.stopword_lists.filter(
            col("list_name") == _STOPWORD_LISTS[stage]
        )
        entries = parse_word_list(stage_stopwords).selectExpr(
            "word", "string(NULL) AS lemma"
        )
        if stage == "topics" and self.verb_forms is not None:
            entries = entries.union(self.verb_forms.select("form", "lemma"))
        return f"{fingerprint(entries, entries.columns)} {settings if stage == 'topics' else ''}"


def label_topics(
    texts: DataFrame,
    text_col: str,
    lists: WordLists,
    settings: TopicSettings = TopicSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """Fit a topic model, save it if a path is given, and add each text's sorted ``stems`` and topic ``labels``.

    Input columns are packed into a struct to avoid name collisions. Existing ``stems`` and ``labels`` are replaced.
    """
    passthrough_cols = [
        name for name in texts.columns if name.lower() not in ("stems", "labels")
    ]
    packed = texts.select(struct("*").alias("row")).withColumn(
        "text", col("row")[text_col]
    )
    corpus = TopicCorpus.prepare(
        packed, "text", lists.preprocessor(), ["row"], settings
    )
    model = TopicModel.fit(corpus, settings)
    if model_path:
        model.save(model_path)
    columns = [col("row")[name].alias(name) for name in passthrough_cols]
    return model.score(corpus.texts).select(
        *columns, sort_array("stems").alias("stems"), "labels"
    )


def tag_phrases(texts: DataFrame, text_col: str, lists: WordLists) -> DataFrame:
    """Rank the phrases in materialized ``texts`` and add an ``ngrams`` column of the phrases similar to each text."""
    phrases = rank_phrases(with_phrase_words(texts, text_col, lists.stopwords("ngram")))
    return with_tags(texts, text_col, materialize(phrases, "phrases"))


@dataclass(frozen=True)
class StageResult:
    """A stage's output path, elapsed time and stored rows, and whether this run computed or reused them."""

    stage: str
    path: str
    computed: bool
    seconds: float
    rows: DataFrame

    @property
    def action(self) -> str:
        """Either ``computed`` or ``reused``."""
        return "computed" if self.computed else "reused"

    def summary(self) -> DataFrame:
        """Return one row with ``stage``, ``action``, and the ``n_rows`` and ``n_items`` of the stored output."""
        counts = self.rows.selectExpr(
            "count(*) AS n_rows",
            f"coalesce(sum({_ITEM_COUNT_EXPRS[self.stage]}), 0) AS n_items",
        )
        return counts.select(
            lit(self.stage).alias("stage"), lit(self.action).alias("action"), "*"
        )


class HeadlineAnalysis:
    """Topic, n-gram and word cloud stages for a materialized table of cleaned headlines, keyed by ``fingerprint``."""

    def __init__(
        self,
        headlines: DataFrame,
        lists: WordLists,
        output_dir: str,
        settings: TopicSettings = TopicSettings(),
    ):
        self.headlines = headlines
        self.lists = lists
        self.output_dir = output_dir
        self.settings = settings
        self.fingerprint = fingerprint(headlines)

    def path(self, stage: str) -> str:
        """Return the output path of ``stage`` for these headlines."""
        return f"{self.output_dir}/{stage}/headlines-{self.fingerprint}"

    def run(self, stage: str) -> StageResult:
        """Compute and write ``topics``, ``ngrams`` or ``cloud``, reusing existing output for the same headlines."""
        start_time = time.monotonic()
        spark = self.headlines.sparkSession
        path = self.path(stage)
        compute = {
            "topics": self.topic_labels,
            "ngrams": self.phrase_tags,
            "cloud": self.word_table,
        }[stage]
        config_signature = self.lists.recipe(stage, self.settings)
        with scratch_scope(spark):
            computed = outputs.write_once(
                spark,
                path,
                lambda folder: write_folder(compute(), folder, "csv"),
                config_signature,
            )
        return _report_stage_result(
            stage,
            path,
            computed,
            start_time,
            read_folder(spark, path, "csv", SCHEMAS[stage]),
        )

    def topic_labels(self) -> DataFrame:
        """Return each headline with its sorted stems and topic labels."""
        texts = self.headlines.select("headline_id", "headline_text")
        return label_topics(texts, "headline_text", self.lists, self.settings)

    def phrase_tags(self) -> DataFrame:
        """Return each headline tagged with the top bigrams and trigrams that are similar to it."""
        return tag_phrases(
            self.headlines.select("headline_id", "headline_text"),
            "headline_text",
            self.lists,
        )

    def word_table(self) -> DataFrame:
        """Return the word cloud of all headlines concatenated in date and id order, sorted by descending weight."""
        order_cols = ["publish_date", "headline_id"]
        stopwords = self.lists.stopwords("cloud")
        cloud = word_cloud(
            self.headlines,
            "headline_text",
            order_cols,
            stopwords,
            options=CloudOptions(chain_texts=True),
        )
        return require_words(cloud.coalesce(1).sortWithinPartitions("place"))


def run_analysis(
    spark: SparkSession,
    source: DataFrame | str,
    lists: WordLists,
    output_dir: str,
    run_date: date,
    stages: Iterable[str] = ("all",),
    settings: TopicSettings = TopicSettings(),
) -> tuple[HeadlineAnalysis, list[StageResult]]:
    """Run the requested ``STAGES`` and those they imply on raw headlines from a DataFrame or a CSV feed folder."""
    requested_stages = set(stages)
    if not requested_stages or not requested_stages <= STAGES.keys():
        raise ValueError(
            f"Choose one or more stages from {', '.join(STAGES)}; got {sorted(requested_stages)}"
        )
    start_time = time.monotonic()
    snapshot = Snapshot(spark, f"{output_dir}/snapshots", run_date)
    written = snapshot.take(
        lambda: snapshot.fetch_feed(source) if isinstance(source, str) else source
    )
    clean_result = _report_stage_result(
        "clean", snapshot.path, written, start_time, snapshot.read()
    )

    analysis = HeadlineAnalysis(clean_result.rows, lists, output_dir, settings)
    stages_to_run = {implied for stage in requested_stages for implied in STAGES[stage]}
    return analysis, [
        clean_result,
        *map_concurrently(
            spark, analysis.run, [stage for stage in SCHEMAS if stage in stages_to_run]
        ),
    ]


def _report_stage_result(
    stage: str, path: str, computed: bool, start_time: float, rows: DataFrame
) -> StageResult:
    result = StageResult(stage, path, computed, time.monotonic() - start_time, rows)
    log.info("%s: %s in %.1f s, at %s", stage, result.action, result.seconds, path)
    return result
