"""Streaming jobs that apply the batch operators to deduplicated chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lower, transform

from phrasemill.functions.dates import utc_day, utc_week_start
from phrasemill.operators.clouds import MAX_WORDS, get_top_entries
from phrasemill.operators.collocations import PairStatistics
from phrasemill.operators.counting import occurrences, count_occurrences
from phrasemill.operators.phrases import document_frequencies, with_phrase_words
from phrasemill.operators.ranking import top_k_per_group
from phrasemill.operators.stems import Preprocessor
from phrasemill.operators.tagging import with_tags
from phrasemill.operators.topics import TopicModel
from phrasemill.operators.wordlists import Stopwords
from phrasemill.operators.words import lower_word_counts, with_cloud_words
from phrasemill.sources.folders import read_folder
from phrasemill.sources.outputs import NumberedFolders
from phrasemill.streaming.base import ChatJob, MergedTable, make_sum_merger


class DailyWordCounts(ChatJob):
    """Counts each lowercased word's occurrences, and the messages containing it, per UTC day of ``sent_at``."""

    def __init__(self, spark: SparkSession, folder: str, stopwords: Stopwords):
        super().__init__(spark, folder)
        self.stopwords = stopwords
        self.counts = MergedTable(
            spark, f"{folder}/counts", make_sum_merger("sent_day", "word")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with_day_df = batch_df.withColumn("sent_day", utc_day(col("sent_at")))
        counts_df = lower_word_counts(
            with_cloud_words(with_day_df, "utterance_text", self.stopwords),
            ["sent_day"],
        )
        self.counts.upsert(
            batch_id, counts_df.withColumnRenamed("n_texts", "n_utterances")
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class WeeklyPhrases(ChatJob):
    """Counts the messages containing each bigram per UTC week and returns each week's top ``k`` bigrams."""

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: Stopwords, k: int = 10
    ):
        super().__init__(spark, folder)
        self.stopwords, self.k = stopwords, k
        self.counts = MergedTable(
            spark, f"{folder}/counts", make_sum_merger("week_start", "phrase")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with_week_df = batch_df.withColumn("week_start", utc_week_start(col("sent_at")))
        tokenized_df = with_phrase_words(with_week_df, "utterance_text", self.stopwords)
        counts_df = document_frequencies(tokenized_df, ["week_start"], sizes=[2])
        self.counts.upsert(
            batch_id, counts_df.withColumnRenamed("count", "n_utterances")
        )

    def read(self) -> DataFrame:
        return top_k_per_group(
            self.counts.read(), [desc("n_utterances"), "phrase"], self.k, ["week_start"]
        )


class LiveWordCloud(ChatJob):
    """Rebuilds the word cloud over all processed messages after every micro-batch.

    Only raw counts are accumulated. Plural merging and collocation detection are rerun each time, because a
    late-arriving singular can absorb earlier plurals and a bigram can stop being a collocation. This scans all counts
    but re-aggregates only the bigrams of words that could appear in the cloud.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: Stopwords,
        max_words: int = MAX_WORDS,
    ):
        super().__init__(spark, folder)
        self.stopwords = stopwords
        self.max_words = max_words
        self.tallies = MergedTable(
            spark, f"{folder}/tallies", make_sum_merger("previous", "word")
        )
        self.clouds = NumberedFolders(spark, f"{folder}/cloud", "version")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tokenized_df = with_cloud_words(batch_df, "utterance_text", self.stopwords)
        lowercased_df = tokenized_df.select(transform("words", lower).alias("words"))
        self.tallies.upsert(
            batch_id,
            count_occurrences(occurrences(lowercased_df, []), ["previous", "word"]),
        )
        cloud_df = get_top_entries(
            PairStatistics(self.tallies.read_unmerged(batch_id)), self.max_words
        )
        self.clouds.write(batch_id, cloud_df.select("term", "n", "place", "frequency"))

    def read(self) -> DataFrame:
        return self.clouds.read_latest()


class PhraseTagger(ChatJob):
    """Appends each message tagged with fuzzy-matched phrases from the ranking stored at ``phrases_path``."""

    def __init__(self, spark: SparkSession, folder: str, phrases_path: str):
        super().__init__(spark, folder)
        self.phrases = read_folder(spark, phrases_path, "parquet")
        self.tagged = NumberedFolders(spark, f"{folder}/tagged", "batch")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = with_tags(batch_df, "utterance_text", self.phrases)
        self.tagged.write(batch_id, tagged_df.drop("utterance_text"))

    def read(self) -> DataFrame:
        return self.tagged.read_all()


class TopicLabeller(ChatJob):
    """Scores each message with the topic model saved at ``model_path`` and appends its labels to the output."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        preprocessor: Preprocessor,
    ):
        super().__init__(spark, folder)
        self.model = TopicModel.load(spark, model_path)
        self.preprocessor = preprocessor
        self.labelled = NumberedFolders(spark, f"{folder}/labelled", "batch")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.model.score(
            self.preprocessor.with_stems(batch_df, "utterance_text")
        )
        self.labelled.write(
            batch_id, scored_df.select("utterance_id", "n_terms", "labels")
        )

    def read(self) -> DataFrame:
        return self.labelled.read_all()
