"""Tests that a stream restarted after a mid-batch failure produces the same tables as an uninterrupted run."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from phrasemill.operators.clouds import get_top_entries
from phrasemill.operators.collocations import PairStatistics
from phrasemill.operators.topics import TopicModel
from phrasemill.plans import housekeeping_sql, ingest_sql, inputs, phrases, streams_sql
from phrasemill.sources import filesystem
from phrasemill.sources.tables import read_table
from phrasemill.streaming import chats, headlines
from phrasemill.streaming.base import MergedTable, get_active_parts, make_sum_merger
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def run_with_restart(job, source_df, tmp_path):
    """Stream the input as four micro-batches, failing and restarting after the second is written but not committed."""
    source_df.repartition(4).write.parquet(str(tmp_path / "inbox"))
    reader = source_df.sparkSession.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", 1
    )
    stream_df = reader.parquet(str(tmp_path / "inbox"))
    original_process = job.process
    processed_batch_ids = []

    def process_and_fail_once(batch_df, batch_id):
        original_process(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == [0, 1]:
            raise RuntimeError("stopped")

    job.process = process_and_fail_once
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()
    assert processed_batch_ids == [0, 1, 1, 2, 3]
    return job.read()


def test_feed_ingest(spark, odd_tables, tmp_path):
    job = headlines.FeedIngest(spark, str(tmp_path / "job"))
    totals_df = run_with_restart(
        job, read_table(spark, odd_tables, "feed_lines"), tmp_path
    )
    assert_matches_sql(totals_df, odd_tables, streams_sql.FEED_TOTALS)
    assert_matches_sql(job.records.read_all(), odd_tables, ingest_sql.FEED_RECORDS)
    report = run_sql(odd_tables, ingest_sql.FEED_FILE_REPORT).to_pylist()
    assert job.rejected.read_all().count() == sum(
        row["n_records"] - row["n_accepted"] for row in report
    )


def test_headline_upserts(spark, odd_tables, tmp_path):
    job = headlines.HeadlineUpserts(spark, str(tmp_path / "job"))
    result_df = run_with_restart(
        job, read_table(spark, odd_tables, "headlines"), tmp_path
    )
    assert_matches_sql(result_df, odd_tables, housekeeping_sql.CLEANED_HEADLINES)


@pytest.mark.parametrize(
    "kind, stopword_list, sql",
    [
        (chats.DailyWordCounts, "cloud", streams_sql.DAILY_WORD_COUNTS),
        (chats.WeeklyPhrases, "ngram", streams_sql.WEEKLY_PHRASES),
        (chats.LiveWordCloud, "cloud", streams_sql.CHAT_CLOUD),
    ],
    ids=["daily words", "weekly phrases", "cloud"],
)
def test_chat_aggregations(spark, odd_tables, tmp_path, kind, stopword_list, sql):
    job = kind(
        spark, str(tmp_path / "job"), inputs.stopwords(spark, odd_tables, stopword_list)
    )
    assert_matches_sql(
        run_with_restart(job, read_table(spark, odd_tables, "utterances"), tmp_path),
        odd_tables,
        sql,
    )


def test_topic_labeller(spark, odd_tables, tmp_path):
    preprocessor = inputs.preprocessor(spark, odd_tables)
    model = TopicModel.fit(inputs.headline_corpus(spark, odd_tables))
    model.save(str(tmp_path / "model"))
    job = chats.TopicLabeller(
        spark, str(tmp_path / "job"), str(tmp_path / "model"), preprocessor
    )
    streamed_df = run_with_restart(
        job, read_table(spark, odd_tables, "utterances"), tmp_path
    )
    batch_scored_df = model.score(
        preprocessor.with_stems(inputs.utterances(spark, odd_tables), "utterance_text")
    )
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(batch_scored_df.select(*streamed_df.columns)),
    )


def test_merged_table_compacts_and_upserts_idempotently(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), make_sum_merger("key"))
    for batch_id in range(7):
        for _ in range(2):
            table.upsert(batch_id, spark.sql("SELECT 'a' AS key, 1L AS n"))
        assert [tuple(row) for row in table.read().collect()] == [("a", batch_id + 1)]
    assert sorted(row.n for row in table.read_unmerged(6).collect()) == [1, 1, 1, 4]


def test_path_lookups_per_batch_stay_constant(spark, tmp_path, monkeypatch):
    table = MergedTable(spark, str(tmp_path), make_sum_merger("key"))
    original_resolve = filesystem.resolve
    lookups_per_batch = Counter()
    monkeypatch.setattr(
        filesystem,
        "resolve",
        lambda *args: lookups_per_batch.update([batch_id]) or original_resolve(*args),
    )
    for batch_id in range(18):
        table.upsert(batch_id, spark.sql("SELECT 'a' AS key, 1L AS n"))
    assert len(set(lookups_per_batch.values())) == 1 and table.read().first().n == 18
    assert max(len(get_active_parts(batch_id)) for batch_id in range(4**7)) == 3 * 7


def test_live_cloud_expands_candidates_when_top_words_occur_only_in_collocations(spark):
    # The four most frequent words occur only in collocations, each of which is less frequent than the fifth word.
    bigram_counts = [(None, head, 40) for head in "abcd"] + [
        (head, f"{head}{i}", 10) for head in "abcd" for i in range(4)
    ]
    unigram_counts = [(None, "fifth", 15), *((None, f"rare{i}", 5) for i in range(500))]
    counts_df = spark.createDataFrame(
        bigram_counts + unigram_counts, "previous string, word string, n long"
    )
    assert get_top_entries(PairStatistics(counts_df), max_words=1).select(
        "term", "n"
    ).collect() == [("fifth", 15)]
