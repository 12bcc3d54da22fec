"""Tests that every query expressible in SQL matches its DuckDB reference result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from phrasemill.plans import (
    clouds,
    clouds_sql,
    housekeeping,
    housekeeping_sql,
    ingest,
    ingest_sql,
    phrases,
    phrases_sql,
    streams,
    streams_sql,
    terms,
    terms_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

SQL = {
    ingest.ingest_headline_csv: ingest_sql.FEED_RECORDS,
    ingest.validate_headline_csv: ingest_sql.FEED_FILE_REPORT,
    ingest.fetch_headline_snapshot: ingest_sql.FEED_SNAPSHOT,
    ingest.stack_folders: ingest_sql.STACKED_FOLDERS,
    ingest.export_token_lists: ingest_sql.TOKEN_LISTS,
    ingest.load_stopwords: ingest_sql.STOPWORD_SETS,
    housekeeping.clean_headlines: housekeeping_sql.CLEANED_HEADLINES,
    housekeeping.cleaning_report: housekeeping_sql.CLEANING_REPORT,
    housekeeping.upsert_headlines: housekeeping_sql.MERGED_HEADLINES,
    housekeeping.snapshot_changes: housekeeping_sql.CHANGED_DAYS,
    housekeeping.first_headlines: housekeeping_sql.FIRST_HEADLINES,
    housekeeping.yearly_headline_means: housekeeping_sql.YEARLY_MEANS,
    housekeeping.strip_special_chars: housekeeping_sql.STRIPPED_TEXTS,
    housekeeping.replace_literals: housekeeping_sql.REPLACED_TEXTS,
    words.cloud_words: words_sql.CLOUD_WORDS,
    words.custom_pattern_counts: words_sql.FIVE_CHARACTER_COUNTS,
    words.emoji_word_counts: words_sql.EMOJI_WORD_COUNTS,
    words.long_word_and_number_counts: words_sql.LONG_WORD_COUNTS,
    words.segmented_text_filter: words_sql.FILTERED_SEGMENTS,
    words.space_split_frequency: words_sql.SPACE_SPLIT_COUNTS,
    words.spelling_counts: words_sql.SPELLING_COUNTS,
    words.fused_word_counts: words_sql.MERGED_WORD_COUNTS,
    words.standard_form_map: words_sql.STANDARD_FORMS,
    words.word_counts_keep_plurals: words_sql.CASE_MERGED_COUNTS,
    words.pairs_across_headlines: words_sql.CHAINED_PAIR_COUNTS,
    words.fused_pair_counts: words_sql.MERGED_PAIR_COUNTS,
    words.collocation_scores: words_sql.COLLOCATION_SCORES,
    words.headline_collocations: words_sql.HEADLINE_COLLOCATIONS,
    words.discounted_word_counts: words_sql.DISCOUNTED_WORD_COUNTS,
    clouds.text_file_word_clouds: clouds_sql.FILE_CLOUDS,
    clouds.csv_folder_word_cloud: clouds_sql.CHAT_LOG_CLOUD,
    clouds.refresh_changed_days: clouds_sql.REFRESHED_DAILY_CLOUDS,
    clouds.script_word_cloud: clouds_sql.SCRIPT_CLOUD,
    clouds.cloud_from_weights: clouds_sql.WEIGHT_CLOUDS,
    clouds.color_grouped_cloud: clouds_sql.COLORED_CLOUD,
    clouds.monthly_word_clouds: clouds_sql.MONTHLY_CLOUDS,
    clouds.language_word_clouds: clouds_sql.LANGUAGE_CLOUDS,
    clouds.speaker_emoji_clouds: clouds_sql.SPEAKER_CLOUDS,
    terms.treebank_tokens: terms_sql.TREEBANK_TOKENS,
    terms.topic_tokens: terms_sql.TOPIC_TOKENS,
    terms.verb_lemmas: terms_sql.VERB_LEMMAS,
    terms.stem_vocabulary: terms_sql.TOKEN_STEMS,
    terms.stem_to_word: terms_sql.STEM_WORDS,
    terms.preprocess_headlines: terms_sql.HEADLINE_STEMS,
    terms.topic_vocabulary: terms_sql.DICTIONARY,
    terms.bag_of_words: terms_sql.TERM_COUNTS,
    terms.tfidf_weights: terms_sql.TERM_WEIGHTS,
    terms.topic_labels: terms_sql.MONTH_LABELS,
    phrases.ngram_words: phrases_sql.PHRASE_WORDS,
    phrases.ngram_counts: phrases_sql.PHRASE_COUNTS,
    phrases.ngram_tfidf: phrases_sql.BIGRAM_WEIGHTS,
    phrases.top_bigrams: phrases_sql.TOP_BIGRAMS,
    phrases.top_trigrams: phrases_sql.TOP_TRIGRAMS,
    phrases.chat_top_phrases: phrases_sql.CHAT_TOP_PHRASES,
    phrases.monthly_top_phrases: phrases_sql.MONTHLY_TOP_PHRASES,
    phrases.phrase_trends: phrases_sql.PHRASE_TRENDS,
    phrases.conversation_key_phrases: phrases_sql.CONVERSATION_KEY_PHRASES,
    streams.stream_ingest_csv: streams_sql.FEED_TOTALS,
    streams.stream_clean_headlines: housekeeping_sql.CLEANED_HEADLINES,
    streams.stream_daily_word_counts: streams_sql.DAILY_WORD_COUNTS,
    streams.stream_word_cloud: streams_sql.CHAT_CLOUD,
    streams.stream_weekly_phrases: streams_sql.WEEKLY_PHRASES,
}


@pytest.fixture(scope="module", params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, tables, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle on tables this small."""

    def compare(query):
        assert_matches_sql(query(spark, tables), tables, SQL[query])

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(compare, query) for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
