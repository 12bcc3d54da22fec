"""DuckDB SQL queries that reproduce the final output of ``plans.streams``."""

from phrasemill.plans.clouds_sql import word_cloud_sql
from phrasemill.plans.ingest_sql import FEED_RECORDS
from phrasemill.plans.phrases_sql import CHAT_TEXTS, phrase_counts_cte
from phrasemill.plans.words_sql import CHAT_WORDS

_WEEK_START = "date_trunc('week', timezone('UTC', sent_at))::DATE"

FEED_TOTALS = f"""
SELECT publish_date, count(*) AS n_records, count(*) - count(headline_text) AS n_no_text,
    coalesce(sum(length(headline_text)), 0)::BIGINT AS n_chars
FROM ({FEED_RECORDS}) GROUP BY publish_date"""

DAILY_WORD_COUNTS = f"""
SELECT timezone('UTC', sent_at)::DATE AS sent_day, lower(w) AS word, count(*) AS n,
    count(DISTINCT utterance_id) AS n_utterances
FROM (SELECT utterance_id, sent_at, unnest(words) AS w FROM {CHAT_WORDS}) GROUP BY ALL"""

CHAT_CLOUD = f"SELECT term, n, place, frequency FROM ({word_cloud_sql(CHAT_WORDS, 'utterance_id')})"

WEEKLY_PHRASES = f"""
{phrase_counts_cte(CHAT_TEXTS, "utterance_id", _WEEK_START)}
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_utterances DESC, phrase)::INT AS place
FROM (SELECT g AS week_start, phrase, count(*) AS n_utterances FROM counts WHERE n_words = 2 GROUP BY ALL)
QUALIFY place <= 10"""
