"""DuckDB reference queries for ``plans.clouds``."""

from phrasemill.plans.housekeeping_sql import REPLACED_TEXTS
from phrasemill.plans.inputs_sql import (
    HEADLINES,
    cleaned_headlines_sql,
    with_cloud_words,
)
from phrasemill.plans.words_sql import (
    CHAT_WORDS_AND_EMOJI,
    DOCUMENT_WORDS,
    FILE_WORDS,
    HEADLINE_WORDS,
    word_counts_cte,
)


def word_cloud_sql(
    texts: str,
    order_by: str,
    group_col: str | None = None,
    max_words: int = 200,
    chained: bool = False,
) -> str:
    """Build a word cloud query over the ``words`` column of ``texts``, optionally grouped by ``group_col``."""
    return f"""
{word_counts_cte(texts, order_by, group_col or "0", chained)}
SELECT {f"g AS {group_col}," if group_col else ""} term, word, n,
    row_number() OVER (PARTITION BY g ORDER BY n DESC, term)::INT AS place,
    n / max(n) OVER (PARTITION BY g) AS frequency
FROM entries QUALIFY place <= {max_words}"""


_SCRIPTS = f"(SELECT * FROM ({REPLACED_TEXTS}) WHERE file_id IN (SELECT file_id FROM text_files WHERE kind = 'script'))"

FILE_CLOUDS = word_cloud_sql(FILE_WORDS, "file_id", "file_id")

SCRIPT_CLOUD = word_cloud_sql(
    with_cloud_words(_SCRIPTS, "body", lists=("cloud", "extra")),
    "file_id",
    max_words=1000,
)

MONTHLY_CLOUDS = word_cloud_sql(HEADLINE_WORDS, "headline_id", "publish_month")

LANGUAGE_CLOUDS = word_cloud_sql(DOCUMENT_WORDS, "doc_id", "lang")

SPEAKER_CLOUDS = word_cloud_sql(CHAT_WORDS_AND_EMOJI, "utterance_id", "speaker")

_CHAT_LOG = "(SELECT 0 AS file_id, string_agg(utterance_text, ' ' ORDER BY utterance_id) AS body FROM utterances)"

CHAT_LOG_CLOUD = word_cloud_sql(with_cloud_words(_CHAT_LOG, "body"), "file_id")


def _daily_content_sql(condition: str) -> str:
    content = "list((headline_id, headline_text) ORDER BY headline_id)"
    return f"(SELECT publish_date, {content} AS content FROM ({cleaned_headlines_sql(condition)}) GROUP BY publish_date)"


REFRESHED_DAILY_CLOUDS = f"""
SELECT clouds.*, CASE
    WHEN run3.content IS DISTINCT FROM run2.content THEN 3
    WHEN run2.content IS DISTINCT FROM run1.content THEN 2 ELSE 1 END AS computed_in
FROM ({word_cloud_sql(HEADLINE_WORDS, "headline_id", "publish_date")}) clouds
JOIN {_daily_content_sql("true")} run3 USING (publish_date)
LEFT JOIN {_daily_content_sql("received_at < TIMESTAMPTZ '2024-07-31 00:00:00+00'")} run2 USING (publish_date)
LEFT JOIN {_daily_content_sql("received_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'")} run1 USING (publish_date)"""

WEIGHT_CLOUDS = """
SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY weight DESC, word)::INT AS place,
    weight / nullif(max(weight) OVER (PARTITION BY list_id), 0) AS frequency
FROM (
    SELECT list_id, word, max(weight) AS weight FROM word_weights
    WHERE word IS NOT NULL AND isfinite(weight) AND weight >= 0 GROUP BY list_id, word)
QUALIFY place <= 200"""

COLORED_CLOUD = f"""
{word_counts_cte(with_cloud_words(HEADLINES, "lower(headline_text)"), "headline_id")}
SELECT *, coalesce((SELECT arg_min(color, group_no) FROM word_groups WHERE list_contains(words, word)), 'grey') AS color
FROM (
    SELECT term AS word, n, row_number() OVER (ORDER BY n DESC, term)::INT AS place, n / max(n) OVER () AS frequency
    FROM word_terms QUALIFY place <= 200)"""
