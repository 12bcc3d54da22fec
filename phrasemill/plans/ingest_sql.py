"""DuckDB reference queries for ``plans.ingest``."""

from phrasemill.plans.inputs_sql import IS_COMPLETE, NOT_SPACE, UTTERANCES, trim_sql

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_RECORD = f"^{_FIELD},{_FIELD},{_FIELD}$"

_CLASSIFIED_LINES = f"""(
SELECT *, CASE
    WHEN line_no = 1 OR line_text = '' THEN 'skipped'
    WHEN NOT regexp_matches(line_text, '{_RECORD}') THEN 'bad_fields'
    WHEN NOT (regexp_full_match(fields[1], '[0-9]+') AND try_cast(fields[1] AS DOUBLE) <= 2147483647) THEN 'bad_date'
    ELSE 'accepted' END AS verdict
FROM (
    SELECT *, [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN [{", ".join(f"regexp_extract(line_text, '{_RECORD}', {group})" for group in (1, 2, 3))}]] AS fields
    FROM feed_lines WHERE ends_with(file_name, '.csv')))"""

FEED_RECORDS = f"""
SELECT file_name, try_cast(fields[1] AS INT) AS publish_date, fields[2] AS headline_text, fields[3] AS headline_id
FROM {_CLASSIFIED_LINES} WHERE verdict = 'accepted'"""

FEED_FILE_REPORT = f"""
SELECT file_name,
    count(*) FILTER (verdict <> 'skipped') AS n_records,
    count(*) FILTER (verdict = 'bad_fields') AS n_bad_fields,
    count(*) FILTER (verdict = 'bad_date') AS n_bad_date,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    min(line_no) FILTER (verdict IN ('bad_fields', 'bad_date')) AS first_bad_line
FROM {_CLASSIFIED_LINES} GROUP BY file_name"""

FEED_SNAPSHOT = f"""
SELECT headline_id, publish_date, headline_text, '9_5_2024' AS snapshot FROM ({FEED_RECORDS}) WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY headline_text, publish_date) = 1"""

STACKED_FOLDERS = """
SELECT 'csv' AS filetype, publish_date, nullif(headline_text, '') AS headline_text,
    nullif(headline_id, '') AS headline_id
FROM headlines WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
UNION ALL
SELECT 'parquet', publish_date, headline_text, headline_id
FROM headlines WHERE received_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""

TOKEN_LISTS = f"""
SELECT utterance_id, chat_id, regexp_extract_all(utterance_text, '{NOT_SPACE}+') AS tokens FROM {UTTERANCES}"""

STOPWORD_SETS = f"""
WITH words AS (SELECT list_name, {trim_sql("entry")} AS word FROM stopword_lists WHERE word <> '')
SELECT list_name, word, false AS combined, count(*) AS n_entries FROM words GROUP BY list_name, word
UNION ALL
SELECT 'cloud+extra', lower(word), true, count(*)
FROM words WHERE list_name IN ('cloud', 'extra') GROUP BY lower(word)"""
