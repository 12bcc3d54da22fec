"""DuckDB reference queries for ``plans.housekeeping``."""

from phrasemill.plans.inputs_sql import (
    HEADLINES,
    IS_COMPLETE,
    NOT_SPACE,
    SPACES,
    UTTERANCES,
    cleaned_headlines_sql,
)

_IN_FIRST_LOAD = "(received_at < TIMESTAMPTZ '2024-03-13 00:00:00+00')"

CLEANED_HEADLINES = cleaned_headlines_sql()

CLEANING_REPORT = f"""
WITH classified AS (
    SELECT timezone('UTC', received_at)::DATE AS received_day, CASE
        WHEN NOT regexp_matches(coalesce(headline_id, ''), '{NOT_SPACE}') THEN 'no id'
        WHEN NOT regexp_matches(coalesce(headline_text, ''), '{NOT_SPACE}') THEN 'no text'
        WHEN publish_date IS NULL THEN 'no date'
        WHEN row_number() OVER (PARTITION BY headline_id, {IS_COMPLETE} ORDER BY received_at DESC) = 1 THEN 'kept'
        ELSE 'duplicate' END AS fate
    FROM headlines)
SELECT received_day, count(*) AS n_rows,
    count(*) FILTER (fate = 'no id') AS n_no_id, count(*) FILTER (fate = 'no text') AS n_no_text,
    count(*) FILTER (fate = 'no date') AS n_no_date, count(*) FILTER (fate = 'kept') AS n_kept,
    count(*) FILTER (fate = 'duplicate') AS n_duplicate
FROM classified GROUP BY received_day"""

MERGED_HEADLINES = f"""
SELECT merged.*, CASE
    WHEN earlier.headline_id IS NULL THEN 'inserted'
    WHEN later.headline_id IS NULL THEN 'kept'
    WHEN earlier.headline_text = later.headline_text AND earlier.publish_date = later.publish_date THEN 'resent'
    ELSE 'updated' END AS outcome
FROM ({cleaned_headlines_sql()}) merged
LEFT JOIN ({cleaned_headlines_sql(_IN_FIRST_LOAD)}) earlier ON earlier.headline_id = merged.headline_id
LEFT JOIN ({cleaned_headlines_sql(f"NOT {_IN_FIRST_LOAD}")}) later ON later.headline_id = merged.headline_id"""

CHANGED_DAYS = f"""
SELECT publish_date, count(earlier.received_at) AS n_old, count(later.received_at) AS n_new,
    count(*) - n_old AS n_added, count(*) - n_new AS n_removed,
    count(*) FILTER (earlier.headline_text <> later.headline_text) AS n_edited,
    n_added + n_removed + n_edited > 0 AS changed
FROM ({cleaned_headlines_sql(_IN_FIRST_LOAD)}) earlier FULL JOIN ({cleaned_headlines_sql()}) later USING (headline_id, publish_date)
GROUP BY publish_date"""

FIRST_HEADLINES = f"""
SELECT headline_id, row_number() OVER (ORDER BY publish_date, headline_id)::INT AS place, publish_date, headline_text
FROM {HEADLINES} QUALIFY place <= 50000"""

YEARLY_MEANS = f"""
SELECT (publish_date // 10000)::INT AS publish_year, count(*) AS n_headlines, avg(length(headline_text)) AS mean_chars,
    avg(len(regexp_extract_all(headline_text, '{NOT_SPACE}+'))) AS mean_words
FROM {HEADLINES} GROUP BY publish_year"""

STRIPPED_TEXTS = rf"""
SELECT utterance_id, nullif(lower(array_to_string(regexp_extract_all(
    regexp_replace(utterance_text, '[^A-z{SPACES}]|_', '', 'g'), '{NOT_SPACE}+'), ' ')), '') AS stripped
FROM {UTTERANCES}"""

REPLACED_TEXTS = """
WITH RECURSIVE
rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM replace_rules WHERE old_text <> ''),
stages AS (
    SELECT file_id, body, 0::BIGINT AS done FROM text_files
    UNION ALL
    SELECT file_id, replace(body, old_text, new_text), step FROM stages JOIN rules ON step = done + 1)
SELECT file_id, stages.body, coalesce(stages.body <> text_files.body, false) AS changed
FROM stages JOIN text_files USING (file_id) WHERE done = (SELECT count(*) FROM rules)"""
