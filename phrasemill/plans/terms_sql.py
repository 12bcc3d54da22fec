"""DuckDB SQL equivalents of ``plans.terms``, including a reimplementation of the Snowball English stemmer."""

from phrasemill.plans.inputs_sql import (
    HEADLINES,
    UTTERANCES,
    stopwords,
    treebank_tokens_sql,
)

_VOWEL, _OTHER = "[aeiouy]", "[^aeiouy]"
_SYLLABLE = f"{_OTHER}*{_VOWEL}+{_OTHER}"
_SHORT = f"({_OTHER}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_OTHER})$"


def _map_literal(rules: str) -> str:
    """Build a SQL map literal from ``key>value`` items; a key without a value maps to the empty string."""
    return (
        "MAP {"
        + ", ".join(
            "'{0}': '{2}'".format(*rule.partition(">")) for rule in rules.split()
        )
        + "}"
    )


def _suffix_step(source: str, rules: str, condition: str) -> str:
    suffixes = "|".join(rule.partition(">")[0] for rule in rules.split())
    return f"""
    SELECT word, r1, r2, if(suffix <> '' AND {condition}, base || ({_map_literal(rules)})[suffix], w) AS w
    FROM (
        SELECT *, regexp_extract(w, '({suffixes})$') AS suffix, w[:length(w) - length(suffix)] AS base FROM {source})"""


# Tables from the Snowball specification: exception words with fixed stems, and the suffix rules for steps 2 to 4.
_STEM_EXCEPTIONS = """skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli only>onli
    singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias andes>andes"""
_STEP_2 = """tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize ational>ate ation>ate ator>ate
    alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous iveness>ive iviti>ive biliti>ble bli>ble ogi>og
    fulli>ful lessli>less li"""
_STEP_3 = "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful ness ative"
_STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion"

_STEP_2_APPLIES = """length(base) >= r1 AND (suffix <> 'ogi' OR base LIKE '%l')
    AND (suffix <> 'li' OR regexp_matches(base, '[cdeghkmnrt]$'))"""
_STEP_3_APPLIES = "length(base) >= if(suffix = 'ative', r2, r1)"
_STEP_4_APPLIES = (
    "length(base) >= r2 AND (suffix <> 'ion' OR regexp_matches(base, '[st]$'))"
)


def stems_sql(words_query: str) -> str:
    """Build a subquery that returns ``word`` and ``stem`` for each distinct ``word`` in ``words_query``."""
    return rf"""(
WITH marked AS MATERIALIZED (
    SELECT word, regexp_replace(regexp_replace(word, '^''', ''), '(^|{_VOWEL})y', '\1Y', 'g') AS w,
        length(regexp_extract(w, '^(gener|commun|arsen|{_SYLLABLE}|.*)')) AS r1,
        r1 + length(regexp_extract(w[r1 + 1:], '^({_SYLLABLE}|.*)')) AS r2
    FROM (SELECT DISTINCT word FROM ({words_query}))),
step_1a AS MATERIALIZED (
    SELECT word, r1, r2, CASE
        WHEN bare LIKE '%sses' OR regexp_matches(bare, '..ie[ds]$') THEN bare[:-3]
        WHEN regexp_matches(bare, 'ie[ds]$|{_VOWEL}.*[^us]s$') THEN bare[:-2]
        ELSE bare END AS w
    FROM (SELECT *, regexp_replace(w, '(''s''|''s|'')$', '') AS bare FROM marked)),
step_1b AS MATERIALIZED (
    SELECT word, r1, r2, CASE
        WHEN suffix LIKE 'eed%' THEN if(length(base) >= r1, base || 'ee', w)
        WHEN suffix = '' OR NOT regexp_matches(base, '{_VOWEL}') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN base[:-2]
        WHEN length(base) <= r1 AND regexp_matches(base, '{_SHORT}') THEN base || 'e'
        ELSE base END AS w
    FROM (SELECT *, regexp_extract(w, '(eed|eedly|ed|edly|ing|ingly)$') AS suffix,
        w[:length(w) - length(suffix)] AS base FROM step_1a)),
step_1c AS MATERIALIZED (SELECT word, r1, r2, regexp_replace(w, '(.{_OTHER})[yY]$', '\1i') AS w FROM step_1b),
step_2 AS MATERIALIZED ({_suffix_step("step_1c", _STEP_2, _STEP_2_APPLIES)}),
step_3 AS MATERIALIZED ({_suffix_step("step_2", _STEP_3, _STEP_3_APPLIES)}),
step_4 AS MATERIALIZED ({_suffix_step("step_3", _STEP_4, _STEP_4_APPLIES)}),
step_5 AS (
    SELECT word, if((regexp_matches(w, '(e|ll)$') AND length(w) > r2)
        OR (w LIKE '%e' AND length(w) > r1 AND NOT regexp_matches(w[:-2], '{_SHORT}')), w[:-2], w) AS w
    FROM step_4)
SELECT word, coalesce(({_map_literal(_STEM_EXCEPTIONS)})[word], CASE
    WHEN length(word) <= 2 THEN word
    WHEN step_1a.w IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed')
        THEN step_1a.w
    ELSE replace(step_5.w, 'Y', 'y') END) AS stem
FROM step_1a JOIN step_5 USING (word))"""


TREEBANK_TOKENS = f"SELECT utterance_id, {treebank_tokens_sql('utterance_text')} AS tokens FROM {UTTERANCES}"

_PREPROCESSING = f"""
WITH lists AS MATERIALIZED (
    SELECT headline_id, publish_month,
        list_sort([lower(t) FOR t IN list_distinct(split) IF NOT list_contains(stop, t)]) AS tokens
    FROM (SELECT *, {treebank_tokens_sql("headline_text")} AS split FROM {HEADLINES}), {stopwords("topic")}),
uses AS MATERIALIZED (SELECT headline_id, publish_month, unnest(tokens) AS token FROM lists),
lemmas AS MATERIALIZED (
    SELECT token, coalesce(shortest, token) AS lemma, shortest IS NOT NULL AS in_lexicon, n
    FROM (SELECT token, count(*) AS n FROM uses GROUP BY token)
    LEFT JOIN (SELECT form, first(lemma ORDER BY length(lemma), lemma) AS shortest FROM verb_forms GROUP BY form)
        ON form = token),
stemmed AS MATERIALIZED (
    SELECT uses.*, stem
    FROM uses JOIN lemmas USING (token) JOIN {stems_sql("SELECT lemma AS word FROM lemmas")} ON word = lemma),
dictionary AS MATERIALIZED (
    SELECT term, row_number() OVER (ORDER BY df DESC, term) - 1 AS term_id, df, n
    FROM (SELECT stem AS term, count(DISTINCT headline_id) AS df, count(*) AS n FROM stemmed GROUP BY stem)
    WHERE df >= 15 AND 2 * df <= (SELECT count(*) FROM lists) QUALIFY term_id < 100000),
bags AS MATERIALIZED (
    SELECT headline_id, publish_month, term, df, count(*)::INT AS tf
    FROM stemmed JOIN dictionary ON term = stem GROUP BY ALL),
stem_words AS (
    SELECT stem, first(token ORDER BY uses DESC, token) AS word, max(uses) AS n, count(*)::INT AS n_words
    FROM (SELECT stem, token, count(*) AS uses FROM stemmed WHERE token <> stem GROUP BY ALL) GROUP BY stem)"""

TOPIC_TOKENS = f"{_PREPROCESSING} SELECT headline_id, tokens FROM lists"

VERB_LEMMAS = f"{_PREPROCESSING} SELECT * FROM lemmas"

TOKEN_STEMS = f"""
{_PREPROCESSING} SELECT token, stem, n FROM lemmas JOIN {stems_sql("SELECT token AS word FROM lemmas")} ON word = token"""

STEM_WORDS = f"{_PREPROCESSING} SELECT * FROM stem_words"

HEADLINE_STEMS = f"""
{_PREPROCESSING}
SELECT headline_id, coalesce(list(stem ORDER BY stem) FILTER (stem IS NOT NULL), []) AS stems
FROM lists LEFT JOIN stemmed USING (headline_id) GROUP BY headline_id"""

DICTIONARY = f"{_PREPROCESSING} SELECT * FROM dictionary"

TERM_COUNTS = f"{_PREPROCESSING} SELECT headline_id, term, tf FROM bags"

TERM_WEIGHTS = f"""
{_PREPROCESSING}
SELECT headline_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY headline_id)) AS weight
FROM (SELECT *, tf * log2((SELECT count(*) FROM lists) / df) AS raw FROM bags)"""

MONTH_LABELS = f"""
{_PREPROCESSING},
heaviest AS (
    SELECT topic, term, (2000 * uses + sum(uses) OVER topics) // (2 * sum(uses) OVER topics) AS thousandths
    FROM (SELECT publish_month AS topic, term, sum(tf) AS uses FROM bags GROUP BY ALL)
    WINDOW topics AS (PARTITION BY topic) QUALIFY row_number() OVER (PARTITION BY topic ORDER BY uses DESC, term) <= 20)
SELECT topic,
    array_to_string(
        (list(coalesce(word, term) ORDER BY thousandths DESC, term DESC) FILTER (length(term) > 3))[:5], '_')
        AS label,
    coalesce((list(term ORDER BY thousandths DESC, term DESC) FILTER (length(term) > 3))[:5], []) AS terms
FROM heaviest LEFT JOIN stem_words ON stem = term GROUP BY topic"""
