"""DuckDB SQL equivalents of ``plans.phrases``."""

from phrasemill.plans.inputs_sql import HEADLINES, UTTERANCES, with_phrase_words

CHAT_TEXTS = with_phrase_words(UTTERANCES, "utterance_text")
_HEADLINE_TEXTS = with_phrase_words(HEADLINES, "headline_text")
_TURNS = with_phrase_words(
    "(SELECT *, row_number() OVER () AS row_no FROM conversations)", "text"
)


def phrase_counts_cte(source: str, id_col: str, group_expr: str = "0") -> str:
    """Build CTEs for ``texts`` and their bigram and trigram ``counts``, keyed by text ID ``t`` and group ``g``."""
    return f"""
WITH texts AS MATERIALIZED (SELECT *, {id_col} AS t, {group_expr} AS g FROM {source}),
counts AS MATERIALIZED (
    SELECT g, t, phrase, n_words, count(*)::INT AS tf
    FROM (
        SELECT g, t, n_words,
            unnest([array_to_string(words[i:i + n_words - 1], ' ') FOR i IN range(1, len(words) - n_words + 2)])
                AS phrase
        FROM texts, (VALUES (2), (3)) sizes(n_words))
    GROUP BY ALL)"""


def _ranking_cte(source: str, id_col: str, group_expr: str = "0") -> str:
    return f"""
{phrase_counts_cte(source, id_col, group_expr)},
weights AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY t, n_words)) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY g, phrase) AS df, tf * (ln((1 + total) / (1 + df)) + 1) AS raw
        FROM counts JOIN (SELECT g, count(*) AS total FROM texts GROUP BY g) USING (g))),
ranking AS (
    SELECT *, row_number() OVER (PARTITION BY g, n_words ORDER BY round(rank, 6) DESC, phrase) AS place
    FROM (SELECT g, phrase, n_words, df, sum(weight) AS rank FROM weights GROUP BY ALL) WHERE rank > 1.000000001)"""


_HEADLINE_RANKING = _ranking_cte(_HEADLINE_TEXTS, "headline_id")
_DATED_TEXTS = f"""(
SELECT * FROM {_HEADLINE_TEXTS}
WHERE publish_date BETWEEN 10000000 AND 99999999 AND try_strptime(publish_date::VARCHAR, '%Y%m%d') IS NOT NULL)"""

PHRASE_WORDS = f"SELECT utterance_id, words FROM {CHAT_TEXTS}"

PHRASE_COUNTS = f"{phrase_counts_cte(CHAT_TEXTS, 'utterance_id')} SELECT t AS utterance_id, phrase, n_words, tf FROM counts"

BIGRAM_WEIGHTS = f"{_HEADLINE_RANKING} SELECT t AS headline_id, phrase, tf, df, weight FROM weights WHERE n_words = 2"

TOP_BIGRAMS = (
    f"{_HEADLINE_RANKING} SELECT phrase, df, rank, place FROM ranking WHERE n_words = 2"
)

TOP_TRIGRAMS = (
    f"{_HEADLINE_RANKING} SELECT phrase, df, rank, place FROM ranking WHERE n_words = 3"
)

CHAT_TOP_PHRASES = f"{_ranking_cte(CHAT_TEXTS, 'utterance_id')} SELECT phrase, n_words, df, rank, place FROM ranking"

MONTHLY_TOP_PHRASES = f"""
{_ranking_cte(_HEADLINE_TEXTS, "headline_id", "publish_month")}
SELECT g AS publish_month, phrase, n_words, df, rank, place::INT AS place FROM ranking WHERE place <= 10"""

PHRASE_TRENDS = f"""
{phrase_counts_cte(_DATED_TEXTS, "headline_id", "publish_month // 100 * 12 + publish_month % 100")},
held AS (SELECT g, phrase, count(*) AS n FROM counts WHERE n_words = 2 GROUP BY ALL),
months AS (SELECT g, publish_month, count(*) AS total FROM texts GROUP BY ALL),
changes AS (
    SELECT this.publish_month, phrase, n, n_before, n * prior.total - n_before * this.total AS gain,
        n / this.total - n_before / prior.total AS share_change
    FROM (
        SELECT g, phrase, coalesce(held.n, 0) AS n, coalesce(shifted.n, 0) AS n_before
        FROM held FULL JOIN (SELECT g + 1 AS g, phrase, n FROM held) shifted USING (g, phrase)) compared
    JOIN months this ON this.g = compared.g JOIN months prior ON prior.g = compared.g - 1)
SELECT publish_month, phrase, if(gain > 0, 'rising', 'falling') AS direction,
    row_number() OVER (PARTITION BY publish_month, gain > 0 ORDER BY abs(gain) DESC, phrase)::INT AS place,
    n, n_before, share_change
FROM changes WHERE gain <> 0 QUALIFY place <= 20"""

CONVERSATION_KEY_PHRASES = f"""
{_ranking_cte(_TURNS, "row_no")}
SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY round(score, 6) DESC, phrase)::INT AS place
FROM (SELECT conv_id, phrase, sum(weight) AS score FROM weights JOIN texts USING (t) WHERE n_words = 2 GROUP BY ALL)
QUALIFY place <= 5"""
