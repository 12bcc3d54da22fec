"""DuckDB SQL equivalents of the queries in ``plans.words``."""

from phrasemill.plans.inputs_sql import (
    HEADLINES,
    NUMBER,
    SYMBOL,
    UTTERANCES,
    WORD_ART_OR_SYMBOL,
    stopwords,
    trim_sql,
    with_cloud_words,
)

FILE_WORDS = with_cloud_words("text_files", "body")
HEADLINE_WORDS = with_cloud_words(HEADLINES, "headline_text")
DOCUMENT_WORDS = with_cloud_words("documents", "text")
CHAT_WORDS = with_cloud_words(UTTERANCES, "utterance_text")
CHAT_WORDS_AND_EMOJI = with_cloud_words(
    UTTERANCES, "utterance_text", WORD_ART_OR_SYMBOL
)


def _merge_variants_cte(prefix: str) -> str:
    """Build the CTEs that merge case and plural variants.

    They read ``<prefix>_seen`` and define ``<prefix>_uses`` (each occurrence with its term) and ``<prefix>_terms``.
    """
    return f"""
{prefix}_uses AS MATERIALIZED (
    SELECT seen.*, singular IS NOT NULL AS is_plural, if(is_plural, w[:-2], w) AS spelling, lower(spelling) AS term
    FROM {prefix}_seen seen
    LEFT JOIN (SELECT DISTINCT g, lower(w) AS singular FROM {prefix}_seen WHERE singular NOT LIKE '%s') known
        ON known.g IS NOT DISTINCT FROM seen.g AND lower(w) = singular || 's'),
{prefix}_terms AS MATERIALIZED (
    SELECT g, term, first(spelling ORDER BY uses DESC, met) AS word,
        sum(uses)::BIGINT AS n, sum(plurals)::BIGINT AS n_plural
    FROM (SELECT g, term, spelling, count(*) AS uses, count(*) FILTER (is_plural) AS plurals,
            min({{'plural': is_plural, 'text': t, 'position': i}}) AS met
        FROM {prefix}_uses GROUP BY g, term, spelling)
    GROUP BY g, term)"""


def _log_likelihood(k: str, n: str, p: str) -> str:
    return f"(({k}) * ln(greatest({p}, 1e-10)) + (({n}) - ({k})) * ln(greatest(1 - {p}, 1e-10)))"


def word_counts_cte(
    source: str, order_key: str, group_key: str = "0", chained: bool = False
) -> str:
    """Build a WITH clause that counts ``words`` in ``source`` per group ``g``, ending in the word cloud ``entries``."""
    return f"""
WITH word_seen AS MATERIALIZED (
    SELECT {group_key} AS g, {order_key} AS t, generate_subscripts(words, 1) AS i, unnest(words) AS w FROM {source}),
pair_seen AS MATERIALIZED (
    SELECT g, t, i, pair AS w
    FROM (
        SELECT *, lag(w) OVER ({"" if chained else "PARTITION BY t"} ORDER BY t, i) || ' ' || w AS pair FROM word_seen)
    WHERE pair IS NOT NULL),
{_merge_variants_cte("word")},
{_merge_variants_cte("pair")},
forms AS MATERIALIZED (
    SELECT DISTINCT uses.g, lower(w) AS lower_form, is_plural, uses.term, word, n
    FROM word_uses uses JOIN word_terms terms ON uses.g IS NOT DISTINCT FROM terms.g AND uses.term = terms.term),
scored AS MATERIALIZED (
    SELECT pair.g, pair.term, pair.word, pair.n AS c, one.n AS a, two.n AS b, [one.term, two.term] AS members,
        if(total <= a OR total <= b, 0, 2 * (
            {_log_likelihood("c", "a", "c / a")} + {_log_likelihood("b - c", "total - a", "(b - c) / (total - a)")}
            - {_log_likelihood("c", "a", "b / total")} - {_log_likelihood("b - c", "total - a", "b / total")})) AS score
    FROM pair_terms pair
    JOIN forms one ON one.g IS NOT DISTINCT FROM pair.g AND one.lower_form = split_part(pair.term, ' ', 1)
    JOIN forms two ON two.g IS NOT DISTINCT FROM pair.g AND two.lower_form = split_part(pair.term, ' ', 2)
    JOIN (SELECT g, count(*) AS total FROM word_seen GROUP BY g) totals ON totals.g IS NOT DISTINCT FROM pair.g),
discounts AS (
    SELECT g, member, sum(c)::BIGINT AS taken
    FROM (SELECT g, unnest(members) AS member, c FROM scored WHERE score > 30) GROUP BY g, member),
entries AS (
    SELECT terms.g, term, word, false AS is_pair, terms.n - coalesce(taken, 0) AS n, terms.n AS n_before
    FROM word_terms terms LEFT JOIN discounts ON discounts.g IS NOT DISTINCT FROM terms.g AND member = term
    WHERE terms.n > coalesce(taken, 0)
    UNION ALL
    SELECT g, term, word, true, c, c FROM scored WHERE score > 30)"""


_FILE_COUNTS_CTE = word_counts_cte(FILE_WORDS, "file_id")
_FIVE_CHARACTER_WORDS = with_cloud_words("text_files", "body", r"[\pL\pN_]{5}")

CLOUD_WORDS = (
    f"SELECT utterance_id, len(matches)::INT AS n_matches, words FROM {CHAT_WORDS}"
)

FIVE_CHARACTER_COUNTS = f"""
SELECT lower(w) AS word, count(*) AS n, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest(words) AS w FROM {_FIVE_CHARACTER_WORDS}) GROUP BY word"""

EMOJI_WORD_COUNTS = f"""
SELECT lower(w) AS token, CASE
    WHEN regexp_full_match(token, '{SYMBOL}') THEN 'symbol'
    WHEN regexp_full_match(token, '[[:punct:]]{{2,}}') AND NOT regexp_matches(token, '^_[_'']') THEN 'art'
    ELSE 'word' END AS kind,
    count(*) AS n, count(DISTINCT utterance_id) AS n_utterances
FROM (SELECT utterance_id, unnest(words) AS w FROM {CHAT_WORDS_AND_EMOJI}) GROUP BY token"""

LONG_WORD_COUNTS = f"""
{word_counts_cte(with_cloud_words("text_files", "body", keep="length(w) >= 5"), "file_id")}
SELECT term, n, regexp_full_match(term, '{NUMBER}') AS is_number FROM word_terms"""

FILTERED_SEGMENTS = f"""
SELECT file_id, coalesce(array_to_string(kept, ' '), '') AS filtered_text, len(kept)::INT AS n_segments
FROM (
    SELECT file_id, [s FOR s IN [{trim_sql("piece")} FOR piece IN string_split(coalesce(body, ''), '/')]
        IF length(s) > 1 AND NOT list_contains(stop, s)] AS kept
    FROM text_files, {stopwords("segment")} WHERE kind = 'segmented')"""

SPACE_SPLIT_COUNTS = """
SELECT lower(piece) AS word, count(*) AS n FROM (SELECT unnest(string_split(body, ' ')) AS piece FROM text_files)
WHERE NOT regexp_matches(piece, '^(a|the|to|in|for|of|or|by|with|is|on|that|be)') GROUP BY word"""

SPELLING_COUNTS = f"""
SELECT spelling, lower(spelling) AS lower_form, count(*) AS n,
    sum(count(*)) OVER (PARTITION BY lower(spelling))::BIGINT AS n_lower_form, min(file_id) AS first_file_id
FROM (SELECT file_id, unnest(words) AS spelling FROM {FILE_WORDS}) GROUP BY spelling"""

MERGED_WORD_COUNTS = (
    f"{_FILE_COUNTS_CTE} SELECT term, word, n, n_plural FROM word_terms"
)

STANDARD_FORMS = (
    f"{_FILE_COUNTS_CTE} SELECT lower_form, is_plural, term, word FROM forms"
)

CASE_MERGED_COUNTS = f"""
SELECT lower(w) AS term, first(w ORDER BY uses DESC, met) AS word, sum(uses)::BIGINT AS n, count(*)::INT AS n_spellings
FROM (
    SELECT w, count(*) AS uses, min([doc_id, i]) AS met
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS w FROM {DOCUMENT_WORDS}) GROUP BY w)
GROUP BY term"""

CHAINED_PAIR_COUNTS = f"""
SELECT first_word, second_word, count(*) FILTER (i > 1) AS n_within, count(*) FILTER (i = 1) AS n_across
FROM (
    SELECT lower(lag(w) OVER (ORDER BY publish_date, headline_id, i)) AS first_word, lower(w) AS second_word, i
    FROM (SELECT publish_date, headline_id, generate_subscripts(words, 1) AS i, unnest(words) AS w
        FROM {HEADLINE_WORDS}))
WHERE first_word IS NOT NULL GROUP BY first_word, second_word"""

MERGED_PAIR_COUNTS = f"{_FILE_COUNTS_CTE} SELECT term, word, n FROM pair_terms"

COLLOCATION_SCORES = f"""
{_FILE_COUNTS_CTE}
SELECT term, c AS n, a AS n_first, b AS n_second, if(scored.score < 0.01, 0, scored.score) AS score,
    scored.score > 30 AS is_collocation
FROM scored"""

HEADLINE_COLLOCATIONS = f"""
{word_counts_cte(HEADLINE_WORDS, "headline_id")}
SELECT term, word, c AS n, n_headlines, score
FROM scored JOIN (SELECT term, count(DISTINCT t) AS n_headlines FROM pair_uses GROUP BY term) USING (term)
WHERE score > 30"""

DISCOUNTED_WORD_COUNTS = (
    f"{_FILE_COUNTS_CTE} SELECT term, word, is_pair, n, n_before FROM entries"
)
