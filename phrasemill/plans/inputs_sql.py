"""Shared DuckDB SQL for the other ``*_sql`` modules. Input tables must be registered as views of the same names."""

SPACES = r"\t-\r\x{85}\pZ"
NOT_SPACE = f"[^{SPACES}]"
_OTHER_DIGITS = "".join(
    char for char in map(chr, range(0x20000)) if char.isdigit() and not char.isdecimal()
)
NUMBER = rf"[\p{{Nd}}{_OTHER_DIGITS}]+"
WORD = r"[\pL\pN_][\pL\pN_'']+"
SYMBOL = rf"[^[:ascii:]{SPACES}\pL\pN]"
WORD_ART_OR_SYMBOL = f"{WORD}|[[:punct:]]{{2,}}|{SYMBOL}"

IS_COMPLETE = f"""(publish_date IS NOT NULL
    AND regexp_matches(headline_id, '{NOT_SPACE}') AND regexp_matches(headline_text, '{NOT_SPACE}'))"""


def cleaned_headlines_sql(condition: str = "true") -> str:
    """Build a query for the latest complete record per headline, among the rows matching ``condition``."""
    return f"""
SELECT headline_id, publish_date, headline_text, received_at FROM headlines WHERE {IS_COMPLETE} AND {condition}
QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY received_at DESC, headline_text, publish_date) = 1"""


HEADLINES = f"(SELECT *, (publish_date // 100)::INT AS publish_month FROM ({cleaned_headlines_sql()}))"
UTTERANCES = "(SELECT DISTINCT * FROM utterances)"


def trim_sql(text_col: str) -> str:
    """Build an expression that strips leading and trailing whitespace from ``text_col``."""
    return f"regexp_replace({text_col}, '^[{SPACES}]+|[{SPACES}]+$', '', 'g')"


def stopwords(*lists: str) -> str:
    """Build a single-row subquery with the stopwords from ``lists`` as ``stop`` and, lowercased, as ``lower_stop``."""
    return f"""(
SELECT coalesce(list(word), []) AS stop, coalesce(list(lower(word)), []) AS lower_stop
FROM (SELECT {trim_sql("entry")} AS word FROM stopword_lists WHERE list_name IN {list(lists)}) WHERE word <> '')"""


def with_cloud_words(
    source: str,
    text_col: str,
    pattern: str = WORD,
    lists: tuple[str, ...] = ("cloud",),
    keep: str | None = None,
) -> str:
    """Add ``matches`` and ``words`` from ``text_col`` to ``source``; ``keep`` overrides the default number filter."""
    keep = keep or f"NOT regexp_full_match(w, '{NUMBER}')"
    return f"""(
SELECT texts.*, regexp_extract_all(coalesce({text_col}, ''), '{pattern}') AS matches,
    [w FOR w IN [regexp_replace(m, '''[sS]$', '') FOR m IN matches IF NOT list_contains(lower_stop, lower(m))]
        IF {keep}] AS words
FROM {source} texts, {stopwords(*lists)})"""


def treebank_tokens_sql(text_col: str) -> str:
    """Build an expression that splits ``text_col`` into a list of Treebank tokens."""
    fragments = rf"regexp_extract_all(coalesce({text_col}, ''), '(?s)\.\.\.|--|[,:][0-9]|[a-zA-Z]+|.')"
    punct_pattern = r"""\.\.\.|--|[,:;@#$%&?!()\[\]{}<>"“”‘’«»]"""
    padded = f"array_to_string([if(regexp_full_match(a, '{punct_pattern}'), ' ' || a || ' ', a) FOR a IN {fragments}], '')"
    period_split = rf"regexp_replace(coalesce({padded}, ''), '([^.{SPACES}])\.[{SPACES}]*$', '\1 .')"
    clitic_split = r"regexp_replace(piece, '(?i)^(.+)(n''t|''s|''m|''d|''ll|''re|''ve|'')$', '\1 \2')"
    return f"flatten([string_split({clitic_split}, ' ') FOR piece IN regexp_extract_all({period_split}, '{NOT_SPACE}+')])"


def with_phrase_words(source: str, text_col: str) -> str:
    """Add a ``words`` column to ``source`` with the lowercase tokens used to build n-grams."""
    return rf"""(
SELECT texts.* EXCLUDE (tokens),
    flatten([regexp_extract_all(lower(t), '[\pL\pN_]{{2,}}') FOR t IN tokens IF NOT list_contains(stop, t)]) AS words
FROM (SELECT *, {treebank_tokens_sql(text_col)} AS tokens FROM {source}) texts, {stopwords("ngram")})"""
