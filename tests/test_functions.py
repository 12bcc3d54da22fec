"""Tests for the tokenisers, stemmer and other column expressions against hand-computed examples."""

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, lower

from phrasemill.functions import dates, text, tokens
from phrasemill.functions.scores import log_likelihood_ratio
from phrasemill.functions.stemmer import stem
from phrasemill.plans.terms_sql import stems_sql
from tests.support import run_sql

# Words and their stems, from the examples in the algorithm's published description.
STEMS = """consign consign  consigned consign  consigning consign  consignment consign  consistency consist
    consistently consist  consolation consol  consolatory consolatori  consolidated consolid  consolingly consol
    consonant conson  conspicuously conspicu  conspiracy conspiraci  conspirators conspir  constable constabl
    constancy constanc  constant constant  knackeries knackeri  knaves knave  kneeling kneel  knees knee
    knightly knight  knitting knit  knives knive  knocker knocker  ties tie  cries cri  gas gas  this this  gaps gap
    kiwis kiwi  luxuriated luxuri  hopping hop  hoping hope  cry cri  by by  say say  generate generat
    general general  generously generous  communism communism  arsenal arsenal  studies studi  dying die  news news
    skies sky  succeeds succeed  herrings herring  agreed agre  feed feed  dog's dog  dogs' dog  'tis tis  's 's"""


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(spark, expression, examples, data_type="string"):
    assert (
        dict(zip(examples, evaluate(spark, expression, examples, data_type)))
        == examples
    )


def test_stemmer_matches_published_examples():
    words = STEMS.split()
    assert [stem(word) for word in words[::2]] == words[1::2]


def test_python_and_sql_stemmers_match_on_stacked_suffixes(small_tables):
    roots = "' y a ay by t hop sky gener commun bl fizz é𝒜 analog".split()
    suffixes = """s es ies ied sses us 's 's' ' eed eedly ed edly ing ingly y ly li
        tional ational izer ization ator alism
        aliti alli fulness ousli iviti biliti bli logi lessli alize icate ical ful ness ative ance er ible ement ent ion
        tion e l ll at ped""".split()
    words = [
        root + first + second
        for root in roots
        for first in ["", *suffixes]
        for second in ["", *suffixes]
    ]
    literal = " ".join(words).replace("'", "''")
    query = stems_sql(f"SELECT unnest(string_split('{literal}', ' ')) AS word")
    sql_result = run_sql(small_tables, f"FROM {query}").to_pydict()
    assert dict(zip(sql_result["word"], sql_result["stem"])) == {
        word: stem(word) for word in words
    }


def test_treebank_tokens(spark):
    examples = {
        "I can't, WON'T pay $1,250 at 7:30.": "I ca n't , WO N'T pay $ 1,250 at 7:30 .",
        "U.S. dogs' bones....ok--(yes)": "U.S. dogs ' bones ... .ok -- ( yes )",
        "it's done.. ": "it 's done..",
        "n't 's he'd've\tit's.\n": "n't 's he'd 've it 's .",
        "𝒜's “x”:y": "𝒜 's “ x ” : y",
        " ": "",
        None: "",
    }
    assert_expression_results(
        spark,
        tokens.treebank_tokens,
        {value: expected.split() for value, expected in examples.items()},
    )


def test_word_and_emoji_patterns(spark):
    sample = "Unless you're x² naïve きれい 1's"
    examples = {sample: sample.split(), "a é ́́": []}
    assert_expression_results(
        spark, lambda value: tokens.find_all(value, tokens.WORD_PATTERN), examples
    )
    expected = [":)", "ok", "☺", "hi", "!!", "👍", "🏽", "It's"]
    assert_expression_results(
        spark,
        lambda value: tokens.find_all(value, tokens.EMOJI_PATTERN),
        {":) ok ☺ hi!! é 👍🏽 It's.": expected},
    )
    assert_expression_results(
        spark,
        tokens.token_kind,
        {
            ":)": "art",
            "__": "word",
            "_-": "art",
            "☺": "symbol",
            "é": "word",
            "_": "word",
        },
    )


def test_is_number_matches_unicode_digits(spark):
    numerals = [
        char
        for char in map(chr, range(min(sys.maxunicode, 0xD7FF)))
        if char.isnumeric()
    ]
    assert evaluate(spark, text.is_number, numerals) == [
        char.isdigit() for char in numerals
    ]


def test_lower_uses_full_unicode_case_mapping(spark):
    assert_expression_results(
        spark, lower, {word: word.lower() for word in ["ΟΔΟΣ", "İstanbul", "ẞ"]}
    )


def test_whitespace_handling(spark):
    assert_expression_results(
        spark,
        text.is_blank,
        {None: True, "": True, " \u3000\x85\n": True, "\u200b": False, " a ": False},
    )
    assert_expression_results(
        spark, text.trim_white_space, {"\t a  b\r\n": "a  b", " ": "", None: None}
    )


def test_strip_special_chars(spark):
    assert_expression_results(
        spark,
        text.strip_special_chars,
        {" It's  [A_1] café \\^` ": "its [a] caf \\^`", "12 😀": None, None: None},
    )


def test_replacements_are_literal_and_ordered(spark):
    rules = [("aa", "a"), (".", "$1\\"), ("a$", "done")]
    assert_expression_results(
        spark,
        lambda value: text.replace_in_order(value, rules),
        {"aaaa.": "adone1\\", "x": "x", None: None},
    )


def test_ngrams_of_short_lists(spark):
    token_lists = [[], ["a"], ["a", "b"], ["a", "b", "c", "d"]]
    trigrams = evaluate(
        spark, lambda words: tokens.ngrams(words, 3), token_lists, "array<string>"
    )
    assert trigrams == [[], [], [], ["a b c", "b c d"]]


def test_date_functions(spark):
    validity = {20240229: True, 19000101: True} | dict.fromkeys(
        [20230229, 20231301, 1010101, 0, -20240101], False
    )
    assert_expression_results(spark, dates.is_calendar_date, validity, "int")
    assert_expression_results(
        spark,
        dates.month_of,
        {20240231: 202402, -150: -1, 99: 0, 2147483647: 21474836},
        "int",
    )
    assert_expression_results(
        spark, dates.next_month, {202312: 202401, 202401: 202402}, "int"
    )
    days = {
        "1969-12-31 23:59:59.999999Z": date(1969, 12, 31),
        "2024-03-10 23:00:00Z": date(2024, 3, 10),
    }
    assert_expression_results(
        spark, lambda value: dates.utc_day(value.cast("timestamp")), days
    )
    week_starts = {"2024-03-10 23:00:00Z": date(2024, 3, 4)}
    assert_expression_results(
        spark, lambda value: dates.utc_week_start(value.cast("timestamp")), week_starts
    )


def test_log_likelihood_ratio(spark):
    # Cases: "powerful computers" from Manning and Schütze (1999), table 5.12, and a single-word corpus.
    counts = [[10, 932, 934, 14_307_668], [4, 5, 5, 5]]
    scores = evaluate(
        spark,
        lambda n: log_likelihood_ratio(n[0], n[1], n[2], n[3]),
        counts,
        "array<bigint>",
    )
    assert scores == [pytest.approx(82.96, rel=0.01), 0]
