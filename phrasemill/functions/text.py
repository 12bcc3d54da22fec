"""String column expressions. Whitespace always means the Unicode White_Space property."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    lower,
    nullif,
    parse_json,
    regexp_replace,
    replace,
    trim,
    try_variant_get,
)

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Non-decimal Unicode digits, such as superscripts, subscripts and circled digits.
_OTHER_DIGITS = "".join(
    rf"\x{{{code:X}}}"
    for code in range(0x20000)
    if chr(code).isdigit() != chr(code).isdecimal()
)
DIGIT = rf"[\p{{Nd}}{_OTHER_DIGITS}]"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    # Most texts start with a visible ASCII character, and a range check is much cheaper than a regex match.
    return text.isNull() | ~(text.between("!", "~") | text.rlike(NOT_SPACE))


def is_number(word: Column) -> Column:
    """Return true if the word contains only digits. Unicode fraction characters do not count as digits."""
    # Most words start with an ASCII letter, and a range check is much cheaper than a regex match.
    return ~word.between("A", "~") & word.rlike(rf"\A{DIGIT}++\z")


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing whitespace. The built-in ``trim`` only handles U+0020."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def strip_special_chars(text: Column) -> Column:
    """Normalise text to lowercase ASCII letters, ``[ \\ ] ^ ``` and single spaces. Return null if nothing remains."""
    filtered = regexp_replace(text, rf"[^a-zA-Z\[\]\\^`{SPACE}]+", "")
    collapsed = trim(regexp_replace(filtered, f"{SPACE}+", " "))
    return nullif(lower(collapsed), lit(""))


def string_lists(lists: Sequence[Sequence[str]]) -> Column:
    """Build an ``array<array<string>>`` literal, sent to the JVM as one JSON string rather than element by element."""
    return try_variant_get(
        parse_json(lit(json.dumps(list(lists)))), "$", "array<array<string>>"
    )


def replace_in_order(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ``(old, new)`` literal replacements sequentially, each to the previous result."""
    return aggregate(
        string_lists(rules), text, lambda acc, rule: replace(acc, rule[0], rule[1])
    )
