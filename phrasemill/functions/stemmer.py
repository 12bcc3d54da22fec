"""The English Snowball (Porter2) stemmer, implemented from its published description (Snowball 2.0, 2019)."""

from __future__ import annotations

import re

# Special cases: words with a fixed stem, and words left unchanged after plural removal (step 1a).
_STEM_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
_STEP_1A_INVARIANTS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# The suffix tables of steps 2, 3 and 4: suffix -> replacement.
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Suffixes that are only replaced after one of these letters.
_REQUIRED_PRECEDING_LETTERS = {
    "ogi": tuple("l"),
    "li": tuple("cdeghkmnrt"),
    "ion": tuple("st"),
}

_VOWEL = re.compile("[aeiouy]")
_SYLLABLE_END = re.compile("[aeiouy][^aeiouy]")
_SPECIAL_PREFIX = re.compile("gener|commun|arsen")
_CONSONANT_Y = re.compile(r"(\A|[aeiouy])y")
_SHORT_SYLLABLE = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|\A[aeiouy][^aeiouy])\Z")
_POSSESSIVE = re.compile(r"'(?:s'?)?\Z")
_VERB_SUFFIX = re.compile(r"(eed|ed|ing)(?:ly)?\Z")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

# Fast path: every rule matches a suffix, so words with none of these endings can skip all rules.
_SUFFIX_ENDS = frozenset(suffix[-2:] for suffix in (*_STEP_2, *_STEP_3, *_STEP_4))
_OTHER_ENDS = ("'", "s", "ed", "ing", "y", "Y", "e", "ll")


def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if word in _STEM_EXCEPTIONS:
        return _STEM_EXCEPTIONS[word]
    if len(word) < 3:
        return word
    word = word.removeprefix("'")
    if word[-2:] not in _SUFFIX_ENDS and not word.endswith(_OTHER_ENDS):
        return word.replace("Y", "y")
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    prefix_match = _SPECIAL_PREFIX.match(word)
    r1 = prefix_match.end() if prefix_match else _region_after(word, 0)
    r2 = _region_after(word, r1)

    word = _strip_plural_suffix(_POSSESSIVE.sub("", word))
    if word in _STEP_1A_INVARIANTS:
        return word
    word = _strip_verb_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    word = _replace_longest_suffix(word, _STEP_2, r1)
    word = _replace_longest_suffix(word, _STEP_3, r2 if word.endswith("ative") else r1)
    word = _replace_longest_suffix(word, _STEP_4, r2)
    return _strip_final_letter(word, r1, r2).replace("Y", "y")


def _region_after(word: str, start: int) -> int:
    match = _SYLLABLE_END.search(word, start)
    return match.end() if match else len(word)


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-3] + ("i" if len(word) > 4 else "ie")
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    suffix_match = _VERB_SUFFIX.search(word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    is_short = len(base) == r1 and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_longest_suffix(
    word: str, replacements: dict[str, str], region_start: int
) -> str:
    """Replace the longest matching suffix if it starts at or after ``region_start``. Shorter ones are not tried."""
    if word[-2:] not in _SUFFIX_ENDS:
        return word
    for suffix_start in range(max(len(word) - 7, 0), len(word) - 1):
        base = word[:suffix_start]
        suffix = word[suffix_start:]
        if suffix in replacements:
            should_replace = suffix_start >= region_start and base.endswith(
                _REQUIRED_PRECEDING_LETTERS.get(suffix, "")
            )
            return base + replacements[suffix] if should_replace else word
    return word


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not _SHORT_SYLLABLE.search(base))
    ):
        return base
    return base if word.endswith("ll") and len(base) >= r2 else word
