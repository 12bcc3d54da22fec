"""Finding personal data by bootstrapped contextual extraction, with built-in functions only.

Strict rules find the seeds: email addresses, IP addresses, card numbers and phone numbers. The words around them are
patterns, such as "write to _". Patterns and the identifiers they surround form a graph over the whole corpus, which is
scored in turns (Agichtein and Gravano, 2000): a pattern by the share of its identifiers that are known to be of a
kind, an identifier by the confident patterns it stands in. This finds what the rules miss, like "jo[at]example.org" or
a phone number without its country code, and each find can make further patterns confident.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    product,
    regexp_count,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from phrasemill.llm.corpus import DOC_KEY, Corpus
from phrasemill.llm.spans import let, find_spans, with_island_ids
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

KINDS = ("email", "ip", "card", "phone")

# Look-behinds and possessive repeats change no match. They keep long runs from taking quadratic time or a deep stack.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Anything shaped like an identifier: joined runs of letters and digits with a digit, "@", "_" or "[at]" among them.
_IDENTIFIER_SEPARATOR = (
    r"[_.@%+/-]|\x20?[\[(](?:at|dot)[\])]\x20?|(?<=[0-9])(?:\)\x20?|\x20\(?)(?=[0-9])"
)
_IDENTIFIER = (
    r"(?<![\p{L}\p{N}_.@%+/-])(?:[+(](?=[0-9])|(?=[\p{L}.%+/-]*+(?:[0-9@_]|\x20?[\[(]at[\])])))"
    rf"@?[\p{{L}}\p{{N}}]++(?:(?:{_IDENTIFIER_SEPARATOR})[\p{{L}}\p{{N}}]++)*+"
)
_IDENTIFIER_LENGTH_RANGE = (5, 100)

# A pattern's confidence is the lower end of a one-sided 95% Wilson interval, so little evidence counts for little.
_Z_SCORE = 1.645


@dataclass(frozen=True)
class BootstrapSettings:
    """Patterns discover identifiers from ``min_confidence`` on. A find is at most ``max_hops`` patterns from a seed."""

    min_confidence: float = 0.5
    max_hops: int = 3


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``spans`` in text order, each with ``start``, ``end``, ``kind``, ``confidence`` and ``by_rule``.

    ``known`` may list further seeds as ``value`` and ``kind``, also of new kinds. Matches of the rules are always
    reported, and may overlap across kinds; nothing else is reported where it touches one. Null and empty texts have no
    spans. Repeated rows get equal results, and repeats add no evidence. Equally likely kinds go by name, last first.
    """
    corpus = Corpus(docs, id_col, text_col)
    mentions = materialize(_extract_mentions(corpus), "mentions")
    seeds = mentions.filter("by_rule").select("instance", "kind")
    if known is not None:
        seeds = seeds.union(
            known.select(xxhash64(lower("value")), "kind").filter("kind IS NOT NULL")
        )
    scores = _bootstrap(
        mentions, seeds.distinct().withColumn("confidence", lit(1.0)), settings
    )

    likeliest = scores.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    found = Lookup(likeliest, ["instance"]).attach(
        mentions.filter("NOT by_rule").drop("kind"), best="best"
    )
    reported = mentions.filter("by_rule").withColumn("confidence", lit(1.0))
    reported = reported.unionByName(found.select("*", "best.*").drop("best"))
    span = struct("start", "end", "kind", "confidence", "by_rule")
    spans = reported.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return corpus.result(corpus.attach(spans), spans=coalesce("spans", array()))


def find_rule_matches(text: Column) -> Column:
    """The spans that the strict rules accept. A match that fails its check is not tried again in part."""

    def n_digits(span: Column) -> Column:
        return regexp_count(span["value"], lit("[0-9]"))

    def is_address(span: Column) -> Column:
        return forall(
            split(span["value"], r"\."), lambda part: part.try_cast("int") <= 255
        )

    return concat(
        when(text.contains("@"), find_spans(text, _EMAIL, "email")).otherwise(array()),
        F.filter(find_spans(text, _IP, "ip"), is_address),
        F.filter(
            find_spans(text, _CARD, "card"),
            lambda span: n_digits(span).between(13, 19) & _passes_luhn(span),
        ),
        F.filter(
            find_spans(text, _PHONE, "phone"),
            lambda span: n_digits(span).between(9, 15),
        ),
    )


def _passes_luhn(span: Column) -> Column:
    digits = regexp_extract_all(reverse(span["value"]), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = transform(digits, lambda digit, no: digit * (1 + no % 2))
    checksum = aggregate(
        weighted,
        lit(0),
        lambda total, term: total + when(term > 9, term - 9).otherwise(term),
    )
    return checksum % 10 == 0


def _extract_mentions(corpus: Corpus) -> DataFrame:
    """Rule matches and other identifiers, with their ``patterns``. Only hashes of both are kept, never the data."""
    shaped = find_spans(corpus.text, _IDENTIFIER, "unknown")
    shaped = F.filter(
        shaped, lambda span: length(span["value"]).between(*_IDENTIFIER_LENGTH_RANGE)
    )
    found = corpus.rows.select(
        *DOC_KEY, inline(concat(find_rule_matches(corpus.text), shaped))
    ).select(
        *DOC_KEY,
        "kind",
        "start",
        "end",
        col("kind").isin(*KINDS).alias("by_rule"),
        xxhash64(lower("value")).alias("instance"),
        _context_pattern_hashes().alias("patterns"),
    )
    islands = with_island_ids(found.distinct(), DOC_KEY, col("start"), col("end"))
    ruled = islands.withColumn(
        "is_ruled", bool_or("by_rule").over(Window.partitionBy(*DOC_KEY, "island"))
    )
    return ruled.filter("by_rule OR NOT is_ruled").select(found.columns)


def _context_pattern_hashes() -> Column:
    """Hashes of the two words before a mention, of the words on either side, and of the two after, where there are."""

    def words(context: str) -> Column:
        return regexp_extract_all(lower(context), lit(r"[\p{L}\p{N}]+|[:=#]"), 0)

    def frames(sides: Column) -> Column:
        near = [
            try_element_at(sides[side], lit(no))
            for side, no in ((0, -2), (0, -1), (1, 1), (1, 2))
        ]
        return array(
            *(
                concat(lit(f"{no} "), near[no], lit(" "), near[no + 1])
                for no in range(3)
            )
        )

    present = array_compact(let(array(words("before"), words("after")), frames))
    return transform(present, lambda frame: xxhash64(frame))


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """The ``confidence`` of each ``instance`` and ``kind``: the seeds, and what confident patterns add to them."""
    edges = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct(),
        "pattern-graph",
    )
    degrees = edges.groupBy("pattern").agg(count("*").alias("n"))
    # Most patterns have too few instances to be confident even if all of them agreed.
    promising = Lookup(
        degrees.filter(
            _wilson_lower_bound(col("n"), col("n")) >= settings.min_confidence
        ),
        ["pattern"],
        uses="n",
    )
    edges = materialize(promising.attach(edges, n="n"), "pattern-graph")

    scores = Lookup(seeds, ["instance"])
    seeds = scores.table
    for _ in range(settings.max_hops):
        votes = scores.attach(edges, kind="kind", confidence="confidence").groupBy(
            "pattern", "n", "kind"
        )
        rated = votes.agg(
            _wilson_lower_bound(F.sum("confidence"), col("n")).alias("confidence")
        )
        patterns = Lookup(
            rated.filter(col("confidence") >= settings.min_confidence),
            ["pattern"],
            uses="n",
        )
        if patterns.table.isEmpty():
            break
        support = (
            patterns.attach(edges, kind="kind", confidence="confidence")
            .select(seeds.columns)
            .union(seeds)
        )
        any_is_right = F.round(1 - product(1 - col("confidence")), 9).alias(
            "confidence"
        )
        scores = Lookup(
            support.groupBy("instance", "kind").agg(any_is_right), ["instance"]
        )
    return scores.table


def _wilson_lower_bound(hits: Column, n: Column) -> Column:
    return F.round(
        (
            hits
            + _Z_SCORE**2 / 2
            - _Z_SCORE * sqrt(hits * (1 - hits / n) + _Z_SCORE**2 / 4)
        )
        / (n + _Z_SCORE**2),
        9,
    )
