"""Finding secrets by linking the parts of a credential, with built-in functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Some parts are unmistakable and always
reported. Others are weak: a user name, a URL or a random-looking string is mostly harmless alone. A weak part is
reported only if a complementary one stands close by in the same scope, that is, the same paragraph or section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from phrasemill.llm.corpus import DOC_KEY, Corpus
from phrasemill.llm.spans import let, find_spans, with_island_ids
from phrasemill.sources.scratch import materialize

STRONG_KINDS = ("assign", "access", "hex")
SECRET_KINDS = ("assign", "hex", "weak_assign", "url_password", "random")

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_MIN_ASSIGNED_CHARS = 6

# The names that settings give to the parts of a credential.
_SECRET_NAME = "(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|token|key|auth)"
_IDENTIFIER_NAME = "(?:user(?:_?name)?|login|account|(?:client|app|key|user)_?id)"
_ENDPOINT_NAME = "(?:host(?:name)?|server|endpoint)"

_PATTERNS = {
    "assign": _SECRET_ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "weak_assign": rf"""(?i)(?<![a-z]){_SECRET_NAME}{_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,}}+""",
    "url_password": r":(?<=://[^\s:/@]{1,64}:)[^\s/@]{1,256}+(?=@)",
    "random": r"(?<![A-Za-z0-9+/_.:-])(?=[A-Za-z0-9+/_-]{20})[A-Za-z0-9+/_-]++={0,2}",
    "identifier": rf"""(?i)(?<![a-z]){_IDENTIFIER_NAME}{_ASSIGNMENT_OPERATOR}[\w.@-]{{3,}}+""",
    "endpoint": rf"""(?i)(?<![a-z0-9+])(?:[a-z][a-z0-9+]*+://|{_ENDPOINT_NAME}{_ASSIGNMENT_OPERATOR}(?!\w++://))[^\s/"',;<>]++""",
    # A blank line, a section header like "[staging]" or a rule like "---" ends a scope.
    "break": r"\n[\x20\t]*+(?:\[[^\[\]\n]++\]|-{3,}+)?[\x20\t\r]*+(?=\n)",
}


def find_credentials(
    docs: DataFrame, max_gap: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``spans`` in text order, each with ``start``, ``end``, ``kind`` and ``is_linked``.

    A secret and an identifier or endpoint are linked if they share a scope and at most ``max_gap`` characters lie
    between them. ``STRONG_KINDS`` are reported even if unlinked; a weak secret that touches one of them is not reported
    again. Null and empty texts have no spans, and repeated rows get equal results.
    """
    corpus = Corpus(docs, id_col, text_col)
    parts = materialize(_find_candidate_parts(corpus), "credential-parts")
    strong = parts.filter(col("part.kind").isin(*STRONG_KINDS)).withColumn(
        "is_linked", lit(False)
    )
    linked = _find_linked_parts(parts, max_gap).withColumn("is_linked", lit(True))
    reported = strong.unionByName(linked).select("scope.*", "part", "is_linked")
    reported = reported.groupBy(*DOC_KEY, "part").agg(
        F.max("is_linked").alias("is_linked")
    )
    span = col("part").withField("is_linked", col("is_linked"))
    spans = reported.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return corpus.result(corpus.attach(spans), spans=coalesce("spans", array()))


def _find_candidate_parts(corpus: Corpus) -> DataFrame:
    """Every candidate ``part`` with its ``scope``: the document's key and the number of breaks before it."""

    def found(*kinds: str) -> Column:
        return concat(
            *(find_spans(corpus.text, _PATTERNS[kind], kind) for kind in kinds)
        )

    def is_sound(span: Column) -> Column:
        kind, value = span["kind"], span["value"]
        is_long = (
            length(regexp_extract(value, _SECRET_ASSIGNMENT, 2)) >= _MIN_ASSIGNED_CHARS
        )
        is_varied = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        return (
            when(kind == "assign", is_long)
            .when(kind == "random", is_varied)
            .otherwise(True)
        )

    def with_surroundings(anchors: Column) -> Column:
        # Most texts hold no secret, and need no search for what could only be linked to one.
        return when(
            size(anchors) > 0, concat(anchors, found("identifier", "endpoint", "break"))
        )

    anchors = F.filter(found("access", *SECRET_KINDS), is_sound)
    marks = corpus.rows.select(
        *DOC_KEY, inline(let(anchors, with_surroundings))
    ).select(*DOC_KEY, "start", "end", "kind")
    n_breaks = count_if(col("kind") == "break").over(
        Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    )
    scoped = marks.distinct().withColumn("n_breaks", n_breaks).filter("kind != 'break'")

    is_strong = col("kind").isin(*STRONG_KINDS)
    is_secret = col("kind").isin(*SECRET_KINDS)
    rivals = [*DOC_KEY, is_strong | is_secret]
    islands = with_island_ids(scoped, rivals, col("start"), col("end"))
    ranked = islands.withColumn(
        "has_strong", bool_or(is_strong).over(Window.partitionBy(*rivals, "island"))
    )
    return ranked.filter(is_strong | ~col("has_strong")).select(
        struct(*DOC_KEY, "n_breaks").alias("scope"),
        struct("start", "end", "kind").alias("part"),
    )


def _find_linked_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """The parts that have a complement, some more than once.

    The interval join is an equi-join on stretches of text. Few parts fit into one, however many a scope holds.
    """

    def stretches(reach: int) -> Column:
        first, last = (
            floor(at / (max_gap + 1))
            for at in (col("part.start") - reach, col("part.end") + reach)
        )
        return explode(sequence(first, last)).alias("stretch")

    is_secret = col("part.kind").isin(*SECRET_KINDS)
    secrets = parts.filter(is_secret).select(
        "scope", col("part").alias("secret"), stretches(max_gap)
    )
    others = parts.filter(~is_secret).select(
        "scope", col("part").alias("other"), stretches(0)
    )
    gap = greatest(
        col("other.start") - col("secret.end"), col("secret.start") - col("other.end")
    )
    pairs = secrets.join(others, ["scope", "stretch"]).filter(gap <= max_gap)
    return pairs.select("scope", explode(array("secret", "other")).alias("part"))
