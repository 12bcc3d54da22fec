"""Corpus-wide exact and fuzzy line deduplication using prefix filtering and edit similarity.

Texts are split on line feeds, and lines are compared word by word after normalisation: text is lowercased, ASCII
punctuation is removed, all digits are treated as equal, and each ideograph counts as a word. Two lines match if their
word-level edit distance (substitutions, insertions and deletions) is within the threshold.

Lines are bucketed by their rarest word n-grams and compared with lines of similar length in the same bucket. Every
matching pair shares a bucket, so the result equals that of an all-pairs comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from phrasemill.llm import stars
from phrasemill.llm.corpus import ALNUM_WORD_PATTERN, DOC_KEY, Corpus, document_sort_key
from phrasemill.llm.kernels.edits import are_within_edits
from phrasemill.llm.kernels.line_tiles import find_tile_edges
from phrasemill.llm.kernels.lines import (
    PARITY_COLUMNS,
    PrefixFilter,
    normalise,
    find_shared_buckets_in_range,
    sketch_lines,
)
from phrasemill.llm.spans import let
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

# Approximate sample size for estimating n-gram frequencies. Affects performance, but not the result.
SAMPLE_WORDS = 1_000_000
SAMPLE_LINE_CHARS = 10_000

# In buckets up to this size, lines with no candidate match are pruned before any text is fetched.
# Pruning checks every pair in a single task, so larger buckets are left to the star and tile comparisons.
SCREENED_BUCKET_SIZE = 1024

# Extra hubs find large groups that do not contain a bucket's first hub. The remaining lines are compared in tiles.
EXTRA_HUBS = 4
WORDS_PER_TILE_SIDE = 250_000


@dataclass(frozen=True)
class LineSettings:
    """Line deduplication settings.

    ``min_percent`` is the minimum edit similarity, as a percentage: 1 - word edits / word count of the longer line.
    """

    min_percent: int = 80
    fold_digits: bool = True

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("The least similarity is above 0 and at most 100 percent.")


def dedupe_lines(
    docs: DataFrame,
    settings: LineSettings = LineSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across ``docs``, keeping the first occurrence in each connected component of matching lines.

    Occurrences are ordered by id (nulls last), then by line number. Adds ``n_lines``, the original line count, and
    ``removed_lines``, the zero-based indices of the removed lines. Lines with no words are always kept, a null text
    stays null and has no lines, and a text that loses all its lines becomes empty. Rows with the same id and text are
    returned once.
    """
    corpus = Corpus(docs, id_col, text_col)
    return corpus.result(
        _with_removed_lines(corpus, settings),
        **{text_col: _remaining_text(corpus[text_col])},
        n_lines=coalesce(array_size(split(corpus[text_col], "\n")), lit(0)).cast(
            "long"
        ),
        removed_lines=coalesce("removed", array()),
    )


def drop_repeated_lines(
    docs: DataFrame,
    settings: LineSettings = LineSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate like ``dedupe_lines``, but add no columns and drop documents that lose all their words."""
    corpus = Corpus(docs, id_col, text_col)
    n_lines_with_words = size(
        F.filter(split(corpus.text, "\n"), lambda line: line.rlike(ALNUM_WORD_PATTERN))
    )
    remaining_docs = _with_removed_lines(corpus, settings).filter(
        col("removed").isNull() | (size("removed") < n_lines_with_words)
    )
    return corpus.result(
        remaining_docs, **{text_col: _remaining_text(corpus[text_col])}
    )


def _with_removed_lines(corpus: Corpus, settings: LineSettings) -> DataFrame:
    docs = corpus.distinct_rows()
    duplicates = (
        _group_duplicate_lines(corpus, docs, settings)
        .filter("place != group_first")
        .select("place.*")
    )
    return corpus.attach(
        duplicates.groupBy(*DOC_KEY).agg(
            sort_array(collect_list("line_no")).alias("removed")
        ),
        rows=docs,
    )


def _remaining_text(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return when(col("removed").isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _group_duplicate_lines(
    corpus: Corpus, docs: DataFrame, settings: LineSettings
) -> DataFrame:
    fold_digits = settings.fold_digits
    sketch_udf = arrow_udf(
        lambda lines: sketch_lines(lines, fold_digits),
        ", ".join(
            [
                "n_words bigint, digest binary, tag bigint",
                *(f"{name} bigint" for name in PARITY_COLUMNS),
            ]
        ),
    )
    normalise_udf = arrow_udf(lambda lines: normalise(lines, fold_digits), "string")
    within_edits_udf = arrow_udf(are_within_edits, "boolean")

    def max_edit_distance(left_length: Column, right_length: Column) -> Column:
        return floor(
            greatest(left_length, right_length) * (100 - settings.min_percent) / 100
        )

    def is_candidate_pair(left: Column, right: Column) -> Column:
        # Lower bound on edit distance: each edit changes two word-class counts by one, or one count and the length.
        max_edits = max_edit_distance(left["n_words"], right["n_words"])
        length_diff = F.abs(left["n_words"] - right["n_words"])
        hamming_distance = sum(
            bit_count(left[name].bitwiseXOR(right[name])) for name in PARITY_COLUMNS
        )
        return (length_diff <= max_edits) & (
            hamming_distance + length_diff <= 2 * max_edits
        )

    def is_match(left: Column, right: Column) -> Column:
        return within_edits_udf(
            left["words"],
            right["words"],
            max_edit_distance(left["n_words"], right["n_words"]),
        )

    lines = docs.select(
        *DOC_KEY, posexplode(split(corpus.text, "\n")).alias("line_no", "line")
    )
    sketches = lines.select(
        document_sort_key("line_no").alias("place"), sketch_udf("line").alias("sketch")
    )
    sketches = materialize(sketches.select("place", "sketch.*"), "lines").filter(
        "n_words > 0"
    )
    hint_cols = ("n_words", *PARITY_COLUMNS)
    nodes = stars.build_distinct_nodes(sketches, "tag", *hint_cols).withColumn(
        "hint", struct(*hint_cols)
    )

    # A line is too short to have a near-duplicate if no edits would be allowed even with one more word.
    eligible_nodes = nodes.filter(
        max_edit_distance(col("n_words"), col("n_words") + 1) > 0
    )
    shared_buckets = _find_shared_buckets(
        lines.select("line"), sketches.agg(F.sum("n_words")).first()[0] or 1, settings
    )
    # Lines with colliding tags count as one member of those buckets, so they get their own bucket to be compared in.
    tag_collisions = (
        eligible_nodes.groupBy("tag").agg(count("*").alias("size")).filter("size > 1")
    )
    shared_buckets = (
        shared_buckets.unionByName(tag_collisions.withColumn("bucket", col("tag")))
        .repartition("tag")
        .distinct()
    )
    members = materialize(shared_buckets, "buckets").join(
        eligible_nodes.select("tag", "node", "hint").hint("merge"), "tag"
    )
    members = _screen_bucket_members(members, is_candidate_pair, "node").select(
        "bucket", "node", "size"
    )
    # Lines with a common passage share dozens of buckets. Merge buckets with the same hub to compare them only once.
    spokes = materialize(
        stars.build_shared_bucket_spokes(members).drop("bucket").distinct(), "spokes"
    )

    node_lookup = Lookup(
        stars.filter_nodes_in_stars(spokes, nodes.select("node", "first", "hint")),
        ["node"],
    )
    node_lines = _get_representative_lines(corpus, docs, node_lookup.table).withColumn(
        "words", normalise_udf("line")
    )
    payload = struct("words", size(split("words", " ")).cast("long").alias("n_words"))
    payloads = node_lines.select("node", payload.alias("payload"))

    spokes_with_hints = node_lookup.attach(spokes, hint="hint")
    edges = node_lookup.attach(spokes_with_hints, on=["hub"], hub_hint="hint").filter(
        is_candidate_pair(col("hint"), col("hub_hint"))
    )
    linker = stars.ComponentLinker(edges, payloads, is_match)
    unresolved = linker.draw_stars(
        spokes_with_hints.withColumnRenamed("hub", "bucket"),
        is_candidate_pair,
        EXTRA_HUBS,
    )
    if not unresolved.isEmpty():
        unresolved = _screen_bucket_members(
            linker.unsettled(unresolved), is_candidate_pair, "component"
        ).select(*unresolved.columns)
        unresolved = materialize(unresolved, "crowded")
    tile_load = col("hint.n_words") / WORDS_PER_TILE_SIDE
    min_percent = settings.min_percent
    linker.settle_in_tiles(
        unresolved, tile_load, lambda tile: find_tile_edges(tile, min_percent)
    )
    return linker.with_group_first(sketches.select("place", "digest"), nodes)


def _find_shared_buckets(
    lines: DataFrame, total_words: int, settings: LineSettings
) -> DataFrame:
    """Return ``bucket``, ``size`` and ``tag`` per bucket member. ``total_words`` is the word count of ``lines``."""
    min_percent = settings.min_percent
    sample = lines.sample(min(1.0, SAMPLE_WORDS / total_words), seed=0).select(
        substring("line", 1, SAMPLE_LINE_CHARS)
    )
    sample = pa.array(["", *sample.distinct().toArrow()[0].to_pylist()])
    prefix_filter = PrefixFilter(sample, min_percent, settings.fold_digits)
    n_ranges = prefix_filter.n_keys(total_words) // stars.BUCKETS_PER_RANGE + 1
    packed_entries = lines.mapInArrow(
        lambda batches: prefix_filter.pack_by_range(batches, n_ranges),
        "range bigint, entries binary",
    )
    return packed_entries.groupBy("range").applyInArrow(
        lambda group: find_shared_buckets_in_range(group, min_percent),
        "bucket bigint, size bigint, tag bigint",
    )


def _screen_bucket_members(
    members: DataFrame, is_candidate_pair: stars.PairPredicate, group_col: str
) -> DataFrame:
    """Drop members of small buckets that have no candidate match with a different ``group_col`` value in the bucket."""
    # Salt large buckets by node so that each member joins only to itself and no task has to hold the whole bucket.
    salt = when(col("size") > SCREENED_BUCKET_SIZE, col("node")).otherwise(-1)
    left, right = (
        members.withColumn("alone", salt).alias(side) for side in ("ours", "theirs")
    )
    key_conditions = [
        col(f"ours.{key}") == col(f"theirs.{key}")
        for key in ("bucket", "size", "alone")
    ]
    pair_condition = expr(
        f"ours.{group_col} != theirs.{group_col}"
    ) & is_candidate_pair(col("ours.hint"), col("theirs.hint"))
    return left.join(
        right.hint("merge"),
        [*key_conditions, (col("ours.alone") >= 0) | pair_condition],
        "semi",
    ).drop("alone")


def _get_representative_lines(
    corpus: Corpus, docs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each ``node`` with the ``line`` at its first occurrence, splitting each document only once."""
    nodes_by_doc = nodes.select("first.*", "node").groupBy(*DOC_KEY)
    requests = nodes_by_doc.agg(
        collect_list(struct("line_no", "node")).alias("requests")
    )
    requested_lines = let(
        split(corpus.text, "\n"),
        lambda lines: transform(
            "requests",
            lambda request: request.withField("line", lines[request["line_no"]]),
        ),
    )
    return corpus.attach(requests, "inner", docs).select(inline(requested_lines))
