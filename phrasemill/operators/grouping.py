"""Group near-duplicate phrases under leaders.

The result matches a greedy scan of the phrases in code point order, in which a phrase becomes a leader if it is not
similar to any earlier leader. The leaders are therefore the lexicographically first maximal independent set of the
similarity graph.

Ungrouped phrases are processed in order, in ranges that start at one block and double in size. Only the current range
is self-joined, and only its leaders are compared with the remaining phrases, so many later phrases are grouped before
their range is reached.
Within a range, blocks of consecutive phrases are scanned in parallel. A phrase that depends on an unresolved phrase in
another block is deferred to the next iteration. Each iteration resolves at least the first unresolved block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    when,
)

from phrasemill.operators.lookup import Lookup
from phrasemill.operators.ranking import with_global_row_number
from phrasemill.operators.similarity_join import similarity_join
from phrasemill.operators.tagging import distinct_texts, with_thresholds
from phrasemill.sources.scratch import materialize

# Similarity that two phrases must exceed to be near-duplicates: 60 when rounded to a whole percentage.
MIN_SIMILARITY = 0.605
PHRASES_PER_BLOCK = 16_384


def find_similar_pairs(
    phrases: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Pair materialized phrases of equal word count, with the ``similarity`` of ``later`` to ``earlier``."""
    phrases = phrases.select("phrase", "n_words")
    pairs = _join_similar_phrases(phrases, phrases, threshold)
    return pairs.selectExpr(
        "phrase AS earlier", "text AS later", "n_words", "similarity"
    )


def group_phrases(
    phrases: DataFrame,
    threshold: float = MIN_SIMILARITY,
    block_size: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``leader`` and ``member``. Members are the leader and all later phrases similar to it."""
    phrases = ungrouped = phrases.select("phrase", "n_words")
    groups, range_size = [], block_size
    while True:
        candidates = materialize(
            with_global_row_number(ungrouped, ["n_words", "phrase"], range_size),
            "phrases",
        )
        edges = _join_similar_phrases(candidates, candidates, threshold).selectExpr(
            "place AS earlier", "text_place AS later"
        )
        non_leaders = _find_non_leaders(materialize(edges, "edges"), block_size)
        leaders = materialize(
            candidates.join(non_leaders, col("place") == col("node"), "anti"), "leaders"
        )
        members = _join_similar_phrases(phrases, leaders, threshold).select(
            "phrase", "text", "n_words"
        )
        self_pairs = leaders.selectExpr(
            "phrase AS leader", "phrase AS member", "n_words"
        )
        groups.append(materialize(self_pairs.union(members), "groups"))
        if candidates.count() < range_size:
            return reduce(DataFrame.union, groups)
        ungrouped = materialize(
            ungrouped.join(groups[-1], col("phrase") == col("member"), "anti"),
            "phrases",
        )
        range_size *= 2


def assign_phrase_leaders(groups: DataFrame) -> DataFrame:
    """Assign each ``phrase`` its last ``leader`` in sort order, and count the groups that contain it."""
    per_member = groups.groupBy(col("member").alias("phrase"), "n_words")
    return per_member.agg(
        F.max("leader").alias("leader"), count("*").cast("int").alias("n_groups")
    )


def compute_group_coverage(
    rows: DataFrame, text_col: str, owner_col: str, phrases: DataFrame
) -> DataFrame:
    """Aggregate a materialized ranking by leader: phrase count, total rank, and counts of matching rows and owners."""
    assignments = assign_phrase_leaders(group_phrases(phrases)).join(
        phrases.select("phrase", "rank"), "phrase"
    )
    assignments = materialize(assignments, "leaders")
    candidates = with_thresholds(assignments.select("phrase", "n_words", "leader"))
    matches = similarity_join(distinct_texts(rows, text_col), candidates)
    leader_lookup = Lookup(matches.select("text", "leader").distinct(), ["text"])
    matched_counts = leader_lookup.attach(
        rows.groupBy(text_col, owner_col).count(), [text_col], leader="leader"
    )
    coverage = matched_counts.groupBy("leader").agg(
        F.sum("count").alias("n_texts"), count_distinct(owner_col).alias("n_owners")
    )
    group_stats = assignments.groupBy("leader", "n_words").agg(
        count("*").alias("n_phrases"), F.sum("rank").alias("total_rank")
    )
    return group_stats.join(coverage, "leader", "left").fillna(
        0, ["n_texts", "n_owners"]
    )


def _join_similar_phrases(
    phrases: DataFrame, earlier: DataFrame, threshold: float
) -> DataFrame:
    """Join ``earlier`` to similar ``phrases`` that sort later, whose columns are renamed ``text`` and ``text_*``."""
    later = phrases.toDF(
        *["text" if name == "phrase" else f"text_{name}" for name in phrases.columns]
    )
    bucket_cols = col("text_n_words"), col("n_words")
    earlier = earlier.withColumn("threshold", lit(threshold))
    return similarity_join(later, earlier, only_earlier=True, buckets=bucket_cols)


def _find_non_leaders(edges: DataFrame, block_size: int) -> DataFrame:
    """Return the nodes that do not become leaders. In each iteration, ``edges`` links only unresolved nodes."""
    non_leaders = []
    while True:
        node_states = Lookup(_walk_blocks(edges, block_size), ["node"])
        non_leaders.append(node_states.table.filter("NOT waits").select("node"))
        if node_states.table.filter("waits").isEmpty():
            return reduce(DataFrame.union, non_leaders)

        # Leaders are absent from the scan output, so their flag is null.
        inbound_edges = node_states.attach(
            edges, ["later"], later_waits="waits"
        ).filter("later_waits")
        inbound_edges = node_states.attach(
            inbound_edges, ["earlier"], how="left", earlier_waits="waits"
        )
        followers = (
            inbound_edges.filter("earlier_waits IS NULL")
            .selectExpr("later AS node", "true AS led")
            .distinct()
        )
        followers = Lookup(followers, ["node"])
        non_leaders.append(followers.table.select("node"))

        edges = inbound_edges.filter("earlier_waits")
        for endpoint in ("earlier", "later"):
            edges = (
                followers.attach(edges, [endpoint], how="left", led="led")
                .filter("led IS NULL")
                .select("earlier", "later")
            )
        edges = materialize(edges, "edges")


def _walk_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Scan each block in order and emit every ``node`` that is a non-leader or depends on another block (``waits``)."""
    leader, non_leader, deferred = 0, 1, 2
    same_block = expr(f"earlier DIV {block_size} = later DIV {block_size}")
    # Reduce cross-block edges to a flag, so a node's adjacency list is bounded by the block size.
    nodes = edges.groupBy("later").agg(
        collect_list(when(same_block, (col("earlier") % block_size).cast("int"))).alias(
            "inside"
        ),
        bool_or(~same_block).alias("has_outside"),
    )

    def classify_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id, states = None, None
        for batch in batches:
            output_nodes, deferred_flags = [], []
            rows = zip(
                batch["later"].to_pylist(),
                batch["inside"],
                batch["has_outside"].to_pylist(),
            )
            for node, predecessors, has_cross_block_edge in rows:
                if node // block_size != block_id:
                    block_id = node // block_size
                    states = np.full(block_size, leader, np.int8)
                predecessor_states = states[predecessors.values.to_numpy()]
                has_leader = leader in predecessor_states
                if has_leader or has_cross_block_edge or deferred in predecessor_states:
                    states[node % block_size] = non_leader if has_leader else deferred
                    output_nodes.append(node)
                    deferred_flags.append(not has_leader)
            yield pa.record_batch(
                {
                    "node": pa.array(output_nodes, pa.int64()),
                    "waits": pa.array(deferred_flags, pa.bool_()),
                }
            )

    blocks = nodes.repartition(expr(f"later DIV {block_size}")).sortWithinPartitions(
        "later"
    )
    return blocks.mapInArrow(classify_nodes, "node bigint, waits boolean")
