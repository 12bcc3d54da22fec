"""Cluster near-duplicate items, such as documents or lines, that a sketch has hashed into shared buckets.

Exact duplicates are first collapsed into one node. Each bucket's nodes are then compared with one hub (a star graph),
which resolves a duplicate cluster of any size in a linear number of comparisons. More stars are built only for buckets
that still span several components, and only across components. The result equals an all-pairs comparison per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from phrasemill.llm.components import connected_components
from phrasemill.llm.kernels.buckets import pack_by_range, repeated_in_range
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

PairPredicate = Callable[[Column, Column], Column]

# The number of hubs per bucket grows by this factor in each round.
HUB_GROWTH_FACTOR = 16

# Buckets are 64-bit hashes. Counts are pre-aggregated per task, then merged in hash ranges of about this many buckets.
BUCKETS_PER_RANGE = 250_000


def build_distinct_nodes(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``digest``, returning a ``node`` ID, ``copies``, ``first`` (min ``place``) and ``extra_cols``."""
    extra_aggs = [first(name).alias(name) for name in extra_cols]
    nodes = items.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("copies"), *extra_aggs
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


def spokes(nodes: DataFrame, buckets_per_node: int) -> DataFrame:
    """Return star edges (``bucket``, ``node``, ``hub``) for the ``buckets`` that ``nodes`` share, without self-loops.

    The hub is the member with the most collisions across all its buckets, typically the original among its variants.
    """
    n_ranges = nodes.count() * buckets_per_node // BUCKETS_PER_RANGE + 1
    partial_counts = nodes.select("buckets").mapInArrow(
        lambda batches: pack_by_range(batches, n_ranges),
        "range bigint, buckets array<bigint>, counts array<bigint>",
    )
    sizes = partial_counts.groupBy("range").applyInArrow(
        repeated_in_range, "bucket bigint, count bigint"
    )
    size_lookup = Lookup(sizes, ["bucket"], uses="count")
    members = nodes.selectExpr("explode(buckets) AS bucket", "node")
    return build_shared_bucket_spokes(size_lookup.attach(members, size="count"))


def build_shared_bucket_spokes(members: DataFrame) -> DataFrame:
    """Build ``spokes`` for buckets known to be shared, given ``bucket``, ``node`` and the bucket's ``size``."""
    n_collisions = F.sum("size").over(Window.partitionBy("node"))
    members = materialize(members.withColumn("meetings", n_collisions), "members")
    hubs = members.groupBy("bucket", "size").agg(
        max_by("node", struct("meetings", "node")).alias("hub")
    )
    star_edges = Lookup(hubs, ["bucket"], uses="size").attach(
        members.select("bucket", "node"), hub="hub"
    )
    return materialize(star_edges.filter("node != hub"), "spokes")


def filter_nodes_in_stars(star_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``nodes`` that appear as a spoke or a hub in ``star_edges``."""
    endpoints = star_edges.select(
        explode(array("node", "hub")).alias("node")
    ).distinct()
    return Lookup(endpoints, ["node"]).attach(nodes, how="semi")


class ComponentLinker:
    """Verifies candidate edges, starting with ``star_edges``, and tracks the resulting connected components.

    ``payloads`` maps each ``node`` to the ``payload`` that ``is_link`` uses to verify a pair.
    """

    def __init__(
        self, star_edges: DataFrame, payloads: DataFrame, is_link: PairPredicate
    ):
        self.payloads = Lookup(payloads, ["node"], may_broadcast=False)
        self._is_link = is_link
        self._links = self._confirmed(_distinct_pairs(star_edges), self.payloads)
        self._components = Lookup(connected_components(self._links), ["node"])

    def unsettled(self, members: DataFrame) -> DataFrame:
        """Return the ``members`` of buckets that span multiple components.

        Adds the member's ``component`` and the bucket's ``size``, largest component (``leading``) and number of members
        ``outside`` that component.
        """
        labelled = self._components.attach(members, how="left", component="component")
        labelled = labelled.withColumn("component", _component_id())
        bucket_stats = (
            labelled.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                max_by("component", struct("count", "component")).alias("leading"),
                (F.sum("count") - F.max("count")).alias("outside"),
            )
        )
        unresolved = Lookup(bucket_stats.filter("outside > 0"), ["bucket"], uses="size")
        return materialize(
            unresolved.attach(
                labelled, size="size", leading="leading", outside="outside"
            ),
            "unsettled",
        )

    def settle(self, members: DataFrame, prefilter: PairPredicate) -> None:
        """Build stars until every pair of ``members`` in a bucket has been compared or is in the same component.

        A member has ``bucket``, ``node`` and a small ``hint``; ``prefilter`` must accept the hints of every true match.
        Hubs are sampled from outside the largest component and removed once compared with their whole bucket.
        """
        n_hubs = HUB_GROWTH_FACTOR
        while not (members := self.draw_stars(members, prefilter, n_hubs)).isEmpty():
            n_hubs *= HUB_GROWTH_FACTOR

    def draw_stars(
        self, members: DataFrame, prefilter: PairPredicate, n_hubs: int
    ) -> DataFrame:
        """Run one round of ``settle`` with about ``n_hubs`` hubs per bucket and return the members left to compare."""
        members = self.unsettled(members)
        is_sampled = pmod(xxhash64("node", lit(n_hubs)), "outside") < n_hubs
        members = members.withColumn(
            "is_hub", is_sampled & (col("component") != col("leading"))
        )
        if not members.isEmpty():
            hubs = Lookup(members.filter("is_hub"), ["bucket"], uses="size")
            pairs = hubs.attach(
                members, hub="node", hub_component="component", hub_hint="hint"
            )
            candidates = pairs.filter(
                "component != hub_component AND (NOT is_hub OR node > hub)"
            )
            self._extend(
                _distinct_pairs(
                    candidates.filter(prefilter(col("hint"), col("hub_hint")))
                )
            )
        return members.filter(~col("is_hub") & (col("outside") > n_hubs)).select(
            "bucket", "node", "hint"
        )

    def settle_in_tiles(
        self,
        members: DataFrame,
        load: Column,
        find_edges: Callable[[pa.Table], pa.Table],
    ) -> None:
        """Resolve buckets with few matching pairs like ``settle``, but without generating a row per pair.

        All members outside the largest component are hubs. A bucket's hubs and members are each split into blocks whose
        ``load`` sums to about 1, and ``find_edges`` is called on every tile (one hub block with one member block).
        """
        if members.isEmpty() or (members := self.unsettled(members)).isEmpty():
            return
        members = members.withColumns(
            {"load": load, "is_leading": expr("component = leading")}
        )
        grid_dims = expr("ceil(sum(if(is_leading, 0, load))) AS height"), expr(
            "ceil(sum(load)) AS width"
        )
        grids = Lookup(
            members.groupBy("bucket", "size").agg(*grid_dims), ["bucket"], uses="size"
        )
        with_dims = grids.attach(
            members.select("bucket", "node", "component", "is_leading"),
            high="height",
            wide="width",
        )
        hub_tiles_sql = "transform(sequence(0, wide - 1), no -> pmod(xxhash64(node), high) * wide + no)"
        member_tiles_sql = "transform(sequence(0, high - 1), no -> no * wide + pmod(xxhash64(node), wide))"
        roles_sql = f"stack(2, true, if(is_leading, NULL, {hub_tiles_sql}), false, {member_tiles_sql}) AS (is_hub, tiles)"
        payloads = Lookup(members.select("node").distinct(), ["node"]).attach(
            self.payloads.table, how="semi"
        )
        joined = (
            Lookup(payloads, ["node"], may_broadcast=False)
            .attach(with_dims, payload="payload")
            .selectExpr("*", roles_sql)
        )
        tiles = joined.withColumn("tile", explode("tiles")).drop(
            "tiles", "high", "wide"
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of leaving it to coalescing.
        n_extra_tiles = grids.table.agg(F.sum(expr("height * width - 1"))).first()[0]
        n_partitions = (
            int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            + n_extra_tiles
        )
        grouped = tiles.repartition(n_partitions, "bucket", "tile").groupBy(
            "bucket", "tile"
        )
        self._add(
            materialize(
                grouped.applyInArrow(find_edges, "node bigint, hub bigint"), "links"
            )
        )

    def with_group_first(self, items: DataFrame, nodes: DataFrame) -> DataFrame:
        """Add ``group_first`` to ``items``: the minimum ``place`` in each item's group of identical or linked items."""
        nodes = nodes.select("node", "digest", "first", "copies")
        labelled = self._components.attach(nodes, how="left", component="component")
        grouped = labelled.filter("copies > 1 OR component IS NOT NULL").withColumn(
            "component", _component_id()
        )
        grouped = materialize(grouped, "grouped")
        group_stats = grouped.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("size")
        )
        by_digest = Lookup(group_stats, ["component"], uses="size").attach(
            grouped.drop("first"), group_first="first"
        )
        lookup = Lookup(
            by_digest.select("digest", "copies", "group_first"),
            ["digest"],
            uses="copies",
        )
        joined = lookup.attach(items, how="left", group_first="group_first")
        return joined.withColumn("group_first", coalesce("group_first", "place"))

    def _extend(self, pairs: DataFrame) -> None:
        if pairs.isEmpty():
            return
        self._add(
            self._confirmed(
                pairs,
                Lookup(
                    filter_nodes_in_stars(pairs, self.payloads.table),
                    ["node"],
                    may_broadcast=False,
                ),
            )
        )

    def _add(self, links: DataFrame) -> None:
        if not links.isEmpty():
            self._links = self._links.union(links)
            self._components = Lookup(connected_components(self._links), ["node"])

    def _confirmed(self, pairs: DataFrame, payloads: Lookup) -> DataFrame:
        joined = payloads.attach(
            payloads.attach(pairs, ours="payload"), on=["hub"], theirs="payload"
        )
        return materialize(
            joined.filter(self._is_link(col("ours"), col("theirs"))).select(
                "node", "hub"
            ),
            "links",
        )


def _distinct_pairs(edges: DataFrame) -> DataFrame:
    return materialize(edges.select("node", "hub").distinct(), "pairs")


def _component_id() -> Column:
    return coalesce("component", "node")
