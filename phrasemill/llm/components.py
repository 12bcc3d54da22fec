"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from phrasemill.llm.kernels.forest import label_nodes
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

MAX_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges``, a materialized table of two bigint columns.

    Each component is identified by one of its nodes. Each iteration contracts every node into the neighbour (itself
    included) with the smallest hash, shrinking the graph by a constant factor regardless of its diameter. High-degree
    nodes are partially aggregated before the shuffle and salted in the joins. Once at most ``max_task_edges`` edges
    remain, they are processed in a single task.
    """
    edges = edges.toDF("node", "other")
    parent_tables = []
    while edges.count() > max_task_edges:
        endpoints = array("node", "other")
        neighbours = edges.select(
            explode(endpoints).alias("node"), endpoints.alias("ends")
        ).select("node", explode("ends"))
        parent = min_by("col", xxhash64("col", lit(len(parent_tables)))).alias("parent")
        parents = Lookup(
            neighbours.groupBy("node").agg(parent, count("*").alias("uses")),
            ["node"],
            uses="uses",
        )
        contracted = parents.attach(
            parents.attach(edges, ours="parent"), on=["other"], theirs="parent"
        )
        canonical_edges = contracted.select(
            least("ours", "theirs").alias("node"),
            greatest("ours", "theirs").alias("other"),
        )
        edges = materialize(canonical_edges.filter("node != other").distinct(), "edges")
        parent_tables.append(parents.table)

    labels = edges.coalesce(1).mapInArrow(label_nodes, "node bigint, component bigint")
    for parents in reversed(parent_tables):
        resolved = Lookup(labels, ["node"]).attach(
            parents, on=["parent"], how="left", component="component"
        )
        labels = resolved.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels
