"""Connected components by randomised contraction, repeated until no edges remain.

Each iteration gives every node a pseudorandom priority (the `lot` field) and points it at the
neighbour with the lowest value. Each node follows these pointers for a few hops, and nodes whose
paths share the same minimum are merged. Priorities are reseeded every iteration, so most nodes are
eliminated regardless of topology, and the iteration count grows with the logarithm of a component's
size rather than with its diameter (based on Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tramlake.plans.joins import lookup
from tramlake.plans.lineage import checkpoint_iteration, materialize

HOPS_PER_STEP = 5

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with the minimum node ID and the size of its connected component.

    `nodes` has one column. `edges` has two and is treated as undirected.
    """
    initial_labels = nodes.toDF("node").selectExpr("node", "node AS label")
    labels = materialize(_propagate_labels(label_components(edges), initial_labels))
    components = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return lookup(labels, components, ["label"], "inner").select(
        "node", "lowest", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to a `label`, the representative node of its component."""
    label_maps = []
    edges = materialize(_deduplicate_edges(edges))
    while edge_count := edges.count():
        log.info("contracting %d links, step %d", edge_count, len(label_maps) + 1)
        label_map = _merge_step(edges, seed=len(label_maps))
        labelled = edges.join(label_map, "node").join(
            label_map.toDF("other", "other_label"), "other"
        )
        edges = checkpoint_iteration(
            edges, _deduplicate_edges(labelled.select("label", "other_label"))
        )
        label_maps.append(label_map)
    # The label mappings shrink with each iteration, so composing them in reverse is cheapest.
    return (
        reduce(_propagate_labels, reversed(label_maps))
        if label_maps
        else edges.toDF("node", "label")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS other"
    ).distinct()


def _merge_step(edges: DataFrame, seed: int) -> DataFrame:
    """Label each non-isolated node with the node that has the lowest hash on its pointer path."""
    pointers = materialize(
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(
            expr(f"min(struct(xxhash64({seed}, other) AS lot, other AS id)) AS reached")
        )
    )
    paths = pointers.withColumn("lowest", col("reached"))
    for _ in range(HOPS_PER_STEP - 1):
        paths = (
            paths.selectExpr("node", "lowest", "reached.id AS via")
            .join(pointers.toDF("via", "reached"), "via", "left")
            .selectExpr("node", "reached", "least(lowest, reached) AS lowest")
        )
    return checkpoint_iteration(
        pointers, paths.selectExpr("node", "lowest.id AS label")
    )


def _propagate_labels(final_labels: DataFrame, labels: DataFrame) -> DataFrame:
    joined = labels.join(final_labels.toDF("label", "final"), "label", "left")
    return joined.selectExpr("node", "coalesce(final, label) AS label")
