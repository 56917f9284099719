"""Cluster similar items into connected components without comparing all candidate pairs.

A candidate list of a million near duplicates has half a trillion pairs, but a million edges are
enough to connect it. The first pass therefore compares each node only with its own block and the
first block of each of its lists; see `tiles`. Comparisons within a component are then redundant,
so only nodes outside a list's largest component probe its remaining blocks. Every candidate pair
is either compared or already connected, so no connectivity is lost, and a tile emits no more edges
than it has nodes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct

from gridhaul.llm import tiles
from gridhaul.llm.frames import broadcast_if_small
from gridhaul.llm.kernels.meetings import Test, merge_components, new_links
from gridhaul.operators.groups import lookup, get_max_group_rows
from gridhaul.workspace import stage

EDGE_SCHEMA = "node long, other long"


def cluster_candidates(
    entries: DataFrame, values: DataFrame, prepare: Callable[[pa.RecordBatch], Test]
) -> DataFrame:
    """Map each ``node`` to its ``component`` (the smallest reachable node), omitting root nodes.

    `entries` lists the candidates in the format expected by `tiles.assign_blocks`. `prepare` takes
    a tile with the columns of `values` and returns a predicate that tests which row pairs match.
    """
    nodes = tiles.assign_blocks(entries)
    find_edges = partial(new_links, prepare)
    list_entries = tiles.explode_entries(nodes)
    block_ranges = list_entries.groupBy("list").agg(
        F.min("block").alias("target"), F.max("block").alias("last")
    )
    multi_block_entries = lookup(
        list_entries,
        block_ranges.where("target < last").drop("last"),
        ["list"],
        "inner",
    )
    probe_entries = stage(multi_block_entries.where("block <> target"))
    singletons = nodes.withColumn("component", col("node"))
    probes = stage(probe_entries.select("node", "weight", "target").distinct())
    components = connected_components(
        tiles.compare_in_tiles(singletons, values, probes, find_edges, EDGE_SCHEMA)
    )
    if probe_entries.isEmpty():
        return components

    labels = broadcast_if_small(components)
    probes = tiles.plan_block_probes(
        _unresolved_entries(_assign_components(probe_entries.drop("target"), labels))
    )
    if probes.isEmpty():
        return components
    labelled_nodes = _assign_components(nodes, labels)
    edges = tiles.compare_in_tiles(
        labelled_nodes, values, probes, find_edges, EDGE_SCHEMA, at_home=False
    )
    return connected_components(components.union(edges))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list.

    The root (smallest node) of each component is omitted.

    Alternates the large-star and small-star steps of Kiveris et al. until the graph is a star
    forest. Neighbours are aggregated to their minimum before any shuffle, so high-degree nodes do
    not cause skew. A graph whose edges fit in a single task is labelled directly in that task.
    """
    endpoints = edge_list.toDF("a", "b").where("a <> b")
    edges = stage(
        endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    if edges.count() <= get_max_group_rows(edges.sparkSession):
        return stage(
            edges.groupBy().applyInArrow(_label_components, "node long, component long")
        )
    while not _is_star_forest(edges):
        parents = _min_neighbours(edges).withColumnRenamed("high", "low")
        edges = lookup(edges, parents, ["low"]).selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        edges = stage(
            lookup(edges, _min_neighbours(edges), ["high"], "inner")
            .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
            .distinct()
        )
    return edges.toDF("node", "component")


def _label_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    labels = merge_components(np.arange(len(nodes)), endpoints)
    is_non_root = labels != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[is_non_root], "component": nodes[labels[is_non_root]]}
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, TRUE, low, FALSE) AS (node, is_high)")
    not_converged = (bool_or("is_high") & (count("*") > 1)).alias("is_unsettled")
    return (
        not endpoints.groupBy("node").agg(not_converged).where("is_unsettled").count()
    )


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _unresolved_entries(entries: DataFrame) -> DataFrame:
    """Return the entries of candidate lists that span multiple components.

    ``travels`` flags entries outside the list's largest component, which must probe other blocks.
    """
    component_sizes = entries.groupBy("list", "component").count()
    list_stats = component_sizes.groupBy("list").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        count("*").alias("parts"),
    )
    unresolved = lookup(entries, list_stats.where("parts > 1"), ["list"], "inner")
    return stage(
        unresolved.selectExpr(*entries.columns, "component <> largest AS travels")
    )
