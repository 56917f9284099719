"""The graph of sites and SEs connected by a workflow's transfers.

Transfers are first reduced to distinct links. Small graphs are then solved in a single task (see
`small_graphs`); large ones use iterative joins, staging each iteration to truncate the lineage.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from gridhaul.functions.names import FROM_SE
from gridhaul.operators import small_graphs
from gridhaul.operators.groups import (
    Transformation,
    apply_by_group_size,
    lookup,
    get_max_group_rows,
)
from gridhaul.operators.transfers import filter_complete
from gridhaul.schemas import UPLOAD
from gridhaul.workspace import stage

cloudpickle.register_pickle_by_value(small_graphs)

# A link is traversed once per SE, so it counts as several rows towards a task's row limit.
ROWS_PER_LINK = 10

PAIR_KEY = ["workflow", "se", "site_name"]
PAIR_SCHEMA = "workflow string, se string, site_name string"


def storage_domains(transfers: DataFrame) -> DataFrame:
    """Group each workflow's sites and SEs into domains: connected components of the upload graph.

    Each domain is labelled with its lexicographically smallest site name.
    """
    edges = stage(filter_complete(transfers, UPLOAD).select(*PAIR_KEY).distinct())
    schema = f"{PAIR_SCHEMA}, domain string"
    labelled = _dispatch_by_graph_size(
        edges, small_graphs.label_domains, schema, _label_by_joins
    )
    endpoints_expr = "stack(2, 'site', site_name, 'se', se) AS (kind, name)"
    nodes = labelled.selectExpr("workflow", endpoints_expr, "domain").distinct()
    domain_sizes = nodes.groupBy("workflow", "domain").agg(
        count_if(col("kind") == "site").alias("sites"),
        count_if(col("kind") == "se").alias("ses"),
    )
    return lookup(nodes, domain_sizes, ["workflow", "domain"])


def widest_paths(link_bandwidths: DataFrame) -> DataFrame:
    """Return the maximum bottleneck bandwidth from each SE to each site reachable in one or more hops."""
    leaves_se = f"direction = '{FROM_SE}' AS leaves_se"
    links = stage(
        link_bandwidths.selectExpr(*PAIR_KEY, leaves_se, "max_bps AS capacity")
    )
    schema = f"{PAIR_SCHEMA}, width_bps double, min_hops int"
    paths = _dispatch_by_graph_size(
        links, small_graphs.widest_paths, schema, _widest_paths_by_joins
    )
    direct_links = links.where("leaves_se").selectExpr(
        *PAIR_KEY, "capacity AS direct_bps"
    )
    return paths.join(direct_links, PAIR_KEY, "left")


def _dispatch_by_graph_size(
    links: DataFrame, local_solver, schema: str, join_solver: Transformation
) -> DataFrame:
    return apply_by_group_size(
        links,
        ["workflow"],
        light=lambda graphs: graphs.groupBy("workflow").applyInArrow(
            local_solver, schema
        ),
        heavy=join_solver,
        limit=max(1, get_max_group_rows(links.sparkSession) // ROWS_PER_LINK),
    )


def _label_by_joins(ties: DataFrame) -> DataFrame:
    """Merge domains that share an SE under the smallest label, until convergence.

    Each iteration renames whole domains rather than single sites and resolves renames transitively,
    so a chain of sites shrinks geometrically.
    """
    labelled = ties.withColumn("domain", col("site_name"))
    while True:
        min_labels = labelled.groupBy("workflow", "se").agg(
            F.min("domain").alias("target")
        )
        renames = stage(
            lookup(labelled, min_labels, ["workflow", "se"])
            .where("target < domain")
            .groupBy("workflow", "domain")
            .agg(F.min("target").alias("target"))
        )
        if renames.isEmpty():
            return labelled
        renamed = lookup(
            labelled, _resolve_transitive_renames(renames), ["workflow", "domain"]
        )
        labelled = stage(
            renamed.select(*PAIR_KEY, coalesce("target", "domain").alias("domain"))
        )


def _resolve_transitive_renames(renames: DataFrame) -> DataFrame:
    while True:
        next_targets = renames.selectExpr(
            "workflow", "domain AS target", "target AS onward"
        )
        joined = stage(lookup(renames, next_targets, ["workflow", "target"]))
        if joined.where("onward IS NOT NULL").isEmpty():
            return renames
        renames = joined.selectExpr(
            "workflow", "domain", "coalesce(onward, target) AS target"
        )


def _widest_paths_by_joins(links: DataFrame) -> DataFrame:
    """Extend the paths that improved in the previous iteration by one hop, until convergence."""
    node_key = ["workflow", "at_se", "node"]
    edges = links.selectExpr(
        "workflow",
        "leaves_se AS at_se",
        "IF(leaves_se, se, site_name) AS node",
        "IF(leaves_se, site_name, se) AS next_node",
        "capacity",
    )
    best_paths = links.where("leaves_se").selectExpr(
        "workflow",
        "se",
        "FALSE AS at_se",
        "site_name AS node",
        "capacity AS width_bps",
        "1 AS min_hops",
        "TRUE AS is_new",
    )
    while not (frontier := best_paths.where("is_new")).isEmpty():
        candidates = frontier.join(edges, node_key).selectExpr(
            "workflow",
            "se",
            "NOT at_se AS at_se",
            "next_node AS node",
            "least(width_bps, capacity) AS width_bps",
            "min_hops + 1 AS min_hops",
            "is_new",
        )
        best_paths = stage(
            candidates.unionByName(best_paths.withColumn("is_new", lit(False)))
            .groupBy(*node_key, "se")
            .agg(
                F.max("width_bps").alias("width_bps"),
                F.min("min_hops").alias("min_hops"),
                expr(
                    "NOT (max(width_bps) <=> max(IF(is_new, NULL, width_bps))) AS is_new"
                ),
            )
        )
    site_paths = best_paths.where("NOT at_se")
    return site_paths.selectExpr(
        "workflow", "se", "node AS site_name", "width_bps", "min_hops"
    )
