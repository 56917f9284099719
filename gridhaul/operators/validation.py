"""Validate workflow models against measurements before running a simulation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    size,
    struct,
    when,
)

from gridhaul.functions import names, units
from gridhaul.operators import links, scenarios, workers
from gridhaul.operators.bandwidth import GROUP_KEY
from gridhaul.operators.groups import lookup, union_all

PATH_KEY = ["workflow", *GROUP_KEY]
# Maps each link family to the concurrency scope whose transfers share one of its links.
SCOPE_BY_LINK_FAMILY = {
    "se": "se",
    "se_direction": "se",
    "backbone": "site",
    "link": "link",
    "cluster": "cluster",
    "cluster_link": "cluster_link",
}
# Scenarios whose errors are within this tolerance tie in the ranking.
ERROR_TOLERANCE = 1e-6


def ranked_scenarios(
    corrected_transfers: DataFrame, estimates: DataFrame, cluster_sites: DataFrame
) -> DataFrame:
    """Compute the mean transfer time ``error`` and its ``rank`` per workflow and scenario.

    The modelled transfer time is latency plus size divided by the path's bottleneck bandwidth. The
    bandwidth of a shared link is first divided by the transfer's concurrency. The error is
    ``abs(ln(modelled / measured))``. All scenarios are evaluated on the same transfers: those with
    a positive size and duration, and a path that is fully defined in every scenario.

    `corrected_transfers` is the output of `timeline.correct_for_concurrency` with ``file_size`` and
    ``duration_cs``. Links are looked up once per path rather than per transfer, and scenarios stay
    in wide format until the data is aggregated to one row per workflow.
    """
    eligible = corrected_transfers.where(
        "file_type <> 'Upload Test' AND cluster IS NOT NULL AND file_size > 0 AND duration_cs > 0"
    )
    paths = lookup(
        eligible[PATH_KEY].distinct(), cluster_sites, cluster_sites.columns, "left_semi"
    )
    measured_seconds = col("duration_cs") / 100
    modelled_seconds = {name: col(f"seconds_{name}") for name in scenarios.ALL}
    scenario_metrics = (
        struct(
            lit(name).alias("scenario"),
            F.sum(seconds).alias("modelled_s"),
            avg(F.abs(ln(seconds / measured_seconds))).alias("error"),
        )
        for name, seconds in modelled_seconds.items()
    )
    lower_errors = F.filter(
        "errors", lambda error: col("error") - error > ERROR_TOLERANCE
    )
    return (
        lookup(
            eligible, _find_bottleneck_bandwidths(paths, estimates), PATH_KEY, "inner"
        )
        .withColumns(
            {f"seconds_{name}": _modelled_seconds(name) for name in modelled_seconds}
        )
        .groupBy("workflow")
        .agg(
            count("*").alias("transfers"),
            F.sum(measured_seconds).alias("measured_s"),
            array(*scenario_metrics).alias("models"),
        )
        .select("*", col("models.error").alias("errors"), inline("models"))
        .withColumn("rank", size(lower_errors) + 1)
        .select(
            "workflow",
            "scenario",
            "transfers",
            "measured_s",
            "modelled_s",
            "error",
            "rank",
        )
    )


def find_replay_problems(
    processes: DataFrame, observed: DataFrame, worker_nodes: DataFrame, roles: DataFrame
) -> DataFrame:
    """Find each ``problem`` that blocks a job's replay, and the offending host or SE ``name``.

    A host is flagged ``unknown_host`` if it is not in a measured cluster, and ``bad_argument`` if a
    time is missing or negative or the input has no source. A source is flagged ``unknown_se`` if it
    is missing from the platform, ``no_route`` if it is unreachable from all of the host's sites,
    and otherwise ``no_inputs`` if it does not load the catalog.

    `processes` and `roles` come from `deployment`; `observed` holds the ``site_name``, ``se`` and
    ``cluster`` of the transfers that platforms are built from.
    """
    host_key = ["workflow", "host"]
    process_key = ["workflow", "seq", "job_id"]
    modelled_workers = workers.normalise(worker_nodes).dropna(
        subset=["radical", "site_name"]
    )
    measured_clusters = observed.select("workflow", "cluster").distinct()
    host_sites = lookup(
        modelled_workers, measured_clusters, measured_clusters.columns, "left_semi"
    )
    # The collected sets are bounded by the number of sites in the grid.
    host_sites = host_sites.groupBy("workflow", col("model_name").alias("host")).agg(
        collect_set("site_name").alias("host_sites")
    )
    se_sites = observed.groupBy("workflow", "se").agg(
        collect_set("site_name").alias("se_sites")
    )
    ses = se_sites.join(roles, ["workflow", "se"], "left").withColumnRenamed(
        "se", "name"
    )

    enriched = lookup(processes, host_sites, host_key)
    host_checks = enriched.selectExpr(
        *process_key,
        "host AS name",
        """explode(array(
            IF(host_sites IS NULL, 'unknown_host', NULL),
            IF(start_time >= 0 AND compute_duration >= 0 AND input_se IS NOT NULL,
                NULL, 'bad_argument')
        )) AS problem""",
    )
    sources = array_distinct(
        array_compact(array("wrapper_se", "release_se", "input_se"))
    )
    se_checks = lookup(
        enriched.withColumn("name", explode(sources)), ses, ["workflow", "name"]
    )
    se_checks = se_checks.selectExpr(
        *process_key,
        "name",
        """CASE
            WHEN se_sites IS NULL THEN 'unknown_se'
            WHEN NOT arrays_overlap(host_sites, se_sites) THEN 'no_route'
            WHEN NOT needs_catalog THEN 'no_inputs'
        END AS problem""",
    )
    problems = host_checks.union(se_checks).where("problem IS NOT NULL")
    return problems.select(*process_key, "problem", "name")


def _modelled_seconds(scenario: str) -> Column:
    def effective_bandwidth(family: str, variant: str) -> Column:
        bandwidth = col(f"{scenario}_{family}")
        is_unshared = variant in links.UNSHARED_VARIANTS
        return (
            bandwidth
            if is_unshared
            else bandwidth / col(f"concurrency_{SCOPE_BY_LINK_FAMILY[family]}")
        )

    bottleneck = least(
        *(effective_bandwidth(*choice) for choice in _link_variants(scenario))
    )
    return units.LATENCY_CS / 100 + col("file_size").cast("double") * 8 / bottleneck


def _find_bottleneck_bandwidths(paths: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return fully defined paths with their minimum bandwidths as ``<scenario>_<family>``.

    Scenarios reuse the same few links of a path, so each link is looked up once for all of them.
    Link IDs can collide across families, so a link may be defined in any family.
    """
    routes = {
        name: _route_link_exprs(choices) for name, choices in scenarios.ALL.items()
    }
    link_exprs = list(
        dict.fromkeys(link for route in routes.values() for link in route)
    )
    min_bandwidths, completeness_checks = [], []
    for scenario, route in routes.items():
        is_on_route = col("hop").isin([link_exprs.index(link) for link in route])
        columns = {
            family: f"{family}_{variant}"
            for family, variant in _link_variants(scenario)
        }
        min_bandwidths += [
            F.min(when(is_on_route, col(column))).alias(f"{scenario}_{family}")
            for family, column in columns.items()
        ]
        completeness_checks.append(
            ~is_on_route | isnotnull(coalesce(*columns.values()))
        )
    hops = paths.selectExpr(
        "*", f"posexplode(array({', '.join(link_exprs)})) AS (hop, id)"
    )
    return (
        lookup(hops, _pivot_link_bandwidths(estimates), ["workflow", "id"])
        .groupBy(*PATH_KEY)
        .agg(
            *min_bandwidths, every(reduce(and_, completeness_checks)).alias("is_whole")
        )
        .where("is_whole")
        .drop("is_whole")
    )


def _link_variants(scenario: str) -> list[tuple[str, str]]:
    """Return the (link family, variant) pairs that a scenario uses."""
    return [
        choice
        for choice in scenarios.ALL[scenario].items()
        if choice[0] in SCOPE_BY_LINK_FAMILY
    ]


def _route_link_exprs(choices: dict[str, str]) -> list[str]:
    """Return SQL expressions for the IDs of the links between a cluster and an SE in a scenario."""
    uplink = names.shared_link_id("cluster")
    limiter = names.se_link_id()
    if "bypass" in choices:
        return [
            names.cluster_link_id(),
            *([uplink, limiter] if choices["bypass"] == "limited" else []),
        ]
    to_gateway = [
        names.backbone_id("site_name"),
        *([uplink] if choices["site"] == "linked" else []),
    ]
    if "site_route" in choices:
        to_se = [
            names.site_link_id(),
            *([limiter] if choices["site_route"] == "limited" else []),
        ]
    else:
        to_se = [
            (
                names.shared_link_id("se")
                if "shared_route" in choices
                else names.se_link_id()
            )
        ]
    return to_gateway + to_se


def _pivot_link_bandwidths(estimates: DataFrame) -> DataFrame:
    """Pivot to one row per link ``id``, with its minimum bandwidths as ``<family>_<variant>``."""
    builders = (
        links.of_ses,
        links.of_se_directions,
        links.of_backbones,
        links.of_site_links,
        links.of_clusters,
        links.of_cluster_links,
    )
    variants = dict.fromkeys(
        choice for name in scenarios.ALL for choice in _link_variants(name)
    )
    aggs = (
        expr(
            f"min(IF(family = '{family}' AND variant = '{variant}', bandwidth_bps, NULL))"
        ).alias(f"{family}_{variant}")
        for family, variant in variants
    )
    return (
        union_all(build(estimates) for build in builders)
        .groupBy("workflow", "id")
        .agg(*aggs)
    )
