"""Build the routes of a network model, connecting only endpoints with observed transfers.

`observed` is any DataFrame of a workflow's transfers or links with the columns ``workflow``,
``se``, ``site_name``, ``direction`` and, for cluster routes, ``cluster``. Duplicates are ignored.
`sites` and `cluster_sites` come from the `workers` module (see `workers.distinct_sites`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridhaul.functions import names
from gridhaul.functions.names import FROM_SE, TO_SE
from gridhaul.operators.groups import lookup

SITE_KEY = ["workflow", "site_name"]
SITE_SE_KEY = ["workflow", "se", "site_name"]
CLUSTER_SE_KEY = ["workflow", "cluster", "site_name", "se"]


def build_shared_routes(observed: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one route from each SE to each of its sites, over the SE's shared link."""
    pairs = observed.selectExpr(*SITE_SE_KEY, f"'{FROM_SE}' AS direction").distinct()
    return lookup(pairs, sites, SITE_KEY, "inner").selectExpr(
        *SITE_SE_KEY,
        *_endpoint_exprs(names.zone_id("site_name")),
        f"{names.shared_link_id('se')} AS link",
    )


def build_asymmetric_routes(observed: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one route per site, SE and direction, over the SE's inbound or outbound link."""
    return _observed_directions(observed, SITE_SE_KEY, sites).selectExpr(
        *SITE_SE_KEY,
        "direction",
        *_endpoint_exprs(names.zone_id("site_name")),
        f"{names.se_link_id()} AS link",
        f"{names.se_link_id(reverse=True)} AS reverse_link",
        "symmetrical",
    )


def build_site_routes(observed: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one route per site, SE and direction, with a dedicated link and the SE's limiter."""
    return _observed_directions(observed, SITE_SE_KEY, sites).selectExpr(
        *SITE_SE_KEY,
        "direction",
        *_endpoint_exprs(names.zone_id("site_name")),
        f"{names.site_link_id()} AS link",
        f"{names.site_link_id(reverse=True)} AS reverse_link",
        f"{names.se_link_id()} AS limiter",
        "symmetrical",
    )


def build_bypass_routes(observed: DataFrame, cluster_sites: DataFrame) -> DataFrame:
    """Build one route per cluster, SE and direction, bypassing the site's gateway."""
    return _observed_directions(observed, CLUSTER_SE_KEY, cluster_sites).selectExpr(
        *CLUSTER_SE_KEY,
        "direction",
        *_endpoint_exprs("cluster"),
        f"{names.cluster_link_id()} AS link",
        f"{names.cluster_link_id(reverse=True)} AS reverse_link",
        f"{names.shared_link_id('cluster')} AS site_link",
        f"{names.se_link_id()} AS limiter",
        "symmetrical",
    )


def build_service_routes(observed: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one route from the central services to each site and each SE."""
    ses = observed.selectExpr("workflow", "'se' AS kind", "se AS name").distinct()
    destinations = sites.selectExpr(
        "workflow", "'site' AS kind", "site_name AS name"
    ).unionByName(ses)
    return destinations.selectExpr(
        "*",
        f"'{names.SERVICES_ZONE}' AS src",
        f"{names.zone_id('name')} AS dst",
        f"'{names.SERVICES_ROUTER}' AS gw_src",
        f"IF(kind = 'se', name, {names.router(names.zone_id('name'))}) AS gw_dst",
        f"'{names.SERVICE_LINK}' AS link",
    )


def build_gateway_routes(observed: DataFrame, cluster_sites: DataFrame) -> DataFrame:
    """Build the routes from each cluster to its site's gateway.

    The ``plain`` variant uses only the backbone. Clusters in `observed` also get a ``linked``
    variant, which first traverses the cluster's own link.
    """
    cluster_link = names.shared_link_id("cluster")
    backbone = names.backbone_id("site_name")
    return with_gateway_variants(cluster_sites, observed).selectExpr(
        *SITE_KEY,
        "cluster",
        "variant",
        "cluster AS src",
        f"{names.gateway_zone_id('site_name')} AS dst",
        f"{names.router('cluster')} AS gw_src",
        f"{names.router(names.zone_id('site_name'))} AS gw_dst",
        f"IF(variant = 'linked', array({cluster_link}, {backbone}), array({backbone})) AS links",
    )


def with_gateway_variants(clusters: DataFrame, observed: DataFrame) -> DataFrame:
    """Explode each cluster row into one row per applicable `build_gateway_routes` ``variant``."""
    measured = observed.selectExpr("workflow", "cluster", "TRUE AS measured").distinct()
    variants = (
        "explode(IF(measured, array('plain', 'linked'), array('plain'))) AS variant"
    )
    flagged = lookup(clusters, measured, ["workflow", "cluster"])
    return flagged.selectExpr(*clusters.columns, variants)


def _observed_directions(
    observed: DataFrame, pair_keys: Sequence[str], worker_zones: DataFrame
) -> DataFrame:
    """Return one row per observed endpoint pair and direction, restricted to `worker_zones`.

    A route observed in only one direction is marked symmetrical, so it serves both directions.
    """
    pairs = observed.groupBy(*pair_keys).agg(
        *(
            expr(f"bool_or(direction = '{direction}') AS seen_{direction}")
            for direction in (TO_SE, FROM_SE)
        )
    )
    return (
        lookup(pairs, worker_zones, worker_zones.columns, "inner")
        .selectExpr(
            *pair_keys,
            "IF(seen_to AND seen_from, 'NO', 'YES') AS symmetrical",
            f"stack(2, '{TO_SE}', seen_to, '{FROM_SE}', seen_from) AS (direction, seen)",
        )
        .where("seen")
    )


def _endpoint_exprs(worker_zone: str) -> list[str]:
    """Return zone and gateway expressions for both ends of a route between an SE and workers."""
    se_zone = names.zone_id("se")
    router = names.router(worker_zone)
    return [
        f"{names.by_direction(worker_zone, se_zone)} AS src",
        f"{names.by_direction(se_zone, worker_zone)} AS dst",
        f"{names.by_direction(router, 'se')} AS gw_src",
        f"{names.by_direction('se', router)} AS gw_dst",
    ]
