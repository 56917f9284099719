"""Convert `bandwidth.estimate_bandwidths` output to network links, one per model variant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridhaul.functions import names, units
from gridhaul.operators import bandwidth
from gridhaul.operators.workers import UNSHARED_POLICY

# Latencies in microseconds. A limiter only caps bandwidth.
ACCESS_LATENCY_US = 750
WIDE_AREA_LATENCY_US = 500
LIMITER_LATENCY_US = 0

ATTRIBUTES = ["bandwidth_bps", "latency_us", "sharing_policy"]
# Averages already reflect contention, so their links must not apply bandwidth sharing again.
UNSHARED_VARIANTS = ("avg", "asym_avg")


def of_ses(estimates: DataFrame) -> DataFrame:
    """Build a single link for each SE."""
    by_se = _convert_to_capacities(
        bandwidth.by_se(bandwidth.filter_by_scope(estimates, "se"))
    )
    variants = [
        _variant_expr(name, ACCESS_LATENCY_US) for name in ("mock", "avg", "max")
    ]
    return _build_link_elements(
        by_se, "se", names.shared_link_id("se"), ["se"], variants
    )


def of_se_directions(estimates: DataFrame) -> DataFrame:
    """Build each SE's inbound and outbound links, both as regular links and as limiters."""
    directions = _convert_to_capacities(bandwidth.filter_by_scope(estimates, "se"))
    variants = [
        _variant_expr("avg", ACCESS_LATENCY_US, "asym_avg"),
        _variant_expr("max", ACCESS_LATENCY_US, "asym_max"),
        _variant_expr("max", LIMITER_LATENCY_US, "max_limiter"),
        _variant_expr("corr_max", LIMITER_LATENCY_US, "corr_max_limiter"),
    ]
    return _build_link_elements(
        directions, "se_direction", names.se_link_id(), ["se"], variants
    )


def of_site_links(estimates: DataFrame) -> DataFrame:
    """Build the directed links between sites and SEs."""
    by_link = _convert_to_capacities(bandwidth.by_link(estimates))
    variants = [
        _variant_expr(name, WIDE_AREA_LATENCY_US) for name in ("avg", "max", "corr_max")
    ]
    return _build_link_elements(
        by_link, "link", "link", bandwidth.GROUP_KEYS_BY_SCOPE["link"], variants
    )


def of_cluster_links(estimates: DataFrame) -> DataFrame:
    """Build the directed links between clusters and SEs."""
    by_link = _convert_to_capacities(bandwidth.by_cluster_link(estimates))
    variants = [
        _variant_expr(name, WIDE_AREA_LATENCY_US) for name in ("avg", "corr_max")
    ]
    return _build_link_elements(
        by_link, "cluster_link", "cluster_link", bandwidth.GROUP_KEY, variants
    )


def of_clusters(estimates: DataFrame) -> DataFrame:
    """Build the link between each cluster and its site's backbone."""
    by_cluster = _convert_to_capacities(bandwidth.by_cluster(estimates))
    variants = [_variant_expr(name, ACCESS_LATENCY_US) for name in ("avg", "corr_max")]
    return _build_link_elements(
        by_cluster, "cluster", names.shared_link_id("cluster"), ["cluster"], variants
    )


def of_backbones(estimates: DataFrame) -> DataFrame:
    """Build each site's backbone link. Site metrics are already capacities."""
    by_site = bandwidth.by_site(estimates)
    variants = [
        _variant_expr(name, ACCESS_LATENCY_US)
        for name in ("default", "max", "corr_max")
    ]
    return _build_link_elements(
        by_site, "backbone", names.backbone_id("site_name"), ["site_name"], variants
    )


def _convert_to_capacities(df: DataFrame) -> DataFrame:
    metric_columns = [name for name in df.columns if name in bandwidth.METRIC_COLUMNS]
    return df.withColumns({name: units.capacity(df[name]) for name in metric_columns})


def _variant_expr(statistic: str, latency_us: int, name: str | None = None) -> str:
    name = name or statistic
    policy = f"'{UNSHARED_POLICY}'" if name in UNSHARED_VARIANTS else "string(NULL)"
    return f"'{name}', {statistic}_bps, {latency_us}, {policy}"


def _build_link_elements(
    df: DataFrame,
    family: str,
    id_expr: str,
    key_columns: Sequence[str],
    variants: Sequence[str],
) -> DataFrame:
    return df.selectExpr(
        "workflow",
        f"'{family}' AS family",
        *key_columns,
        f"{id_expr} AS id",
        f"stack({len(variants)}, {', '.join(variants)}) AS (variant, {', '.join(ATTRIBUTES)})",
    )
