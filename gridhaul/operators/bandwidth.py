"""Bandwidth estimates per site, SE, link, cluster and cluster link of a workflow.

Large files best reflect a link's bandwidth, so estimates use release downloads (or result uploads,
for traffic into an SE). If there are none, they fall back to the highest-bandwidth file type.

`estimate_bandwidths` computes any number of scopes in one aggregation. The other operators are
views of its result.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from gridhaul.functions import names, units
from gridhaul.operators.timeline import FILE_TYPES, PARTIAL_UPLOAD, RELEASE, SCOPES

# Capacities that are assumed, not measured.
DEFAULT_BACKBONE_BPS = 1e11
MOCK_SE_BPS = 1e10

# Grouping keys for each scope. A cluster has a single estimate covering both directions.
GROUP_KEY = ["se", "site_name", "cluster", "direction"]
GROUP_KEYS_BY_SCOPE = {
    scope: (*columns, "direction") for scope, columns in SCOPES.items()
}
GROUP_KEYS_BY_SCOPE["cluster"] = SCOPES["cluster"]

METRIC_COLUMNS = ["avg_bps", "max_bps", "corr_max_bps"]
# Metrics computed for each file type, as (aggregate function, argument).
PER_TYPE_AGGREGATES = {
    "transfers": ("count", "1"),
    "total": ("sum", "bandwidth"),
    "peak": ("max", "bandwidth"),
    "corrected_peak": ("max", "corrected"),
}


def estimate_bandwidths(
    corrected: DataFrame, scopes: Iterable[str] = SCOPES
) -> DataFrame:
    """Return the metrics of the most representative file type per workflow, scope and group key.

    The input is the result of `timeline.correct_for_concurrency` for the same scopes.
    """
    keys = ["workflow", "scope", *GROUP_KEY]
    scope_rows = [_scope_fields_sql(scope) for scope in scopes]
    # Pivot file types into columns, so each group is one row and picking a type needs no second shuffle.
    file_types = sorted(FILE_TYPES, reverse=True)
    agg_exprs = (
        expr(f"{agg_func}(IF(type_no = {type_no}, {value}, NULL)) AS {name}_{type_no}")
        for type_no in range(len(file_types))
        for name, (agg_func, value) in PER_TYPE_AGGREGATES.items()
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {type_no}" for type_no, name in enumerate(file_types)
    )
    candidates = (_candidate(type_no, name) for type_no, name in enumerate(file_types))
    return (
        corrected.selectExpr("*", f"CASE file_type {when_clauses} END AS type_no")
        .selectExpr(
            "workflow",
            "type_no",
            "bandwidth",
            f"stack({len(scope_rows)}, {', '.join(scope_rows)}) AS (scope, {', '.join(GROUP_KEY)}, corrected)",
        )
        .where("cluster IS NOT NULL OR scope NOT IN ('cluster', 'cluster_link')")
        .where(f"type_no = {file_types.index(RELEASE)} OR scope <> 'site'")
        .groupBy(*keys)
        .agg(*agg_exprs)
        .select(
            *keys,
            inline(array(greatest(*candidates))),
            expr(
                f"({_sum_over_file_types('total')}) / ({_sum_over_file_types('transfers')}) AS overall_mean"
            ),
            greatest(*(f"peak_{n}" for n in range(len(file_types)))).alias(
                "overall_peak"
            ),
        )
        .select(
            *keys,
            "file_type",
            "transfers",
            "peak",
            "corrected_peak",
            units.whole_bps(expr("total / transfers")).alias("avg_bps"),
            units.whole_bps(col("peak")).alias("max_bps"),
            units.whole_bps(col("corrected_peak")).alias("corr_max_bps"),
            "overall_mean",
            "overall_peak",
        )
    )


def filter_by_scope(all_estimates: DataFrame, scope: str) -> DataFrame:
    return all_estimates.where(f"scope = '{scope}'")


def by_site(all_estimates: DataFrame) -> DataFrame:
    """Return the backbone capacity of each site that downloaded a release."""
    return filter_by_scope(all_estimates, "site").select(
        "workflow",
        "site_name",
        lit(DEFAULT_BACKBONE_BPS).alias("default_bps"),
        units.capacity(col("peak")).alias("max_bps"),
        units.capacity(col("corrected_peak")).alias("corr_max_bps"),
    )


def se_traffic(timed_transfers: DataFrame) -> DataFrame:
    """Compute only the ``se`` scope metrics used by `by_se`, which need no corrected bandwidths."""
    return timed_transfers.groupBy("workflow", "se", "direction").agg(
        avg("bandwidth").alias("overall_mean"), F.max("bandwidth").alias("overall_peak")
    )


def by_se(se_directions: DataFrame) -> DataFrame:
    """Return the average and maximum per SE over all file types, weighting both directions equally."""
    return se_directions.groupBy("workflow", "se").agg(
        avg(units.whole_bps(col("overall_mean"))).alias("avg_bps"),
        F.max(units.whole_bps(col("overall_peak"))).alias("max_bps"),
        lit(MOCK_SE_BPS).alias("mock_bps"),
    )


def by_se_direction(all_estimates: DataFrame) -> DataFrame:
    """Return each SE's inbound and outbound bandwidth, with nulls for an unobserved direction."""
    agg_exprs = (
        expr(
            f"max(IF(direction = '{direction}', {name}, NULL)) AS {name.replace('bps', direction)}"
        )
        for direction in (names.TO_SE, names.FROM_SE)
        for name in METRIC_COLUMNS
    )
    return (
        filter_by_scope(all_estimates, "se").groupBy("workflow", "se").agg(*agg_exprs)
    )


def by_link(all_estimates: DataFrame) -> DataFrame:
    """Return the bandwidth of each directed link between a site and an SE."""
    link_expr = f"{names.site_link_id()} AS link"
    return filter_by_scope(all_estimates, "link").selectExpr(
        "workflow",
        *GROUP_KEYS_BY_SCOPE["link"],
        link_expr,
        "file_type",
        "transfers",
        *METRIC_COLUMNS,
    )


def by_cluster(all_estimates: DataFrame) -> DataFrame:
    """Return the bandwidth of each cluster that took part in a transfer."""
    return filter_by_scope(all_estimates, "cluster").select(
        "workflow", "cluster", *METRIC_COLUMNS
    )


def by_cluster_link(all_estimates: DataFrame) -> DataFrame:
    """Return the bandwidth of each directed link between a cluster and an SE."""
    return filter_by_scope(all_estimates, "cluster_link").selectExpr(
        "workflow",
        "cluster",
        "site_name",
        "se",
        "direction",
        f"{names.cluster_link_id()} AS cluster_link",
        "file_type",
        "avg_bps",
        "corr_max_bps",
    )


def _candidate(type_no: int, file_type: str) -> Column:
    """Build a file type's metrics struct (null without transfers); the best type sorts highest."""
    preferred = {RELEASE: "TRUE", PARTIAL_UPLOAD: "scope = 'se'"}.get(
        file_type, "FALSE"
    )
    peak = expr(f"IF(scope = 'cluster_link', corrected_peak_{type_no}, peak_{type_no})")
    candidate = struct(
        expr(preferred).alias("preferred"),
        units.whole_bps(peak).alias("highest"),
        lit(type_no).alias("type_no"),
        lit(file_type).alias("file_type"),
        *(col(f"{name}_{type_no}").alias(name) for name in PER_TYPE_AGGREGATES),
    )
    return when(col(f"transfers_{type_no}") > 0, candidate)


def _sum_over_file_types(metric: str) -> str:
    return " + ".join(
        f"zeroifnull({metric}_{type_no})" for type_no in range(len(FILE_TYPES))
    )


def _scope_fields_sql(scope: str) -> str:
    key_exprs = (
        name if name in GROUP_KEYS_BY_SCOPE[scope] else "string(NULL)"
        for name in GROUP_KEY
    )
    return f"'{scope}', {', '.join(key_exprs)}, corrected_{scope}"
