"""Worker normalisation and grouping into homogeneous clusters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridhaul.functions import hosts, names, units
from gridhaul.functions.text import format_or_na
from gridhaul.operators.groups import lookup
from gridhaul.schemas import WORKER_NODES
from gridhaul.workspace import stage

HOST_KEY = ["workflow", "worker"]
CLUSTER_ATTRIBUTES = [
    "prefix",
    "suffix",
    "cores",
    "mips",
    "net_mbps",
    "site_name",
    "close_se",
]
# MIPS readings vary slightly between identical machines, so round them to the nearest ten.
MIPS_STEP = 10

# Each host in a cluster has a dedicated link, so transfers do not compete for bandwidth.
CLUSTER_LATENCY = "500us"
UNSHARED_POLICY = "FATPIPE"


def normalise_distinct(workers: DataFrame) -> DataFrame:
    """Deduplicate worker rows, then apply `normalise`."""
    return normalise(workers.select(*WORKER_NODES).distinct())


def normalise(workers: DataFrame) -> DataFrame:
    """Parse host names, convert speeds to numbers and derive each worker's cluster name.

    Drops rows with a null name. Unlike `normalise_distinct`, keeps duplicates and avoids a shuffle.
    """
    return workers.where("name IS NOT NULL").select(
        "workflow",
        "ts",
        "name",
        hosts.first_label("name").alias("hostname"),
        hosts.prefix("name").alias("prefix"),
        hosts.radical("name").alias("radical"),
        hosts.domain("name").alias("suffix"),
        hosts.model_name("name").alias("model_name"),
        "cores",
        units.mips("mips", MIPS_STEP).alias("mips"),
        units.megabits("net_speed").alias("net_mbps"),
        "site_name",
        "close_se",
        _cluster_name().alias("cluster"),
    )


def clusters(workers: DataFrame) -> DataFrame:
    """Group each workflow's identical workers into clusters with platform element attributes.

    Rows are pre-aggregated by host number, so each collected list has one entry per number.
    """
    group_cols = ["workflow", *CLUSTER_ATTRIBUTES, "cluster"]
    members = when(col("radical").isNotNull(), struct("radical", "copies"))
    radicals_expr = (
        "transform(members, m -> array_repeat(string(m.radical), int(m.copies)))"
    )
    return (
        normalise_distinct(workers)
        .groupBy(*group_cols, "radical")
        .agg(count("*").alias("copies"))
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("workers"),
            sort_array(collect_list(members)).alias("members"),
        )
        .selectExpr(
            *group_cols,
            "workers",
            f"array_join(flatten({radicals_expr}), ',') AS radicals",
            "string(mips) || 'Mf' AS speed",
            "string(net_mbps) || 'Mbps' AS bandwidth",
            "string(try_multiply(net_mbps, 2)) || 'Mbps' AS limiter",
            f"{names.router('cluster')} AS router",
            f"'{CLUSTER_LATENCY}' AS latency",
            f"'{UNSHARED_POLICY}' AS sharing_policy",
        )
    )


def distinct_sites(workers: DataFrame) -> DataFrame:
    """Return the distinct sites where each workflow has workers."""
    return (
        workers.where("site_name IS NOT NULL")
        .select("workflow", "site_name")
        .distinct()
    )


def cluster_sites(clustered_df: DataFrame) -> DataFrame:
    """Return distinct cluster names per workflow and site from `normalise` or `clusters` output."""
    with_site_df = clustered_df.where("site_name IS NOT NULL")
    return with_site_df.select("workflow", "site_name", "cluster").distinct()


def with_cluster(df: DataFrame, workers: DataFrame) -> DataFrame:
    """Add the ``cluster`` of each row's ``worker``, or null if the workflow has no matching host.

    An exact name match takes precedence over a match on the short hostname (first label). If
    several worker records match, the latest is used.
    """
    worker_clusters = (
        workers.where("name IS NOT NULL")
        .groupBy("workflow", "name", "cores", "mips")
        .agg(F.max("ts").alias("ts"))
        .select(
            "workflow",
            "name",
            hosts.first_label("name").alias("hostname"),
            _cluster_name().alias("cluster"),
            _recency_sort_key(),
        )
    )

    def get_latest_clusters(match_col: str, join_key: str) -> DataFrame:
        latest_cluster = F.min(struct("age", "cluster")).getField("cluster")
        return worker_clusters.groupBy("workflow", col(match_col).alias(join_key)).agg(
            latest_cluster.alias(f"by_{match_col}")
        )

    joined_df = df.withColumn("hostname", hosts.first_label("worker"))
    joined_df = lookup(
        joined_df, get_latest_clusters("name", "worker"), ["workflow", "worker"]
    )
    joined_df = lookup(
        joined_df, get_latest_clusters("hostname", "hostname"), ["workflow", "hostname"]
    )
    return joined_df.select(
        *df.columns, coalesce("by_name", "by_hostname").alias("cluster")
    )


def build_host_cluster_lookup(df: DataFrame, workers: DataFrame) -> DataFrame:
    """Stage a lookup from each matched ``workflow`` and ``worker`` in `df` to its ``cluster``.

    Useful when hosts have many rows: joining to it shuffles them once, versus twice with
    `with_cluster`.
    """
    return stage(
        with_cluster(df[HOST_KEY].distinct(), workers).where("cluster IS NOT NULL")
    )


def build_descriptions(workers: DataFrame) -> DataFrame:
    """Build each named ``worker``'s ``description`` struct for use by `with_cluster_colocated`."""
    description = struct(_recency_sort_key(), _cluster_name().alias("cluster")).alias(
        "description"
    )
    named_workers = workers.where("name IS NOT NULL")
    return named_workers.select("workflow", col("name").alias("worker"), description)


def with_cluster_colocated(df: DataFrame) -> DataFrame:
    """Add ``cluster`` like `with_cluster`, using window functions instead of joins.

    `df` must already be combined with `build_descriptions` output via `groups.union_and_colocate`.
    """
    hostname = hosts.first_label("worker")
    enriched_df = df.withColumns(
        {"hostname": hostname, "_host": xxhash64("workflow", hostname)}
    )
    # Identical names share a short hostname, so the second window reuses the first one's sort.
    for partition_cols in (["hostname", "worker"], ["hostname"]):
        latest_description = F.min("description").over(
            Window.partitionBy("_host", "workflow", *partition_cols)
        )
        enriched_df = enriched_df.withColumn(
            f"by_{partition_cols[-1]}", latest_description.getField("cluster")
        )
    output_cols = (name for name in df.columns if name != "description")
    cluster = coalesce("by_worker", "by_hostname").alias("cluster")
    return enriched_df.where("description IS NULL").select(*output_cols, cluster)


def _recency_sort_key() -> Column:
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return struct(isnull("ts"), bitwise_not("ts")).alias("age")


def _cluster_name() -> Column:
    cores = format_or_na(col("cores"))
    mips = format_or_na(units.mips("mips", MIPS_STEP))
    hardware_parts = [lit("-"), cores, lit("cores-at-"), mips, lit("MIPS")]
    return concat(hosts.prefix("name"), *hardware_parts, hosts.domain("name"))
