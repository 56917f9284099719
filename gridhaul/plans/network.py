"""Jobs that derive the network from the archive: timelines, bandwidths, routes and links."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridhaul.functions.names import FROM_SE
from gridhaul.operators import (
    bandwidth,
    connectivity,
    links,
    platform,
    routes,
    timeline,
    transfers,
    workers,
)
from gridhaul.operators.groups import apply_by_cogroup_size, union_all
from gridhaul.operators.timeline import SCOPES
from gridhaul.operators.transfers import TRANSFER_KEY
from gridhaul.sources.tables import Tables
from gridhaul.workspace import background_jobs, stage


def corrected_transfers(
    file_transfers: DataFrame,
    job_dumps: DataFrame,
    worker_nodes: DataFrame | None = None,
    scopes: Iterable[str] = SCOPES,
    carried: Iterable[str] = (),
) -> DataFrame:
    """Compute transfer timings from the archive and apply `timeline.correct_for_concurrency`.

    `worker_nodes` is only required for the cluster scopes.
    """
    scopes, carried = list(scopes), list(carried)

    def correct_colocated(*dfs: DataFrame) -> DataFrame:
        timings = timeline.compute_timings_colocated(*dfs)
        return timeline.correct_for_concurrency(
            timings, scopes, carried=carried, in_place=True
        )

    def correct_with_joins(
        df: DataFrame, dumps: DataFrame, nodes: DataFrame | None = None
    ) -> DataFrame:
        df = stage(df)
        timings = timeline.compute_timings(df, dumps)
        timings = timings if nodes is None else _with_cluster(timings, df, nodes)
        return timeline.correct_for_concurrency(timings, scopes, df, carried)

    input_dfs = [
        df for df in (file_transfers, job_dumps, worker_nodes) if df is not None
    ]
    return apply_by_cogroup_size(
        input_dfs, "workflow", correct_colocated, correct_with_joins
    )


def compute_measurements(
    file_transfers: DataFrame, job_dumps: DataFrame, worker_nodes: DataFrame
) -> platform.Measurements:
    """Compute the bandwidth estimates and clusters once, for reuse by every platform model."""
    with background_jobs(file_transfers.sparkSession) as submit:
        clusters_future = submit(stage, workers.clusters(worker_nodes))
        corrected = corrected_transfers(file_transfers, job_dumps, worker_nodes)
        estimates = stage(bandwidth.estimate_bandwidths(corrected))
    return platform.Measurements(
        estimates, clusters_future.result(), workers.distinct_sites(worker_nodes)
    )


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transfers for analysis: drop incomplete rows, convert to seconds and shorten names."""
    return transfers.clean_for_statistics(Tables(spark, data_dir).file_transfers)


def transfer_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs with missing or extra transfers, whose file types are unreliable."""
    tables = Tables(spark, data_dir)
    return transfers.find_malformed_jobs(tables.file_transfers, tables.job_dumps)


def nonlocal_upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SEs that received uploads but are not any worker's close SE, a sign of faulty logs."""
    tables = Tables(spark, data_dir)
    return transfers.find_nonlocal_uploads(
        tables.file_transfers, tables.job_dumps, tables.worker_nodes
    )


def normalise_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each worker's hostname, convert its speeds to numbers and derive its cluster name."""
    return workers.normalise_distinct(Tables(spark, data_dir).worker_nodes)


def build_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the equivalent workers of each workflow into clusters."""
    return workers.clusters(Tables(spark, data_dir).worker_nodes)


def transfer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the start, end, file type and observed bandwidth of each transfer."""
    tables = Tables(spark, data_dir)
    return timeline.compute_timings(tables.file_transfers, tables.job_dumps).select(
        *TRANSFER_KEY,
        "job_id",
        "up_down",
        "file_type",
        "start_cs",
        "end_cs",
        "duration_cs",
        "bandwidth",
    )


def transfer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transfer to its SE, site and cluster, and to the links between them."""
    tables = Tables(spark, data_dir)
    joined = _with_cluster(
        _observed_transfers(tables), tables.file_transfers, tables.worker_nodes
    )
    # Duplicates share a worker, so the join's shuffle has already co-located them.
    endpoints = transfers.distinct_transfers(
        joined, "direction", "se", "site_name", "worker", "cluster"
    )
    return timeline.with_link_labels(endpoints).drop("worker")


def transfer_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that overlap each transfer in time, in all five scopes."""
    return _correct_in_all_scopes(Tables(spark, data_dir)).select(
        *TRANSFER_KEY, *_scope_column_names("overlaps")
    )


def corrected_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each transfer's bandwidth without concurrent transfers, in all five scopes."""
    return _correct_in_all_scopes(Tables(spark, data_dir)).select(
        *TRANSFER_KEY,
        "file_type",
        "direction",
        "se",
        "site_name",
        "cluster",
        "bandwidth",
        *_scope_column_names("concurrency"),
        *_scope_column_names("corrected"),
    )


def bandwidth_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the backbone capacity of each site from its release downloads."""
    tables = Tables(spark, data_dir)
    timings = timeline.compute_timings(tables.file_transfers, tables.job_dumps)
    downloads = timings.where(col("direction") == FROM_SE)
    corrected = timeline.correct_for_concurrency(
        downloads, ["site"], sizing=tables.file_transfers
    )
    return bandwidth.by_site(bandwidth.estimate_bandwidths(corrected, ["site"]))


def bandwidth_by_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average and maximum bandwidth per SE, across both directions."""
    tables = Tables(spark, data_dir)
    timings = timeline.compute_timings(tables.file_transfers, tables.job_dumps)
    return bandwidth.by_se(bandwidth.se_traffic(timings))


def bandwidth_by_se_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average, maximum and corrected maximum bandwidth into and out of each SE."""
    return bandwidth.by_se_direction(
        _estimate_bandwidths(Tables(spark, data_dir), "se")
    )


def bandwidth_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bandwidth of each directed link between a site and an SE."""
    return bandwidth.by_link(_estimate_bandwidths(Tables(spark, data_dir), "link"))


def bandwidth_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bandwidth of each cluster."""
    return bandwidth.by_cluster(
        _estimate_bandwidths(Tables(spark, data_dir), "cluster")
    )


def bandwidth_by_cluster_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bandwidth of each directed link between a cluster and an SE."""
    return bandwidth.by_cluster_link(
        _estimate_bandwidths(Tables(spark, data_dir), "cluster_link")
    )


def shared_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each SE to the sites it exchanged data with, over the SE's single shared link."""
    tables = Tables(spark, data_dir)
    return routes.build_shared_routes(
        _observed_transfers(tables), workers.distinct_sites(tables.worker_nodes)
    )


def asymmetric_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sites to and from SEs over the SE's inbound and outbound links."""
    tables = Tables(spark, data_dir)
    return routes.build_asymmetric_routes(
        _observed_transfers(tables), workers.distinct_sites(tables.worker_nodes)
    )


def site_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sites to and from SEs over one link per pair and direction, plus the SE's limiter."""
    tables = Tables(spark, data_dir)
    return routes.build_site_routes(
        _observed_transfers(tables), workers.distinct_sites(tables.worker_nodes)
    )


def bypass_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each cluster directly to and from the SEs it exchanged data with."""
    tables = Tables(spark, data_dir)
    observed = workers.with_cluster(_observed_transfers(tables), tables.worker_nodes)
    return routes.build_bypass_routes(observed, _cluster_sites(tables))


def service_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the central services to every site and SE of each workflow."""
    tables = Tables(spark, data_dir)
    return routes.build_service_routes(
        _observed_transfers(tables), workers.distinct_sites(tables.worker_nodes)
    )


def gateway_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each cluster to its site's gateway, with and without a dedicated link."""
    tables = Tables(spark, data_dir)
    active_workers = _observed_transfers(tables).select("workflow", "worker").distinct()
    observed = workers.with_cluster(active_workers, tables.worker_nodes)
    return routes.build_gateway_routes(observed, _cluster_sites(tables))


def se_link_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link and limiter elements of every model variant from SE bandwidths."""
    estimates = stage(_estimate_bandwidths(Tables(spark, data_dir), "se"))
    elements = links.of_ses(estimates).unionByName(links.of_se_directions(estimates))
    return elements.select("workflow", "variant", "id", "se", *links.ATTRIBUTES)


def network_link_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link elements of every model variant from link, cluster and site bandwidths."""
    scopes = ("link", "cluster_link", "cluster", "site")
    estimates = stage(_estimate_bandwidths(Tables(spark, data_dir), *scopes))
    builders = (
        links.of_site_links,
        links.of_cluster_links,
        links.of_clusters,
        links.of_backbones,
    )
    return union_all(builder(estimates) for builder in builders).select(
        "workflow", "family", "variant", *bandwidth.GROUP_KEY, "id", *links.ATTRIBUTES
    )


def storage_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each workflow's sites and SEs into connected components, using uploads as edges."""
    return connectivity.storage_domains(Tables(spark, data_dir).file_transfers)


def widest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest bandwidth from each SE to each site over one or more measured links."""
    tables = Tables(spark, data_dir)
    # Path widths use the uncorrected maximum bandwidths, so skip the concurrency correction.
    timings = timeline.compute_timings(tables.file_transfers, tables.job_dumps)
    uncorrected = timings.withColumn("corrected_link", col("bandwidth"))
    estimates = bandwidth.estimate_bandwidths(uncorrected, ["link"])
    return connectivity.widest_paths(bandwidth.by_link(estimates))


def _observed_transfers(tables: Tables) -> DataFrame:
    return timeline.filter_with_known_phases(tables.file_transfers, tables.job_dumps)


def _with_cluster(
    rows: DataFrame, file_transfers: DataFrame, worker_nodes: DataFrame
) -> DataFrame:
    """Add ``cluster`` to rows derived from `file_transfers`, like `workers.with_cluster`."""
    clusters = workers.build_host_cluster_lookup(
        transfers.filter_worker_transfers(file_transfers), worker_nodes
    )
    return rows.join(clusters, workers.HOST_KEY, "left").select(
        *rows.columns, "cluster"
    )


def _estimate_bandwidths(tables: Tables, *scopes: str) -> DataFrame:
    needs_clusters = any("cluster" in SCOPES[scope] for scope in scopes)
    worker_nodes = tables.worker_nodes if needs_clusters else None
    corrected = corrected_transfers(
        tables.file_transfers, tables.job_dumps, worker_nodes, scopes
    )
    return bandwidth.estimate_bandwidths(corrected, scopes)


def _cluster_sites(tables: Tables) -> DataFrame:
    return workers.cluster_sites(workers.normalise(tables.worker_nodes))


def _correct_in_all_scopes(tables: Tables) -> DataFrame:
    return corrected_transfers(
        tables.file_transfers, tables.job_dumps, tables.worker_nodes
    )


def _scope_column_names(metric: str) -> list[str]:
    return [f"{metric}_{scope}" for scope in SCOPES]
