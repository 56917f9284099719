"""Jobs that analyse grid load, health and hardware across all workflows."""

from pyspark.sql import DataFrame, SparkSession

from gridhaul.operators import grid, timeline
from gridhaul.sources.tables import Tables


def transfer_share_of_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the download and upload phases spent transferring files, per site."""
    tables = Tables(spark, data_dir)
    return grid.transfer_share_of_phases(tables.file_transfers, tables.job_dumps)


def site_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed and failed job counts and the median queuing time per site and week."""
    return grid.site_reliability(Tables(spark, data_dir).jobs_raw)


def worker_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each host's hardware history as periods of unchanged configuration."""
    return grid.configuration_history(Tables(spark, data_dir).worker_nodes)


def se_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent transfers and the busy time for each SE."""
    tables = Tables(spark, data_dir)
    return grid.peak_load(
        timeline.compute_timings(tables.file_transfers, tables.job_dumps)
    )


def country_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between countries by transfer type."""
    return grid.country_traffic(Tables(spark, data_dir).file_transfers)


def link_bandwidth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly bandwidth of each SE-to-site link and flag sharp drops."""
    tables = Tables(spark, data_dir)
    return grid.link_trend(
        timeline.compute_timings(tables.file_transfers, tables.job_dumps)
    )


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate transfer time quantiles per SE and transfer type."""
    return grid.approximate_time_quantiles(Tables(spark, data_dir).file_transfers)


def approx_se_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct worker, job and workflow counts for each SE, per month and overall."""
    return grid.approximate_reach(Tables(spark, data_dir).file_transfers)
