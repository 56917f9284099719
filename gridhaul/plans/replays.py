"""Jobs that replay the tables in a data directory through a stream; see `backfill.replay`.

To process live input instead, call `start` on the stream itself.
"""

from pyspark.sql import DataFrame, SparkSession

from gridhaul.streaming import streams
from gridhaul.streaming.backfill import replay


def stream_log_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the transfer lines of each log to a table, exactly once, as the logs arrive."""
    return replay(streams.LOG_TRANSFERS, spark, data_dir, out_dir)


def stream_worker_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a registry with the latest record for each worker as logs arrive."""
    return replay(streams.WORKER_REGISTRY, spark, data_dir, out_dir)


def stream_input_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each workflow's input file catalog as its logs arrive."""
    return replay(streams.LIVE_CATALOG, spark, data_dir, out_dir)


def stream_phase_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count downloading and uploading jobs per site and 10-second bin as job records arrive."""
    return replay(streams.PHASE_BINS, spark, data_dir, out_dir)


def stream_link_bandwidth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly traffic and bandwidth per link, handling duplicate and late transfers."""
    return replay(streams.LINK_BANDWIDTH, spark, data_dir, out_dir)


def stream_job_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair each job with a missing worker once both its record and its log have arrived."""
    return replay(streams.REPAIRED_JOBS, spark, data_dir, out_dir)
