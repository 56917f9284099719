"""Diagnostics for jobs that extraction skips or may discard: failed, or completed with no worker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    try_element_at,
    try_subtract,
    when,
    zeroifnull,
)

from gridhaul.functions import hosts
from gridhaul.functions.clock import seconds_between
from gridhaul.functions.text import null_if_empty
from gridhaul.operators import jobs, logs
from gridhaul.operators.groups import lookup
from gridhaul.schemas import DOWNLOAD

UNSUCCESSFUL_STATUSES = ("ERROR", "STALLED", "CANCELLED")


def diagnose_failures(jobs_raw: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Return each unsuccessful job with its last phase (``stopped_in``) and its resource usage.

    ``transfers``, ``wasted_bytes`` and ``last_se`` use only complete transfer lines, since the log
    may be truncated at any point. ``known_seconds`` is the time from the job's start to its latest
    scheduler timestamp.
    """
    failed_jobs = jobs_raw.where(col("status").isin(*UNSUCCESSFUL_STATUSES))
    last_transfer = try_element_at("transfers", lit(-1))
    log_summaries = logs.parse_logs(
        jobs.prefilter_logs(failed_jobs, job_logs), logs.ending_section
    ).select(
        *logs.LOG_KEY,
        "stopped_in",
        size("transfers").cast("long").alias("transfers"),
        expr(
            "aggregate(transfers.file_size, 0L, (total, size) -> total + size) AS wasted_bytes"
        ),
        when(last_transfer["kind"] == DOWNLOAD, last_transfer["source"])
        .otherwise(null_if_empty(hosts.strip_port(last_transfer["destination"])))
        .alias("last_se"),
    )
    latest_timestamp = greatest("download_at", "running_at", "upload_at", "end_at")
    return _join_logs(failed_jobs, log_summaries).select(
        "workflow",
        "job_id",
        "status",
        jobs.grid_site().alias("site"),
        coalesce("stopped_in", lit("no_log")).alias("stopped_in"),
        *(zeroifnull(name).alias(name) for name in ("transfers", "wasted_bytes")),
        "last_se",
        seconds_between("download_at", latest_timestamp).alias("known_seconds"),
    )


def diagnose_repairs(jobs_raw: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Report what can be recovered from the log of each completed job with a missing worker.

    ``outcome`` is ``repaired``, or the reason for discarding the job: ``no_log`` or ``no_host``.
    For repaired jobs, ``name`` is the worker, ``unknown`` lists the columns that remain null, and
    ``drift_seconds`` is the log's total duration minus the scheduler's.
    """
    jobs_to_repair = jobs_raw.where(jobs.has_lost_worker())
    phases = logs.parse_logs(
        jobs.prefilter_logs(jobs_to_repair, job_logs), logs.phase_section
    )
    log_columns = {"site": "site_name"} | {name: name for name in logs.PHASE_MARKERS}
    null_columns = array(
        *(when(isnull(source), name) for name, source in log_columns.items())
    )
    drift = try_subtract("total_duration", seconds_between("download_at", "end_at"))
    is_repaired = isnotnull("hostname")
    outcome = when(is_repaired, "repaired").when(isnull("complete"), "no_log")
    return _join_logs(jobs_to_repair, phases).select(
        "workflow",
        "job_id",
        outcome.otherwise("no_host").alias("outcome"),
        col("hostname").alias("name"),
        when(is_repaired, array_compact(null_columns)).alias("unknown"),
        when(is_repaired, drift).alias("drift_seconds"),
    )


def _join_logs(selected_jobs: DataFrame, parsed_logs: DataFrame) -> DataFrame:
    return lookup(
        selected_jobs.withColumn("file_name", logs.log_name("file_name")),
        parsed_logs,
        logs.LOG_KEY,
    )
