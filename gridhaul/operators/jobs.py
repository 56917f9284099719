"""Build job dumps from the scheduler's job table: timelines, repairs and log reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct, try_add, upper, when

from gridhaul.functions.clock import seconds_between
from gridhaul.operators.groups import lookup, with_row_number, union_all, deduplicate
from gridhaul.operators.logs import LOG_KEY, PHASE_MARKERS, log_name
from gridhaul.operators.membership import prefilter_by_keys
from gridhaul.schemas import JOB_DUMPS

COMPLETED = "COMPLETED"
MERGE_COMMAND = "merge.sh"
# Placeholders that the scheduler writes for a missing worker or site.
NULL_STRINGS = ("null", "NULL")
# The job table and the logs both truncate times to whole seconds, so they may differ by this much.
TOLERANCE_SECONDS = 1


def is_completed() -> Column:
    return col("status") == COMPLETED


def is_gate() -> Column:
    return col("command").contains("gate")


def is_merge() -> Column:
    return col("command") == MERGE_COMMAND


def normalise_null_strings(col_name: str) -> Column:
    """Convert null placeholder strings in a job table column to nulls."""
    return when(~col(col_name).isin(*NULL_STRINGS), col(col_name))


def has_lost_worker() -> Column:
    """Return whether a job in the job table completed but has no recorded worker."""
    return is_completed() & normalise_null_strings("node_name").isNull()


def grid_site() -> Column:
    """Return the job's site in upper case, or null if it was never assigned one."""
    return nullif(upper("node_site"), lit("NULL"))


def distinct_jobs(dumps: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per job in `dumps`, with its key and the given columns."""
    return deduplicate(dumps.select("workflow", "job_id", *columns), "job_id")


def job_sequence(dumps: DataFrame) -> DataFrame:
    """Deduplicate `dumps` and add ``job_seq``, the 1-based row number by job id in each workflow."""
    return with_row_number(dumps, ["workflow"], ["job_id"], "job_seq", drop_copies=True)


def workflow_start_times(jobs_raw: DataFrame) -> DataFrame:
    """Return each workflow's earliest ``queued_at`` as ``origin``."""
    return jobs_raw.groupBy("workflow").agg(F.min("queued_at").alias("origin"))


def build_timeline(jobs_raw: DataFrame) -> DataFrame:
    """Compute the phase start times and durations of each completed job, in seconds.

    Start times are relative to the workflow's earliest ``queued_at`` across all of its jobs.
    """
    intervals = {
        "creation_time": ("origin", "queued_at"),
        "queuing_duration": ("queued_at", "download_at"),
        "download_start": ("origin", "download_at"),
        "download_duration": ("download_at", "running_at"),
        "compute_start": ("origin", "running_at"),
        "compute_duration": ("running_at", "upload_at"),
        "upload_start": ("origin", "upload_at"),
        "upload_duration": ("upload_at", "end_at"),
        "total_duration": ("download_at", "end_at"),
    }
    return lookup(
        jobs_raw.where(is_completed()), workflow_start_times(jobs_raw), ["workflow"]
    ).select(
        "workflow",
        "job_id",
        "command",
        normalise_null_strings("node_name").alias("name"),
        upper(normalise_null_strings("node_site")).alias("site"),
        *(
            seconds_between(*interval).alias(name)
            for name, interval in intervals.items()
        ),
        col("file_name").alias("log_file"),
    )


def prefilter_logs(selected_jobs: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Prefilter logs at scan time to those of `selected_jobs`; a few false positives may remain."""
    return prefilter_by_keys(
        job_logs, selected_jobs.withColumn("file_name", log_name("file_name")), LOG_KEY
    )


def prefilter_logs_for_repair(job_logs: DataFrame, jobs_raw: DataFrame) -> DataFrame:
    """Prefilter logs to those that `repair` needs; a few false positives may remain."""
    return prefilter_logs(jobs_raw.where(has_lost_worker()), job_logs)


def repair(timed_jobs: DataFrame, parsed_logs: DataFrame) -> DataFrame:
    """Recover the worker, site and durations from the log for jobs with a missing worker.

    All jobs are returned, with an ``outcome``: ``intact``, ``repaired``, or ``discarded`` if the
    log is missing or has no worker either. Requires the phase section of the logs.
    """
    log_fields = parsed_logs.select(
        "workflow",
        col("file_name").alias("log_name"),
        struct(
            col("hostname").alias("name"),
            col("site_name").alias("site"),
            *PHASE_MARKERS,
        ).alias("log"),
    )
    updates = {name: col(f"log.{name}") for name in ("name", "site", *PHASE_MARKERS)}
    updates["compute_start"] = try_add("download_start", updates["download_duration"])
    updates["upload_start"] = try_add(
        updates["compute_start"], updates["compute_duration"]
    )
    updates["outcome"] = when(updates["name"].isNull(), "discarded").otherwise(
        "repaired"
    )
    jobs_to_repair = timed_jobs.where("name IS NULL").withColumn(
        "log_name", log_name("log_file")
    )
    intact_jobs = timed_jobs.where("name IS NOT NULL").withColumn(
        "outcome", lit("intact")
    )
    updated_jobs = jobs_to_repair.join(
        log_fields, ["workflow", "log_name"], "left"
    ).withColumns(updates)
    return union_all([intact_jobs, updated_jobs]).select(*JOB_DUMPS, "outcome")


def build_job_dump(repair_results: DataFrame) -> DataFrame:
    """Return the jobs from `repair` that have a worker, in the job dump schema."""
    return repair_results.where("outcome <> 'discarded'").select(*JOB_DUMPS)


def worker_names(jobs_raw: DataFrame, parsed_logs: DataFrame) -> DataFrame:
    """Return the workflow and name columns of `build_job_dump` without parsing log durations."""
    scheduler_workers = jobs_raw.where(is_completed()).select(
        "workflow", normalise_null_strings("node_name")
    )
    jobs_to_repair = jobs_raw.where(has_lost_worker()).select(
        "workflow", log_name("file_name").alias("file_name")
    )
    log_workers = lookup(jobs_to_repair, parsed_logs, LOG_KEY, "inner").select(
        "workflow", "hostname"
    )
    return scheduler_workers.union(log_workers).toDF("workflow", "name").dropna()


def repair_report(repair_results: DataFrame) -> DataFrame:
    """Return the jobs from `repair` that were repaired or discarded."""
    return repair_results.where("outcome <> 'intact'").select(
        "workflow", "job_id", "log_file", "outcome"
    )


def reconcile_with_logs(jobs_raw: DataFrame, parsed_logs: DataFrame) -> DataFrame:
    """Full outer join jobs with their logs and report the first discrepancy for each row.

    Reads the phase section of the logs twice.
    """
    scheduler_jobs = jobs_raw.select(
        "workflow",
        log_name("file_name").alias("file_name"),
        "job_id",
        "status",
        seconds_between("download_at", "end_at").alias("table_seconds"),
    )
    # Use a left join plus an anti join: Spark cannot split a skewed key in a full outer join,
    # such as the file name that all unstarted jobs share.
    jobs_with_logs = lookup(scheduler_jobs, parsed_logs, LOG_KEY)
    unmatched_logs = lookup(
        parsed_logs, scheduler_jobs.select(*LOG_KEY).distinct(), LOG_KEY, "left_anti"
    )
    return union_all([jobs_with_logs, unmatched_logs]).selectExpr(
        "workflow",
        "job_id",
        "IF(complete IS NULL, NULL, file_name) AS log_name",
        "status",
        "table_seconds",
        "running_seconds AS log_seconds",
        f"""CASE
            WHEN job_id IS NULL THEN 'no_job'
            WHEN complete IS NULL THEN 'no_log'
            WHEN NOT complete THEN 'incomplete_log'
            WHEN status <> '{COMPLETED}' THEN 'not_completed'
            WHEN table_seconds IS NULL OR running_seconds IS NULL THEN 'no_time'
            WHEN running_seconds NOT BETWEEN table_seconds - {TOLERANCE_SECONDS}
                AND table_seconds + {TOLERANCE_SECONDS} THEN 'time_differs'
            ELSE 'ok'
        END AS finding""",
    )
