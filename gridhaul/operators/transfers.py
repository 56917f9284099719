"""Shared views and data quality checks for the transfer table.

The archive may contain duplicate rows with the same workflow and seq. Operators deduplicate after
projecting and filtering, so that only the required columns and rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from gridhaul.functions import hosts
from gridhaul.functions.names import FROM_SE, TO_SE
from gridhaul.operators.groups import lookup, deduplicate
from gridhaul.operators.jobs import distinct_jobs, is_merge
from gridhaul.schemas import DOWNLOAD, FILE_TRANSFERS, REPLICATION, UPLOAD, UPLOAD_TEST

TRANSFER_KEY = ["workflow", "seq"]
JOB = ["workflow", "job_id"]

KINDS = {
    UPLOAD_TEST: "test",
    UPLOAD: "upload",
    DOWNLOAD: "download",
    REPLICATION: "replication",
}


def with_endpoint_roles(transfers: DataFrame) -> DataFrame:
    """Add each transfer's ``se`` and ``worker`` endpoints and its ``direction``."""
    return transfers.selectExpr(
        *FILE_TRANSFERS,
        f"IF(up_down = {DOWNLOAD}, source, destination) AS se",
        f"IF(up_down = {DOWNLOAD}, destination, source) AS worker",
        f"IF(up_down = {DOWNLOAD}, '{FROM_SE}', '{TO_SE}') AS direction",
    )


def filter_complete(transfers: DataFrame, *kinds: int) -> DataFrame:
    """Keep transfers of the given kinds (default: all) with no nulls, and add endpoint roles."""
    conditions = [f"{name} IS NOT NULL" for name in FILE_TRANSFERS]
    if kinds:
        conditions.append(f"up_down IN ({', '.join(map(str, kinds))})")
    return with_endpoint_roles(transfers.where(" AND ".join(conditions)))


def filter_worker_transfers(transfers: DataFrame) -> DataFrame:
    """Keep complete transfers between a worker and an SE, i.e. all kinds except replications."""
    return filter_complete(transfers, UPLOAD_TEST, UPLOAD, DOWNLOAD)


def filter_nonempty(transfers: DataFrame, *kinds: int) -> DataFrame:
    """Keep complete transfers with a non-zero file size; only these are used for statistics."""
    return filter_complete(transfers, *kinds).where("file_size <> 0")


def distinct_transfers(transfers: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the transfer key and the given columns, deduplicated to one row per transfer."""
    return deduplicate(transfers.select(*TRANSFER_KEY, *columns), "seq")


def duration_seconds() -> Column:
    return (col("time_ms") / 1000).alias("seconds")


def clean_for_statistics(transfers: DataFrame) -> DataFrame:
    """Prepare transfers for statistics: durations in seconds, job offsets and short host names."""
    nonempty = filter_nonempty(transfers)
    first_job_ids = nonempty.groupBy("workflow").agg(
        F.min("job_id").alias("first_job_id")
    )
    kind_cases = " ".join(f"WHEN {code} THEN '{name}'" for code, name in KINDS.items())
    return lookup(
        nonempty.select(*FILE_TRANSFERS).distinct(), first_job_ids, ["workflow"]
    ).select(
        *TRANSFER_KEY,
        "job_id",
        expr("job_id - first_job_id AS job_offset"),
        "job_type",
        "site_name",
        expr(f"CASE up_down {kind_cases} END AS kind"),
        "file_size",
        duration_seconds(),
        hosts.first_label("source").alias("src_prefix"),
        hosts.last_label("source").alias("src_suffix"),
        hosts.first_label("destination").alias("dst_prefix"),
        hosts.last_label("destination").alias("dst_suffix"),
    )


def find_malformed_jobs(transfers: DataFrame, dumps: DataFrame) -> DataFrame:
    """Find jobs whose transfers do not match the counts that timelines and file types assume.

    A gate job should have one test, one upload and three downloads. A merge job should have one
    test, two uploads, two input downloads and one download per non-merge job in the workflow.
    """
    kinds = {"tests": UPLOAD_TEST, "uploads": UPLOAD, "downloads": DOWNLOAD}
    actual_counts = (
        distinct_transfers(filter_worker_transfers(transfers), "job_id", "up_down")
        .groupBy(*JOB)
        .agg(
            *(
                count_if(col("up_down") == kind).alias(name)
                for name, kind in kinds.items()
            )
        )
    )
    jobs = distinct_jobs(dumps, is_merge().alias("is_merge"))
    result_counts = jobs.groupBy("workflow").agg(
        count_if(~col("is_merge")).alias("results")
    )
    expected_counts = lookup(jobs, result_counts, ["workflow"]).selectExpr(
        *JOB,
        "IF(is_merge, 2, 1) AS expected_uploads",
        "IF(is_merge, 2 + results, 3) AS expected_downloads",
    )
    problem_expr = """CASE
        WHEN expected_downloads IS NULL THEN 'no_job'
        WHEN tests IS NULL THEN 'no_transfers'
        WHEN tests <> 1 OR uploads <> expected_uploads OR downloads <> expected_downloads
            THEN 'wrong_counts'
    END AS problem"""
    return (
        actual_counts.join(expected_counts, JOB, "full")
        .selectExpr(*JOB, problem_expr, *kinds, "expected_downloads")
        .where("problem IS NOT NULL")
        .fillna(0, list(kinds))
    )


def find_nonlocal_uploads(
    transfers: DataFrame, dumps: DataFrame, workers: DataFrame
) -> DataFrame:
    """Aggregate uploads to SEs that are not the close SE of any worker in the workflow."""
    close_ses = workers.selectExpr("workflow", "close_se AS se").distinct()
    nonlocal_uploads = lookup(
        filter_complete(transfers, UPLOAD), close_ses, ["workflow", "se"], "left_anti"
    )
    known_job_uploads = lookup(nonlocal_uploads, distinct_jobs(dumps), JOB, "left_semi")
    return (
        distinct_transfers(known_job_uploads, "job_id", "se", "file_size")
        .groupBy("workflow", "se")
        .agg(
            count("*").alias("uploads"),
            count_distinct("job_id").alias("jobs"),
            F.sum("file_size").alias("bytes"),
        )
    )
