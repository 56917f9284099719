"""Workflow schedule analysis: Gantt chart, download lanes, active phases and makespan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from gridhaul.functions import clock, hosts, units
from gridhaul.operators import jobs
from gridhaul.operators.groups import (
    with_dense_rank,
    explode_range,
    lookup,
    with_running_totals,
)
from gridhaul.operators.quantiles import quantiles
from gridhaul.operators.transfers import JOB, filter_nonempty
from gridhaul.schemas import DOWNLOAD

BIN_SECONDS = 10
PHASES = ("queuing", "download", "compute", "upload")


def gantt(dumps: DataFrame) -> DataFrame:
    """Return the four phase intervals of each job, with the job's chart position and end time."""
    first_job_ids = dumps.groupBy("workflow").agg(F.min("job_id").alias("first_job_id"))
    steps_expr = """stack(4,
        'Queuing', creation_time, download_start,
        'Download', download_start, download_start + download_duration,
        'Computing', compute_start, compute_start + compute_duration,
        'Upload', upload_start, upload_start + upload_duration
    ) AS (step, start_s, end_s)"""
    return (
        lookup(jobs.job_sequence(dumps), first_job_ids, ["workflow"])
        .selectExpr("*", steps_expr)
        .select(
            *JOB,
            "step",
            "job_seq",
            expr("job_id - first_job_id AS job_offset"),
            jobs.is_merge().alias("is_merge"),
            "start_s",
            "end_s",
            _job_end().alias("job_end_s"),
        )
    )


def download_lanes(transfers: DataFrame, dumps: DataFrame) -> DataFrame:
    """Return gate job downloads in whole seconds, with one lane per job on each SE-to-site link."""
    downloads = filter_nonempty(transfers, DOWNLOAD).where("job_type = 'gate'")
    downloads = downloads.withColumns(
        {
            "worker": hosts.first_label("worker"),
            "se_site": concat(hosts.first_label("se"), lit(" _ "), "site_name"),
            "duration_s": units.whole_seconds(col("time_ms")),
            "bytes_per_s": units.bytes_per_second(col("file_size"), col("time_ms")),
        }
    )
    started_jobs = (
        jobs.job_sequence(dumps)
        .where("download_start IS NOT NULL")
        .select(*JOB, "job_seq", "download_start", "download_duration")
    )
    totals = {"elapsed_s": col("duration_s")}
    timed = with_running_totals(
        downloads, JOB, ["seq"], totals, transfers, drop_copies=True
    )
    lane_order = ["download_start", "no_duration", "download_duration", "job_id"]
    timed = timed.join(started_jobs, JOB).withColumn(
        "no_duration", isnull("download_duration")
    )
    link_key = ["workflow", "se_site"]
    return with_dense_rank(
        timed, link_key, lane_order, "lane", transfers, costly=True
    ).selectExpr(
        "workflow",
        "seq",
        "job_id",
        "job_seq",
        "worker",
        "se_site",
        "lane",
        "file_size",
        "download_start + elapsed_s - duration_s AS start_s",
        "download_start + elapsed_s AS end_s",
        "bytes_per_s",
    )


def explode_time_bins(
    df: DataFrame,
    download: Sequence[Column],
    upload: Sequence[Column],
    width: int = BIN_SECONDS,
) -> DataFrame:
    """Explode each row into one per ``step`` and ``bin_start`` that its transfer phases overlap.

    `download` and `upload` each hold the start and end columns of that phase, in seconds.
    """
    phases = [
        struct(
            lit(step).alias("step"),
            clock.floor_to(start, width).alias("first_bin"),
            (clock.ceil_to(end, width) - width).alias("last_bin"),
        )
        for step, (start, end) in (("Download", download), ("Upload", upload))
    ]
    bin_ranges = df.select("*", inline(array(*phases)))
    return explode_range(
        bin_ranges, "bin_start", col("first_bin"), col("last_bin"), width
    )


def phase_bins(dumps: DataFrame, width: int = BIN_SECONDS) -> DataFrame:
    """Count the active download and upload phases, and their total, per workflow and time bin."""

    def phase_bounds(phase: str) -> tuple[Column, Column]:
        return col(f"{phase}_start"), expr(f"{phase}_start + {phase}_duration")

    phases = jobs.distinct_jobs(
        dumps, "download_start", "download_duration", "upload_start", "upload_duration"
    )
    return (
        explode_time_bins(
            phases, phase_bounds("download"), phase_bounds("upload"), width
        )
        .groupBy("workflow", "bin_start")
        .agg(
            count_if(col("step") == "Download").alias("Download"),
            count_if(col("step") == "Upload").alias("Upload"),
            count("*").alias("All"),
        )
        .unpivot(["workflow", "bin_start"], None, "step", "phases")
        .where("phases > 0")
        .select("workflow", "step", "bin_start", "phases")
    )


def makespans(dumps: DataFrame) -> DataFrame:
    """Return each workflow's makespan, total time per phase, and last gate job to finish."""
    duration_aliases = {f"{phase}_duration": f"{phase}_s" for phase in PHASES}
    job_ends = jobs.distinct_jobs(
        dumps,
        "site",
        *duration_aliases,
        _job_end().alias("job_end"),
        when(jobs.is_gate(), _job_end()).alias("gate_end"),
    )
    straggler_order = when(
        isnotnull("gate_end"), struct("gate_end", bitwise_not("job_id"))
    )
    aggs = [
        count("*").alias("jobs"),
        F.max("job_end").alias("makespan"),
        *(F.sum(column).alias(alias) for column, alias in duration_aliases.items()),
        max_by(struct("job_id", "site"), straggler_order).alias("straggler"),
    ]
    median = {"median_gate_end": 0.5}
    stats = quantiles(
        job_ends, ["workflow"], "gate_end", median, aggs, sizing=dumps, costly=True
    )
    return stats.selectExpr(
        "workflow",
        "jobs",
        "makespan",
        *duration_aliases.values(),
        "median_gate_end",
        "straggler.job_id AS straggler_id",
        "straggler.site AS straggler_site",
    )


def _job_end() -> Column:
    return col("download_start") + col("total_duration")
