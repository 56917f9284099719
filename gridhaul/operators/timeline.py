"""Transfer timings, resource contention and concurrency-corrected bandwidth.

Logs record a transfer's duration but not its start time. Start times are reconstructed from the
job's phases: its test and downloads run sequentially from the start of the download phase, and its
uploads from the start of the upload phase. Times are integer centiseconds so ties compare exactly.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from gridhaul.functions import names, units
from gridhaul.operators import overlap, workers
from gridhaul.operators.groups import (
    union_and_colocate,
    deduplicate_in_window,
    with_running_totals,
    totals_in_window,
)
from gridhaul.operators.jobs import distinct_jobs
from gridhaul.operators.transfers import JOB, TRANSFER_KEY, filter_worker_transfers
from gridhaul.schemas import DOWNLOAD, UPLOAD, UPLOAD_TEST

# File types, in the order a job transfers them.
RELEASE = "Release"
PARTIAL_UPLOAD = "Partial Upload"
GATE_DOWNLOADS = ("Wrapper", RELEASE, "Input")
MERGE_DOWNLOADS = (RELEASE, "Input")
TEST = "Upload Test"
PARTIAL_DOWNLOAD = "Partial download"
SMALL_UPLOAD = "Small Upload"
FILE_TYPES = (TEST, *GATE_DOWNLOADS, PARTIAL_DOWNLOAD, PARTIAL_UPLOAD, SMALL_UPLOAD)

# The resources that transfers with the same workflow and direction contend for.
SCOPES = {
    "se": ("se",),
    "site": ("site_name",),
    "link": ("se", "site_name"),
    "cluster": ("cluster",),
    "cluster_link": ("cluster", "se", "site_name"),
}

# Concurrency is sampled once per 0.1 s of a transfer, capped at 50 samples.
SLICE_CS = 10
MAX_SLICES = 50

IS_UPLOAD_EXPR = f"up_down = {UPLOAD}"
PHASE_START_COLUMNS = ("download_start", "upload_start")


def filter_with_known_phases(transfers: DataFrame, dumps: DataFrame) -> DataFrame:
    """Return the transfers that `compute_timings` covers, without timings or deduplication."""
    return filter_worker_transfers(transfers).join(
        _phase_starts(dumps), JOB, "left_semi"
    )


def compute_timings(transfers: DataFrame, dumps: DataFrame) -> DataFrame:
    """Compute file type, start, end and bandwidth for the transfers of jobs with known phases."""
    durations = _with_duration(transfers)
    totals = with_running_totals(
        durations,
        JOB,
        ["seq"],
        _running_total_columns(),
        sizing=transfers,
        drop_copies=True,
    )
    return _with_timing_columns(totals.join(_phase_starts(dumps), JOB))


def compute_timings_colocated(
    transfers: DataFrame, dumps: DataFrame, worker_nodes: DataFrame | None = None
) -> DataFrame:
    """Like `compute_timings`, but for small workflows, each shuffled once into a single partition.

    Job and worker rows are colocated with the transfers and matched using window functions. If
    `worker_nodes` is given, each transfer also gets a ``cluster``, as in `workers.with_cluster`.
    """
    starts = _filter_started_jobs(dumps).select(
        *JOB, struct(*PHASE_START_COLUMNS).alias("starts")
    )
    worker_dfs = (
        [] if worker_nodes is None else [workers.build_descriptions(worker_nodes)]
    )
    df = union_and_colocate(
        [_with_duration(transfers), starts, *worker_dfs], "workflow", sizing=transfers
    )
    df = workers.with_cluster_colocated(df) if worker_dfs else df

    partition_cols = ["_job", *JOB]
    ordered_window = Window.partitionBy(*partition_cols).orderBy("seq")
    job_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = df.withColumn("_job", xxhash64(*JOB))
    df = df.withColumn("_starts", collect_set("starts").over(job_window))
    unique_transfers = deduplicate_in_window(df, partition_cols, ["seq"]).where(
        "starts IS NULL"
    )
    totals = totals_in_window(
        unique_transfers, partition_cols, ["seq"], _running_total_columns()
    )
    return _with_timing_columns(
        totals.select("*", inline("_starts")).drop("_job", "_starts", "starts")
    )


def with_link_labels(df: DataFrame) -> DataFrame:
    """Add the labels of the site link and the cluster link that each transfer used."""
    label_exprs = [
        f"{names.site_link_id()} AS link",
        f"{names.cluster_link_id()} AS cluster_link",
    ]
    return df.selectExpr("*", *label_exprs)


def correct_for_concurrency(
    timed_transfers: DataFrame,
    scopes: Iterable[str] = SCOPES,
    sizing: DataFrame | None = None,
    carried: Iterable[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Compute each transfer's overlap count, concurrency and bandwidth * concurrency per scope.

    A transfer contends for resources from the end of its latency until it finishes. The cluster
    scopes require the ``cluster`` column. `sizing` may be the raw transfer table, which is cheaper
    to count. `carried` lists extra columns to pass through. Set `in_place` for input from
    `compute_timings_colocated`.
    """
    scope_keys = {scope: ("direction", *SCOPES[scope]) for scope in scopes}
    resources = [
        name
        for name in ("se", "site_name", "cluster")
        if name in timed_transfers.columns
    ]
    length = f"duration_cs - {units.LATENCY_CS}"
    intervals = timed_transfers.selectExpr(
        *TRANSFER_KEY,
        "file_type",
        "direction",
        *resources,
        *carried,
        "bandwidth",
        f"start_cs + {units.LATENCY_CS} AS begin",
        "end_cs AS `end`",
        f"greatest(1, least({MAX_SLICES}, ({length} + {SLICE_CS - 1}) div {SLICE_CS})) AS slices",
    )
    overlaps = overlap.measure_overlap(
        intervals, ["workflow"], scope_keys, TRANSFER_KEY, sizing, in_place
    )
    return overlaps.drop("begin", "end", "slices").withColumns(
        {
            f"corrected_{scope}": expr(f"bandwidth * concurrency_{scope}")
            for scope in scope_keys
        }
    )


def _with_duration(transfers: DataFrame) -> DataFrame:
    df = filter_worker_transfers(transfers).withColumn(
        "duration_cs", units.centiseconds(col("time_ms"))
    )
    return df.drop("source", "destination", "time_ms")


def _running_total_columns() -> dict[str, Column]:
    """Return the expressions to accumulate as running totals over a job's transfers."""
    return {
        "uploads": expr(f"int({IS_UPLOAD_EXPR})"),
        "downloads": expr(f"int(up_down = {DOWNLOAD})"),
        "upload_phase_cs": expr(f"IF({IS_UPLOAD_EXPR}, duration_cs, 0)"),
        "download_phase_cs": expr(f"IF({IS_UPLOAD_EXPR}, 0, duration_cs)"),
    }


def _with_timing_columns(totals: DataFrame) -> DataFrame:
    end_expr = f"""CASE
        WHEN {IS_UPLOAD_EXPR} THEN upload_start * 100 + upload_phase_cs
        ELSE download_start * 100 + download_phase_cs
    END"""
    return totals.withColumns(
        {
            "file_type": _file_type(),
            "start_cs": expr(f"{end_expr} - duration_cs"),
            "end_cs": expr(end_expr),
            "bandwidth": units.bits_per_second(col("file_size"), col("duration_cs")),
        }
    ).drop(*_running_total_columns())


def _filter_started_jobs(dumps: DataFrame) -> DataFrame:
    return dumps.where(
        " AND ".join(f"{name} IS NOT NULL" for name in PHASE_START_COLUMNS)
    )


def _phase_starts(dumps: DataFrame) -> DataFrame:
    return distinct_jobs(_filter_started_jobs(dumps), *PHASE_START_COLUMNS)


def _file_type() -> Column:
    input_types = when(
        col("job_type") == "merge", lit(list(MERGE_DOWNLOADS))
    ).otherwise(lit(list(GATE_DOWNLOADS)))
    input_type = get(input_types, (col("downloads") - 1).try_cast("int"))
    return (
        when(col("up_down") == UPLOAD_TEST, TEST)
        .when(col("up_down") == DOWNLOAD, coalesce(input_type, lit(PARTIAL_DOWNLOAD)))
        .when(col("uploads") == 1, PARTIAL_UPLOAD)
        .otherwise(SMALL_UPLOAD)
    )
