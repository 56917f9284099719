"""Metrics for sites, SEs, links and hosts, aggregated across all workflows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    xxhash64,
)

from gridhaul.functions import clock, hosts
from gridhaul.operators import jobs, workers
from gridhaul.operators.groups import (
    apply_by_group_size,
    lookup,
    with_running_totals,
    totals_in_blocks,
    totals_in_window,
)
from gridhaul.operators.quantiles import quantiles
from gridhaul.operators.timeline import RELEASE
from gridhaul.operators.transfers import (
    JOB,
    filter_complete,
    filter_worker_transfers,
    distinct_transfers,
    filter_nonempty,
)
from gridhaul.schemas import DOWNLOAD, UPLOAD
from gridhaul.workspace import stage

FAILED_STATUSES = ("ERROR", "STALLED")
# A link is degraded when its weekly median falls below this fraction of the previous one.
DEGRADATION_THRESHOLD = 0.5

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2**15 registers per HyperLogLog sketch give distinct counts a standard error of 0.6 percent.
SKETCH_BITS = 15

HARDWARE_COLUMNS = ["cores", "mips", "net_mbps"]


def transfer_share_of_phases(transfers: DataFrame, dumps: DataFrame) -> DataFrame:
    """Compute, per site, the fraction of the download and upload phases spent transferring files."""
    phase = expr(f"IF(up_down = {DOWNLOAD}, 'download', 'upload') AS phase")
    transfer_times = (
        distinct_transfers(
            filter_complete(transfers, UPLOAD, DOWNLOAD), "job_id", phase, "time_ms"
        )
        .groupBy(*JOB, "phase")
        .agg(F.sum("time_ms").alias("time_ms"))
    )
    return (
        transfer_times.join(
            jobs.distinct_jobs(dumps, "site", "download_duration", "upload_duration"),
            JOB,
        )
        .withColumn(
            "lasted", expr("IF(phase = 'download', download_duration, upload_duration)")
        )
        .where("lasted > 0")
        .groupBy("site", "phase")
        .agg(
            count("*").alias("jobs"),
            F.sum("lasted").alias("phase_seconds"),
            (F.sum("time_ms") / 1000).alias("transfer_seconds"),
        )
        .selectExpr("*", "transfer_seconds / phase_seconds AS share")
    )


def site_reliability(jobs_raw: DataFrame) -> DataFrame:
    """Compute job counts, failure rate and median queuing time per site and week queued."""
    queued_jobs = jobs_raw.where("queued_at IS NOT NULL").select(
        jobs.grid_site().alias("site"),
        clock.week(unix_seconds("queued_at")).alias("week"),
        "status",
        clock.seconds_between("queued_at", "download_at").alias("waited"),
    )
    counts = [
        count("*").alias("jobs"),
        count_if(jobs.is_completed()).alias("completed"),
        count_if(col("status").isin(*FAILED_STATUSES)).alias("failed"),
    ]
    weekly_stats = quantiles(
        queued_jobs, ["site", "week"], "waited", {"median_queuing": 0.5}, counts
    )
    failure_rate = "try_divide(failed, completed + failed) AS failure_rate"
    return weekly_stats.selectExpr(
        "site", "week", "jobs", "completed", "failed", failure_rate, "median_queuing"
    )


def configuration_history(worker_nodes: DataFrame) -> DataFrame:
    """Return the validity periods of each host's hardware configurations (SCD Type 2)."""
    observations = workers.normalise(worker_nodes).where("ts IS NOT NULL")
    return apply_by_group_size(
        observations.select("name", "ts", *HARDWARE_COLUMNS),
        ["name"],
        light=lambda df: _build_config_periods(
            df.repartition("name").distinct(), totals_in_window
        ),
        heavy=lambda df: _build_config_periods(df.distinct(), totals_in_blocks),
    )


def peak_load(timed_transfers: DataFrame) -> DataFrame:
    """Compute peak concurrent transfers and total busy time per SE and direction.

    Times are relative to each workflow's start; the job's start timestamp makes them absolute.
    """
    keys = ["se", "direction"]
    load_deltas = stage(
        timed_transfers.where("duration_cs > 0")
        .withColumn("at", expr("start_cs + 100 * (ts - download_start)"))
        .selectExpr(*keys, "stack(2, at, 1, at + duration_cs, -1) AS (at, change)")
        .groupBy(*keys, "at")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    peak = F.max(struct("active", (-col("at")).alias("earliness")))
    # Add each busy period's end time and subtract its start time, which avoids a lead() window.
    busy_time_expr = (
        "CAST(at AS DECIMAL(20)) * (int(active = 0) - int(active = change))"
    )
    return (
        with_running_totals(load_deltas, keys, ["at"], {"active": col("change")})
        .groupBy(*keys)
        .agg(
            F.sum("starts").alias("transfers"),
            peak.active.alias("peak"),
            (-peak.earliness).alias("peak_at_cs"),
            F.sum(expr(busy_time_expr)).cast("bigint").alias("busy_cs"),
        )
    )


def country_traffic(transfers: DataFrame) -> DataFrame:
    """Aggregate traffic by country pair and kind, with its share of the source's outbound bytes."""

    def extract_country(host_col: str, alias: str):
        return hosts.last_label(hosts.strip_port(host_col)).alias(alias)

    flow_keys = ["src_country", "dst_country", "up_down"]
    country_transfers = distinct_transfers(
        filter_complete(transfers).where("file_size > 0"),
        extract_country("source", "src_country"),
        extract_country("destination", "dst_country"),
        "up_down",
        "file_size",
    )
    # Each window partition holds only one row per destination country.
    source_window = Window.partitionBy("src_country", "up_down")
    outbound_bytes = F.sum(col("bytes").cast("double")).over(source_window)
    return (
        country_transfers.groupBy(*flow_keys)
        .agg(
            count("*").alias("transfers"),
            count_distinct("workflow").alias("workflows"),
            F.sum("file_size").alias("bytes"),
        )
        .withColumn("share", col("bytes") / outbound_bytes)
    )


def link_trend(timed_transfers: DataFrame) -> DataFrame:
    """Compute the weekly median bandwidth of release downloads per link and flag sharp drops."""
    link_keys = ["se", "site_name"]
    releases = timed_transfers.where(col("file_type") == RELEASE)
    releases = stage(
        releases.select(*link_keys, clock.week(col("ts")).alias("week"), "bandwidth")
    )
    counts = [count("*").alias("transfers")]
    # Each window partition holds only one row per week.
    previous_median = lag("median_bps").over(
        Window.partitionBy(*link_keys).orderBy("week")
    )
    is_degraded = col("median_bps") < col("previous_bps") * DEGRADATION_THRESHOLD
    return (
        quantiles(
            releases, [*link_keys, "week"], "bandwidth", {"median_bps": 0.5}, counts
        )
        .select(
            *link_keys,
            "week",
            "transfers",
            "median_bps",
            previous_median.alias("previous_bps"),
        )
        .withColumn("degraded", coalesce(is_degraded, lit(False)))
    )


def approximate_time_quantiles(transfers: DataFrame) -> DataFrame:
    """Summarise transfer times by kind, per SE and across all SEs, using bounded-size sketches."""
    percentiles = percentile_approx(
        "time_ms", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY
    )
    return (
        distinct_transfers(filter_nonempty(transfers), "se", "up_down", "time_ms")
        .groupingSets([["se", "up_down"], ["up_down"]], "se", "up_down")
        .agg(
            count("*").alias("n"),
            F.min("time_ms").alias("min_ms"),
            percentiles[0].alias("q1_ms"),
            percentiles[1].alias("median_ms"),
            avg("time_ms").alias("mean_ms"),
            percentiles[2].alias("q3_ms"),
            percentiles[3].alias("p99_ms"),
            F.max("time_ms").alias("max_ms"),
        )
    )


def approximate_reach(transfers: DataFrame) -> DataFrame:
    """Estimate distinct worker, job and workflow counts for each SE, per month and overall.

    The transfers are read once: the totals come from merging the monthly sketches.
    """
    metric_keys = {"workers": ["worker"], "jobs": JOB, "workflows": ["workflow"]}
    return (
        filter_worker_transfers(transfers)
        .groupBy("se", clock.month(col("ts")).alias("month"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
                for name, columns in metric_keys.items()
            )
        )
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("se", "month")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_keys
            )
        )
    )


def _build_config_periods(observations: DataFrame, add_totals) -> DataFrame:
    """Collapse consecutive observations of one configuration into periods (gaps and islands).

    Within a period, the row numbers per host and per configuration differ by a constant.
    """
    one = lit(1)
    config_keys = ["name", *HARDWARE_COLUMNS]
    numbered = add_totals(
        observations, ["name"], ["ts", *HARDWARE_COLUMNS], {"among_all": one}
    )
    numbered = add_totals(numbered, config_keys, ["ts"], {"among_equals": one})
    runs = numbered.groupBy(*config_keys, expr("among_all - among_equals AS run")).agg(
        F.min("among_all").alias("position"),
        F.min("ts").alias("valid_from"),
        count("*").alias("sightings"),
    )
    periods = add_totals(runs, ["name"], ["position"], {"version": one})
    period_ends = periods.selectExpr(
        "name", "version - 1 AS version", "valid_from AS valid_to"
    )
    return lookup(periods, period_ends, ["name", "version"]).select(
        "name", "version", *HARDWARE_COLUMNS, "valid_from", "valid_to", "sightings"
    )
