"""Stream definitions. They reuse the batch operators, so streaming and batch results match."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from gridhaul.functions import clock, units
from gridhaul.operators import catalog, jobs, logs, schedule, transfers
from gridhaul.schemas import INPUT_CATALOG
from gridhaul.streaming.feeds import Stream, chain_stream, upsert_by

REGISTRY_COLUMNS = ["cores", "mips", "net_speed", "site_name", "close_se"]
PHASE_WINDOW_KEYS = ["site", "step", "window_start"]
LINK_HOUR_KEYS = ["hour_start", "se", "site_name", "direction"]
# Number of salt buckets that spread lost jobs with the same log name across state partitions.
REPAIR_SALT_BUCKETS = 8


def _extract_log_transfers(job_logs: DataFrame) -> DataFrame:
    parsed = logs.parse_logs(job_logs, logs.machine_section, logs.transfer_section)
    return logs.extract_transfers(parsed)


def _get_latest_workers(job_logs: DataFrame) -> DataFrame:
    """Return the latest metadata for each worker, by job start time rather than arrival order."""
    facts = logs.extract_machine_facts(logs.parse_logs(job_logs, logs.machine_section))
    latest = max_by(struct(*REGISTRY_COLUMNS), struct("ts", "workflow", "file_name"))
    return (
        facts.where("name IS NOT NULL AND ts IS NOT NULL")
        .groupBy("name")
        .agg(
            count("*").alias("logs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(latest[name].alias(name) for name in REGISTRY_COLUMNS),
        )
    )


def _get_first_seen_replicas(job_logs: DataFrame) -> DataFrame:
    """Track each file's earliest observation per SE; a late-arriving log can update it."""
    parsed = logs.parse_logs(job_logs, logs.machine_section, logs.sighting_section)
    return catalog.first_observations(logs.extract_input_observations(parsed))


def _aggregate_phase_windows(jobs_raw: DataFrame) -> DataFrame:
    download = unix_seconds("download_at"), unix_seconds("running_at")
    upload = unix_seconds("upload_at"), unix_seconds("end_at")
    completed = jobs_raw.where(jobs.is_completed())
    return (
        schedule.explode_time_bins(
            completed.withColumn("site", jobs.grid_site()), download, upload
        )
        .withColumn("window_start", timestamp_seconds("bin_start"))
        .groupBy(*PHASE_WINDOW_KEYS)
        .agg(count("*").alias("jobs"))
    )


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Unlike batch deduplication, streaming deduplication has no map-side aggregation, so every
    duplicate would otherwise be shuffled to the single task that holds its key's state.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _aggregate_hourly_link_stats(file_transfers: DataFrame) -> DataFrame:
    hour_start = timestamp_seconds(clock.floor_to(col("ts"), clock.HOUR_S))
    bandwidth = units.bits_per_second(
        col("file_size"), units.centiseconds(col("time_ms"))
    )
    transfer_metrics = (
        transfers.filter_worker_transfers(file_transfers)
        .withColumn("hour_start", hour_start)
        .select(
            *transfers.TRANSFER_KEY,
            *LINK_HOUR_KEYS,
            "file_size",
            bandwidth.alias("bandwidth"),
        )
    )
    return (
        _deduplicate_locally(transfer_metrics)
        .dropDuplicates(transfers.TRANSFER_KEY)
        .groupBy(*LINK_HOUR_KEYS)
        .agg(
            count("*").alias("transfers"),
            F.sum("file_size").alias("bytes"),
            avg("bandwidth").alias("avg_bps"),
            F.max("bandwidth").alias("max_bps"),
        )
    )


def _repair_jobs(jobs_raw: DataFrame, job_logs: DataFrame) -> DataFrame:
    """Recover missing worker details from job logs with a stream-stream join.

    Whichever side arrives first is buffered in state; the raw log text is not stored. Spark does
    not split skewed keys in stream-stream joins, so jobs are salted by job ID and the few parsed
    log fields are replicated to every salt bucket.
    """
    lost_jobs = jobs_raw.where(jobs.has_lost_worker()).select(
        "workflow",
        "job_id",
        jobs.log_name("file_name").alias("file_name"),
        pmod(F.hash("job_id"), lit(REPAIR_SALT_BUCKETS)).alias("salt"),
    )
    salted_logs = (
        logs.parse_logs(job_logs, logs.phase_section)
        .where("hostname IS NOT NULL")
        .selectExpr(
            "workflow",
            "file_name",
            "hostname AS name",
            "site_name AS site",
            *logs.PHASE_MARKERS,
        )
        .withColumn("salt", explode(lit(list(range(REPAIR_SALT_BUCKETS)))))
    )
    return lost_jobs.join(salted_logs, [*logs.LOG_KEY, "salt"]).drop(
        "file_name", "salt"
    )


LOG_TRANSFERS = Stream("log_transfers", ["job_logs"], _extract_log_transfers)
WORKER_REGISTRY = Stream(
    "worker_registry", ["job_logs"], _get_latest_workers, upsert_by("name")
)
LIVE_CATALOG = Stream(
    "live_catalog",
    ["job_logs"],
    _get_first_seen_replicas,
    chain_stream(catalog.build_from_revisions, upsert_by(*catalog.FILE)),
    INPUT_CATALOG,
)
PHASE_BINS = Stream(
    "phase_bins", ["jobs_raw"], _aggregate_phase_windows, upsert_by(*PHASE_WINDOW_KEYS)
)
LINK_BANDWIDTH = Stream(
    "link_bandwidth",
    ["file_transfers"],
    _aggregate_hourly_link_stats,
    upsert_by(*LINK_HOUR_KEYS),
)
REPAIRED_JOBS = Stream("repaired_jobs", ["jobs_raw", "job_logs"], _repair_jobs)

ALL = (
    LOG_TRANSFERS,
    WORKER_REGISTRY,
    LIVE_CATALOG,
    PHASE_BINS,
    LINK_BANDWIDTH,
    REPAIRED_JOBS,
)
