"""Jobs that compute the data for the statistics report of each archived workflow."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridhaul.operators import schedule, statistics
from gridhaul.operators.groups import stage_distinct, union_all, deduplicate
from gridhaul.operators.transfers import filter_nonempty
from gridhaul.schemas import FILE_TRANSFERS
from gridhaul.sources.store import Release, ResultStore
from gridhaul.sources.tables import Tables, filter_by_workflow
from gridhaul.workspace import background_jobs, stage


def job_gantt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four phases and end time of each job, for its workflow's Gantt chart."""
    return schedule.gantt(Tables(spark, data_dir).job_dumps)


def gate_download_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of gate job downloads, with one lane per job on each link."""
    tables = Tables(spark, data_dir)
    return schedule.download_lanes(tables.file_transfers, tables.job_dumps)


def concurrent_phase_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloading and uploading jobs per workflow and 10-second bin."""
    return schedule.phase_bins(Tables(spark, data_dir).job_dumps)


def workflow_makespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's makespan, its time breakdown and the last gate job to finish."""
    return schedule.makespans(Tables(spark, data_dir).job_dumps)


def worker_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workflow's workers per country and site, by cores and by speed class."""
    return statistics.worker_census(Tables(spark, data_dir).worker_nodes)


def declared_vs_used_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per site and country, the SEs that workers declare with those they upload to."""
    tables = Tables(spark, data_dir)
    return statistics.declared_vs_used(tables.file_transfers, tables.worker_nodes)


def upload_test_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of upload test durations per SE."""
    return statistics.upload_test_frequency(Tables(spark, data_dir).file_transfers)


def size_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file size versus duration for uploads and downloads of gate job results."""
    tables = Tables(spark, data_dir)
    return statistics.size_time_points(
        statistics.series(tables.file_transfers, tables.job_dumps)
    )


def individual_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bandwidth of each upload and download from its SE's perspective."""
    return _bandwidths(Tables(spark, data_dir).file_transfers)


def bandwidth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per SE and direction in 30 logarithmic bandwidth bins."""
    return statistics.bandwidth_histogram(
        _bandwidths(Tables(spark, data_dir).file_transfers)
    )


def queuing_boxplot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise queuing times per workflow and site; also write ``queuing_outliers``."""
    dumps = Tables(spark, data_dir).job_dumps
    with ResultStore(spark, out_dir).release(dumps) as release:
        return _write_boxplots(release, "queuing", statistics.queuing_times(dumps))


def download_time_boxplot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise gate download times by SE, size and site; also write ``download_time_outliers``."""
    transfers = Tables(spark, data_dir).file_transfers
    with ResultStore(spark, out_dir).release(transfers) as release:
        plots = statistics.download_times(transfers)
        return _write_boxplots(release, "download_time", plots).drop("mean")


def bandwidth_boxplot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise log-scaled bandwidths per SE and direction; also write ``bandwidth_outliers``."""
    transfers = Tables(spark, data_dir).file_transfers
    with ResultStore(spark, out_dir).release(transfers) as release:
        readings = statistics.bandwidth_readings(transfers)
        plots = statistics.log_bandwidths(readings.distinct(), sizing=readings)
        return _write_boxplots(release, "bandwidth", plots).drop("mean")


def se_bandwidth_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return mean and max bandwidth per SE and direction; also write the wide ``se_bandwidth``."""
    transfers = Tables(spark, data_dir).file_transfers
    store = ResultStore(spark, out_dir)
    store.replace(
        transfers, se_bandwidth=statistics.se_bandwidth_wide(_bandwidths(transfers))
    )
    return statistics.se_bandwidth_long(store.read("se_bandwidth"))


def workflow_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write the data for every chart in the report and return its six-number summaries.

    Runs for all workflows, or only `workflow` if given. Each chart's table is named after the
    standalone job that computes it. Usable transfers and jobs are deduplicated and counted once,
    then reused by all charts.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    transfers, dumps, workers = filter_by_workflow(
        workflow, tables.file_transfers, tables.job_dumps, tables.worker_nodes
    )
    workflows = union_all(df.select("workflow") for df in (transfers, dumps, workers))
    with background_jobs(spark) as submit:
        dumps_future = submit(stage_distinct, dumps, "job_id")
        transfers = stage_distinct(
            filter_nonempty(transfers).select(*FILE_TRANSFERS), "seq"
        )
    dumps = dumps_future.result()

    def write_chart(
        name: str, operator: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        release.replace(name, operator(*inputs))

    with store.release(workflows) as release, background_jobs(spark) as submit:
        submit(_write_series, release, transfers, dumps)
        submit(_write_bandwidths, release, transfers)
        submit(
            write_chart,
            "gate_download_lanes",
            schedule.download_lanes,
            transfers,
            dumps,
        )
        submit(write_chart, "job_gantt", schedule.gantt, dumps)
        submit(write_chart, "concurrent_phase_bins", schedule.phase_bins, dumps)
        submit(write_chart, "worker_census", statistics.worker_census, workers)
        submit(
            write_chart,
            "declared_vs_used_se",
            statistics.declared_vs_used,
            transfers,
            workers,
        )
        submit(
            write_chart,
            "upload_test_frequency",
            statistics.upload_test_frequency,
            transfers,
        )
        submit(
            _write_boxplots,
            release,
            "download_time",
            statistics.download_times(transfers),
        )
        submit(_write_boxplots, release, "queuing", statistics.queuing_times(dumps))
    return store.read("summaries", workflow)


def _write_boxplots(
    release: Release, subject: str, plots: statistics.Boxplots
) -> DataFrame:
    plots = replace(plots, marked=stage(plots.marked))
    with background_jobs(plots.marked.sparkSession) as submit:
        submit(release.replace, f"{subject}_outliers", plots.outliers())
        return release.replace(f"{subject}_boxplot", plots.boxes())


def _write_series(release: Release, transfers: DataFrame, dumps: DataFrame) -> None:
    series = stage(statistics.series(transfers, dumps))
    release.replace("summaries", statistics.summaries(series, transfers))
    release.replace("size_time_points", statistics.size_time_points(series))


def _write_bandwidths(release: Release, transfers: DataFrame) -> None:
    bandwidths = _bandwidths(transfers)
    with background_jobs(transfers.sparkSession) as submit:
        submit(
            release.replace,
            "bandwidth_histogram",
            statistics.bandwidth_histogram(bandwidths),
        )
        plots = statistics.log_bandwidths(bandwidths, sizing=transfers)
        submit(_write_boxplots, release, "bandwidth", plots)
        wide_df = release.replace(
            "se_bandwidth", statistics.se_bandwidth_wide(bandwidths)
        )
        release.replace("se_bandwidth_summary", statistics.se_bandwidth_long(wide_df))


def _bandwidths(transfers: DataFrame) -> DataFrame:
    return deduplicate(statistics.bandwidth_readings(transfers), "seq")
