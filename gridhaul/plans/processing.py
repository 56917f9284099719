"""End-to-end pipelines that build models from either logs or result folders."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from gridhaul.operators import jobs, logs
from gridhaul.operators.groups import lookup, union_all
from gridhaul.plans.extraction import Extraction, build_input_catalog, write_as_text
from gridhaul.plans.models import export, model_documents, write_models
from gridhaul.sources import manifests, result_folders
from gridhaul.sources.store import Release, ResultStore
from gridhaul.sources.tables import Tables, filter_by_workflow
from gridhaul.workspace import background_jobs, stage

log = logging.getLogger(__name__)

# Maps each row count column in the summary to the stored table it counts.
COUNTED_TABLES = {
    "jobs": "job_dumps",
    "workers": "worker_nodes",
    "transfers": "file_transfers",
    "catalog_files": "input_catalog",
    "timings": "real_times",
    "processes": "deployments",
    "platform_elements": "platforms",
}
EXTRACTED_TABLES = (
    "job_dumps",
    "worker_nodes",
    "file_transfers",
    "input_catalog",
    "real_times",
)


def process(
    job_logs: DataFrame,
    jobs_raw: DataFrame,
    suffixes: DataFrame,
    store: ResultStore,
    workflow: str | None = None,
) -> Release:
    """Build and publish the `process_workflows` tables from any source, such as log folders."""
    job_logs, jobs_raw = filter_by_workflow(workflow, job_logs, jobs_raw)
    sections = (logs.phase_section, logs.transfer_section, logs.sighting_section)
    extraction = Extraction(job_logs, jobs_raw, suffixes, *sections)
    with background_jobs(store.spark) as submit:
        workflows_future = submit(stage, _log_counts(job_logs, jobs_raw))
        parsed_logs = extraction.parsed

    with store.release(workflows_future.result()) as release, background_jobs(
        store.spark
    ) as submit:
        submit(release.replace, "processed_workflows", workflows_future.result())
        submit(
            release.replace,
            "incomplete_logs",
            parsed_logs.where("NOT complete").select(*logs.LOG_KEY),
        )
        submit(release.replace, "real_times", logs.real_times(parsed_logs))
        dumps_future = submit(
            lambda: release.replace(
                "job_dumps", jobs.build_job_dump(extraction.repaired_jobs)
            )
        )
        catalog_future = submit(
            release.replace, "input_catalog", build_input_catalog(parsed_logs)
        )
        workers_future = submit(release.replace, "worker_nodes", extraction.workers())
        transfers = release.replace("file_transfers", extraction.transfers())
        extracted = (
            transfers,
            dumps_future.result(),
            workers_future.result(),
            catalog_future.result(),
        )
        submit(
            release.replace, "job_repairs", jobs.repair_report(extraction.repaired_jobs)
        )
        write_models(release, *extracted)
    return release


def count_rows_by_workflow(store: ResultStore) -> DataFrame:
    """Count the rows in each stored table per processed workflow."""
    counts = [
        store.read(table).select("workflow", lit(1).alias(name))
        for name, table in COUNTED_TABLES.items()
    ]
    gate_jobs = (
        store.read("run_parameters").where("replay").select("workflow", "gate_jobs")
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in (*COUNTED_TABLES, "gate_jobs")
    )
    return (
        union_all([store.read("processed_workflows"), *counts, gate_jobs])
        .groupBy("workflow")
        .agg(F.sum("logs").alias("logs"), *totals)
        .where("logs IS NOT NULL")
    )


def regenerate(
    csv_lines: DataFrame, store: ResultStore, workflow: str | None = None
) -> DataFrame:
    """Rebuild models from CSV lines; see `regenerate_from_csv`.

    The lines can come from any source, such as `read_result_folders`.
    """
    (csv_lines,) = filter_by_workflow(workflow, csv_lines)
    folders = stage(result_folders.find_missing_files(csv_lines))
    complete_workflows = folders.where("size(missing) = 0").select("workflow")
    filtered_lines = lookup(csv_lines, complete_workflows, ["workflow"], "left_semi")

    def parse_table(
        layout: result_folders.Layout, dedup_key: str | None = None
    ) -> DataFrame:
        df = result_folders.get_valid_rows(
            result_folders.parse_csv_lines(filtered_lines, layout)
        )
        return stage(
            result_folders.deduplicate_keep_first(df, dedup_key) if dedup_key else df
        )

    with background_jobs(store.spark) as submit:
        submit(_report_incomplete_folders, store, folders)
        transfers_future = submit(parse_table, result_folders.TRANSFERS_LAYOUT)
        dumps_future = submit(parse_table, result_folders.JOB_DUMP_LAYOUT, "job_id")
        workers_future = submit(parse_table, result_folders.WORKERS_LAYOUT)
        catalog_future = submit(parse_table, result_folders.CATALOG_LAYOUT, "file_path")
    transfers = transfers_future.result().withColumnRenamed("line_no", "seq")
    with store.release(complete_workflows) as release:
        write_models(
            release,
            transfers,
            dumps_future.result(),
            workers_future.result(),
            catalog_future.result(),
        )
    return release.written("deployments")


def process_workflows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
    tables_only: bool = False,
) -> DataFrame:
    """Extract tables and build models from the logs and job table; return the stored row counts.

    Runs for all workflows, or only `workflow` if given. The five extracted tables, ``deployments``,
    ``platforms``, ``run_parameters`` and the reports ``incomplete_logs``, ``job_repairs`` and
    ``nonlocal_uploads`` are published together, replacing the existing rows for these workflows.
    Unless `tables_only` is set, the extracted tables are also written as text to each workflow's
    result folder.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    release = process(
        tables.job_logs, tables.jobs_raw, tables.host_suffixes, store, workflow
    )
    if not tables_only:
        extracted = {table: release.written(table) for table in EXTRACTED_TABLES}
        write_as_text(store, release.written("processed_workflows"), **extracted)
    return filter_by_workflow(workflow, count_rows_by_workflow(store))[0]


def build_result_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
    dtd: str | None = None,
) -> DataFrame:
    """Build all simulator inputs from the logs: one result folder per workflow, including models.

    Runs the `process_workflows` pipeline and also writes the platform and deployment XML and the
    run parameters to ``<out_dir>/<workflow>/``. A rerun overwrites the files at the same paths.
    If a model is no longer generated, its old file is removed from the folder's ``manifest.csv``
    and reported in ``stale_files``.

    Returns the ``path`` (relative to `out_dir`) and ``records`` count of each table and model file.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    release = process(
        tables.job_logs, tables.jobs_raw, tables.host_suffixes, store, workflow
    )
    workflows = release.written("processed_workflows")
    export_tables = {
        table: release.written(table) for table in result_folders.TABLE_LAYOUTS
    }
    contents = [
        result_folders.to_text_fragments(workflows, **export_tables),
        *model_documents(
            release.written("platforms"), release.written("deployments"), dtd
        ),
    ]
    files = export(store, workflows, contents)
    return files.where(
        col("file_name") != result_folders.RUN_PARAMETERS_LAYOUT.path()
    ).selectExpr("workflow", "workflow || '/' || file_name AS path", "records")


def audit_result_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Validate result folders against their manifests before a simulator reads them.

    Audits all folders in `out_dir`, or only that of `workflow` if given. Without `out_dir`, new
    folders are first built from the logs, as a round-trip check of the shared storage. Returns each
    file's ``status``: ``current``, ``changed``, ``missing``, ``stale`` or ``unlisted``.
    """
    root = ResultStore(spark, out_dir).root
    if out_dir is None:
        build_result_folders(spark, data_dir, root, workflow)
    return manifests.audit(spark, root, workflow)


def regenerate_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Rebuild workflow models from their result folders and return the new deployments.

    Folders missing any of the four required files are reported in ``incomplete_folders``.
    Workflows with an incomplete or missing folder keep their existing models.
    """
    return regenerate(
        Tables(spark, data_dir).csv_lines, ResultStore(spark, out_dir), workflow
    )


def _log_counts(job_logs: DataFrame, jobs_raw: DataFrame) -> DataFrame:
    combined = union_all([job_logs.select(*logs.LOG_KEY), jobs_raw.select("workflow")])
    return combined.groupBy("workflow").agg(count_if(logs.is_log()).alias("logs"))


def _report_incomplete_folders(store: ResultStore, folders: DataFrame) -> None:
    incomplete = folders.where("size(missing) > 0")
    store.replace(folders, incomplete_folders=incomplete)
    if count := incomplete.count():
        log.warning(
            "skipped %d result folders that lack a file; see incomplete_folders", count
        )
