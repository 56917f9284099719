"""Jobs that process the raw inputs: job logs and the scheduler's job table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridhaul.operators import catalog, extraction, failures, jobs, logs
from gridhaul.sources import log_folders, result_folders
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import Tables
from gridhaul.workspace import scratch_folder, stage


class Extraction:
    """The steps from logs and job table to the extracted tables, for jobs that need several.

    The logs are read and parsed once. The machine section is always kept; `sections` are the
    further ones that the job will use.
    """

    def __init__(
        self,
        job_logs: DataFrame,
        jobs_raw: DataFrame,
        suffixes: DataFrame,
        *sections: logs.Section
    ):
        self._job_logs = job_logs
        self._jobs_raw = jobs_raw
        self._suffixes = suffixes
        self._sections = (logs.machine_section, *sections)

    @classmethod
    def of(cls, tables: Tables, *sections: logs.Section) -> "Extraction":
        return cls(tables.job_logs, tables.jobs_raw, tables.host_suffixes, *sections)

    @cached_property
    def parsed(self) -> DataFrame:
        return stage(logs.parse_logs(self._job_logs, *self._sections))

    @cached_property
    def repaired_jobs(self) -> DataFrame:
        return stage(jobs.repair(jobs.build_timeline(self._jobs_raw), self.parsed))

    @cached_property
    def completions(self) -> DataFrame:
        machine_facts = logs.extract_machine_facts(self.parsed)
        worker_names = jobs.worker_names(self._jobs_raw, self.parsed)
        return stage(
            extraction.host_completions(machine_facts, worker_names, self._suffixes)
        )

    def workers(self) -> DataFrame:
        return extraction.worker_nodes(
            logs.extract_machine_facts(self.parsed), self.completions
        )

    def usable_transfers(self) -> DataFrame:
        return extraction.usable_transfers(self.parsed, self.completions)

    def transfers(self) -> DataFrame:
        all_transfers = logs.extract_transfers(self.parsed)
        return extraction.sequenced_transfers(
            self.usable_transfers(), sizing=all_transfers
        )


def build_input_catalog(parsed_logs: DataFrame) -> DataFrame:
    return catalog.build(
        catalog.first_observations(logs.extract_input_observations(parsed_logs))
    )


def write_as_text(
    store: ResultStore, workflows: DataFrame, **tables: DataFrame
) -> DataFrame:
    """Export tables to the result folders of `workflows`, next to the store, and list the files.

    Jobs call this after publishing the tables. Existing files are overwritten, so an interrupted
    job can safely be rerun.
    """
    contents = [result_folders.to_text_fragments(workflows, **tables)]
    return result_folders.write_result_folders(store.root, contents)


def log_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workflow's logs and how many are complete enough to extract."""
    return logs.summarise_log_files(Tables(spark, data_dir).job_logs)


def log_machine_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job identifiers and machine details from every complete log."""
    parsed_logs = logs.parse_logs(
        Tables(spark, data_dir).job_logs, logs.machine_section
    )
    return logs.extract_machine_facts(parsed_logs)


def log_transfer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all upload, download and replication records from complete logs."""
    sections = (logs.machine_section, logs.transfer_section)
    return logs.extract_transfers(
        logs.parse_logs(Tables(spark, data_dir).job_logs, *sections)
    )


def log_input_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name, size and source SE of each copy operation in the logs."""
    sections = (logs.machine_section, logs.sighting_section)
    return logs.extract_input_observations(
        logs.parse_logs(Tables(spark, data_dir).job_logs, *sections)
    )


def job_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scheduler timestamps to offsets and durations for completed jobs."""
    return jobs.build_timeline(Tables(spark, data_dir).jobs_raw)


def complete_host_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host names without a known suffix and look up their full names in the job dump."""
    return Extraction.of(Tables(spark, data_dir)).completions


def reconcile_jobs_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the job table with the logs, reporting missing or conflicting records."""
    tables = Tables(spark, data_dir)
    parsed_logs = stage(logs.parse_logs(tables.job_logs, logs.phase_section))
    return jobs.reconcile_with_logs(tables.jobs_raw, parsed_logs)


def diagnose_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unsuccessful job's failure point, last SE, and wasted time and traffic.

    Extraction skips these jobs and their truncated logs, so they appear in no other table.
    """
    tables = Tables(spark, data_dir)
    return failures.diagnose_failures(tables.jobs_raw, tables.job_logs)


def explain_job_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the log restored for each job missing its worker, or why it was discarded."""
    tables = Tables(spark, data_dir)
    return failures.diagnose_repairs(tables.jobs_raw, tables.job_logs)


def extract_job_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract completed jobs, using the logs to repair those with a missing worker.

    Writes ``job_dumps``, a ``db_dump.csv`` per workflow, and ``job_repairs``, which lists the
    repaired and discarded jobs.
    """
    tables = Tables(spark, data_dir)
    logs_for_repair = jobs.prefilter_logs_for_repair(tables.job_logs, tables.jobs_raw)
    parsed_logs = logs.parse_logs(logs_for_repair, logs.phase_section)
    repaired_jobs = stage(
        jobs.repair(jobs.build_timeline(tables.jobs_raw), parsed_logs)
    )
    store = ResultStore(spark, out_dir).replace(
        tables.jobs_raw,
        job_dumps=jobs.build_job_dump(repaired_jobs),
        job_repairs=jobs.repair_report(repaired_jobs),
    )
    write_as_text(store, tables.jobs_raw, job_dumps=jobs.build_job_dump(repaired_jobs))
    return store.read("job_dumps")


def extract_worker_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each workflow's distinct worker descriptions, resolving partial host names.

    Writes ``worker_nodes``, a ``worker_nodes.csv`` per workflow, and ``redescribed_machines``,
    which lists machines with more than one description.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    with store.release(tables.job_logs) as release:
        workers = release.replace("worker_nodes", Extraction.of(tables).workers())
        release.replace(
            "redescribed_machines", extraction.redescribed_machines(workers)
        )
    write_as_text(store, tables.job_logs, worker_nodes=workers)
    return store.read("worker_nodes")


def extract_file_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each workflow's uploads and downloads in log order, dropping incomplete records.

    Writes ``file_transfers`` and a ``file_transfer.csv`` per workflow.
    """
    tables = Tables(spark, data_dir)
    transfers = Extraction.of(tables, logs.transfer_section).transfers()
    return _store_and_export(
        ResultStore(spark, out_dir), "file_transfers", transfers, tables
    )


def extract_input_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each workflow's catalog of input files, with their sizes and source SEs.

    Writes ``input_catalog`` and a ``LfcCatalog_<workflow>.csv`` per workflow.
    """
    tables = Tables(spark, data_dir)
    parsed_logs = logs.parse_logs(
        tables.job_logs, logs.machine_section, logs.sighting_section
    )
    input_catalog = build_input_catalog(parsed_logs)
    return _store_and_export(
        ResultStore(spark, out_dir), "input_catalog", input_catalog, tables
    )


def extract_real_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum the measured download and upload times for each complete log.

    Writes ``real_times`` and a ``real_times.csv`` per workflow.
    """
    tables = Tables(spark, data_dir)
    parsed_logs = logs.parse_logs(
        tables.job_logs, logs.machine_section, logs.transfer_section
    )
    real_times = stage(logs.real_times(parsed_logs))
    return _store_and_export(
        ResultStore(spark, out_dir), "real_times", real_times, tables
    )


def ingest_lines(
    spark: SparkSession, log_root: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest logs from the workflow folders under `log_root` into the ``log_lines`` table."""
    log_files = log_folders.list_files(spark, log_root).where(logs.is_log())
    store = ResultStore(spark, out_dir)
    with store.release(log_files) as release:
        lines = logs.explode_lines(log_folders.read_listed_files(log_files, log_root))
        release.replace("log_lines", lines, arranged=True)
    return store.read("log_lines")


def ingest_log_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the log table into workflow folders and ingest them as a table of numbered lines."""
    log_root = scratch_folder(spark)
    log_folders.write_log_folders(Tables(spark, data_dir).job_logs, log_root)
    return ingest_lines(spark, log_root, out_dir)


def _store_and_export(
    store: ResultStore, table: str, rows: DataFrame, tables: Tables
) -> DataFrame:
    with store.release(tables.job_logs) as release:
        written_df = release.replace(table, rows)
    write_as_text(store, tables.job_logs, **{table: written_df})
    return store.read(table)
