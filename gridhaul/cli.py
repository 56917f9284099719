"""Command-line interface to ingest raw data, run batch and streaming jobs, and inspect tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridhaul.plans import all_jobs
from gridhaul.plans.models import (
    compare_exports,
    export_outdated_models,
    export_stored_models,
)
from gridhaul.session import build_session
from gridhaul.sources import manifests
from gridhaul.sources.job_database import read_job_database
from gridhaul.sources.log_folders import read_log_folders
from gridhaul.sources.result_folders import read_result_folders
from gridhaul.sources.storage import UnsupportedStorageError
from gridhaul.sources.store import ResultStore, UnknownTableError
from gridhaul.sources.tables import (
    UnknownWorkflowError,
    upsert_table,
    read_suffix_list,
    sync_logs,
)
from gridhaul.streaming import streams
from gridhaul.workspace import stage

# Maps each file-based source type to its reader and target table.
IMPORTERS = {
    "logs": (read_log_folders, "job_logs"),
    "results": (read_result_folders, "csv_lines"),
    "suffixes": (read_suffix_list, "host_suffixes"),
}
STREAMS = {stream.name: stream for stream in streams.ALL}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s: %(message)s")
    command = options.pop("command")
    master = options.pop("master")
    try:
        return command(spark or build_session(master), **options) or 0
    except (UnknownWorkflowError, UnknownTableError, UnsupportedStorageError) as error:
        print(f"gridhaul: {error}", file=sys.stderr)
        return 1


def _run_job(spark: SparkSession, job, save: str | None, **parameters) -> None:
    result_df = job(spark, **parameters)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=False)


def _import_source(spark: SparkSession, kind: str, source: str, data_dir: str) -> None:
    reader, table = IMPORTERS[kind]
    upsert_table(reader(spark, source), data_dir, table)


def _sync_logs(spark: SparkSession, root: str, data_dir: str) -> None:
    print(f"{sync_logs(spark, root, data_dir)} files were new or changed")


def _import_jobs(spark: SparkSession, workflow: str, url: str, data_dir: str) -> None:
    upsert_table(read_job_database(spark, workflow, url), data_dir, "jobs_raw")


def _run_stream(
    spark: SparkSession, stream: str, inbox: str, out_dir: str, every: str | None
) -> None:
    STREAMS[stream].start(spark, inbox, out_dir, every).awaitTermination()


def _export(
    spark: SparkSession,
    out_dir: str,
    workflow: str | None,
    dtd: str | None,
    outdated: bool,
) -> None:
    export_fn = export_outdated_models if outdated else export_stored_models
    export_fn(ResultStore(spark, out_dir), workflow, dtd).show(truncate=False)


def _audit(spark: SparkSession, out_dir: str, workflow: str | None) -> int:
    audit_df = manifests.audit(spark, out_dir, workflow)
    invalid_df = audit_df.where(col("status").isin(*manifests.FAULTS))
    return _report_invalid_files(invalid_df, "are stale, changed or missing")


def _compare(spark: SparkSession, out_dir: str, workflow: str | None) -> int:
    diff_df = compare_exports(ResultStore(spark, out_dir), workflow)
    return _report_invalid_files(
        diff_df.where("status <> 'current'"), "differ from the stored models"
    )


def _report_invalid_files(invalid_df: DataFrame, reason: str) -> int:
    """Print the first invalid files and the total count, and return the exit code."""
    invalid_df = stage(invalid_df)
    if invalid_count := invalid_df.count():
        invalid_df.show(truncate=False)
    print(f"{invalid_count} files {reason}")
    return int(invalid_count > 0)


def _show(spark: SparkSession, out_dir: str, table: str, workflow: str | None) -> None:
    if table in STREAMS:
        df = STREAMS[table].read(spark, out_dir)
        df = df.where(col("workflow") == workflow) if workflow else df
    else:
        df = ResultStore(spark, out_dir).read(table, workflow)
    df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridhaul", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_job, "run a job on a data folder")
    job_parsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        _add_job_options(
            job_parsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )

    import_parser = add_command(
        "import", _import_source, "add log folders, result folders or a suffix list"
    )
    import_parser.add_argument("kind", choices=IMPORTERS)
    import_parser.add_argument("source")
    import_parser.add_argument("data_dir")

    sync_parser = add_command(
        "sync-logs", _sync_logs, "add only the log files that are new or were modified"
    )
    sync_parser.add_argument("root")
    sync_parser.add_argument("data_dir")

    jdbc_parser = add_command(
        "import-jobs", _import_jobs, "add a workflow's job database, over JDBC"
    )
    jdbc_parser.add_argument("workflow")
    jdbc_parser.add_argument("url")
    jdbc_parser.add_argument("data_dir")

    follow_parser = add_command(
        "follow", _run_stream, "feed a stream with what arrives in an inbox"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument("inbox")
    follow_parser.add_argument("out_dir")
    follow_parser.add_argument(
        "--every", help='keep running, at an interval such as "1 minute"'
    )

    export_parser = add_command(
        "export", _export, "write the stored models as XML into the result folders"
    )
    export_parser.add_argument("out_dir")
    export_parser.add_argument("--workflow")
    export_parser.add_argument(
        "--dtd", help="the address of a document type to declare"
    )
    export_parser.add_argument(
        "--outdated", action="store_true", help="only where the XML differs"
    )

    compare_parser = add_command(
        "compare", _compare, "fail unless the XML files hold the stored models"
    )
    compare_parser.add_argument("out_dir")
    compare_parser.add_argument("--workflow")

    audit_parser = add_command(
        "audit", _audit, "fail unless the result folders agree with their manifests"
    )
    audit_parser.add_argument("out_dir")
    audit_parser.add_argument("--workflow")

    show_parser = add_command("show", _show, "print the first rows of a stored table")
    show_parser.add_argument("out_dir")
    show_parser.add_argument("table")
    show_parser.add_argument("--workflow")
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job) -> None:
    """Expose each optional job parameter as a CLI option of the same name."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        else:
            arg_type = {int: int, date: date.fromisoformat}.get(type(default), str)
            parser.add_argument(option, type=arg_type, default=default)
