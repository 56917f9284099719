"""Explicit schemas for the input tables. The library never uses schema inference."""

from collections.abc import Mapping

Columns = Mapping[str, str]

JOB_LOGS = {
    "workflow": "string",
    "file_name": "string",
    "modified_at": "timestamp",
    "content": "string",
}

JOBS_RAW = {
    "workflow": "string",
    "job_id": "bigint",
    "command": "string",
    "node_name": "string",
    "node_site": "string",
    "queued_at": "timestamp",
    "download_at": "timestamp",
    "running_at": "timestamp",
    "upload_at": "timestamp",
    "end_at": "timestamp",
    "status": "string",
    "file_name": "string",
}

JOB_DUMPS = {
    "workflow": "string",
    "job_id": "bigint",
    "command": "string",
    "name": "string",
    "site": "string",
    "creation_time": "bigint",
    "queuing_duration": "bigint",
    "download_start": "bigint",
    "download_duration": "bigint",
    "compute_start": "bigint",
    "compute_duration": "bigint",
    "upload_start": "bigint",
    "upload_duration": "bigint",
    "total_duration": "bigint",
    "log_file": "string",
}

WORKER_NODES = {
    "workflow": "string",
    "ts": "bigint",
    "name": "string",
    "cores": "int",
    "mips": "string",
    "net_speed": "string",
    "site_name": "string",
    "country": "string",
    "close_se": "string",
}

FILE_TRANSFERS = {
    "workflow": "string",
    "seq": "bigint",
    "ts": "bigint",
    "job_id": "bigint",
    "source": "string",
    "destination": "string",
    "file_size": "bigint",
    "time_ms": "bigint",
    "job_type": "string",
    "site_name": "string",
    "up_down": "int",
}

INPUT_CATALOG = {
    "workflow": "string",
    "file_path": "string",
    "file_size": "bigint",
    "locations": "string",
}

CSV_LINES = {
    "workflow": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}

HOST_SUFFIXES = {"suffix": "string"}

TABLES = {
    "job_logs": JOB_LOGS,
    "jobs_raw": JOBS_RAW,
    "job_dumps": JOB_DUMPS,
    "worker_nodes": WORKER_NODES,
    "file_transfers": FILE_TRANSFERS,
    "input_catalog": INPUT_CATALOG,
    "csv_lines": CSV_LINES,
    "host_suffixes": HOST_SUFFIXES,
}

# Values of file_transfers.up_down.
UPLOAD_TEST = 0
UPLOAD = 1
DOWNLOAD = 2
REPLICATION = 3

# A job checks that its storage element (SE) works by uploading a file of this many bytes.
UPLOAD_TEST_BYTES = 12


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
