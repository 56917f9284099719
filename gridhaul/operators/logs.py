"""Parse raw job logs into structured records.

Each log is one row, so parsing needs no shuffle. `parse_logs` reduces each log to one small row
with the requested sections; downstream operators use those rows instead of the raw text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    inline_outer,
    lit,
    nullif,
    octet_length,
    posexplode,
    replace,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zeroifnull,
)

from gridhaul.functions import hosts, log_text
from gridhaul.functions.text import (
    integer,
    extract_or_null,
    null_if_empty,
    token_at,
    unsigned,
)
from gridhaul.schemas import (
    DOWNLOAD,
    REPLICATION,
    UPLOAD,
    UPLOAD_TEST,
    UPLOAD_TEST_BYTES,
)

LOG_KEY = ["workflow", "file_name"]
LOG_SUFFIX = ".sh.out"

# Markers that the job wrapper writes into a log.
COMPLETION_MARKER = "] Total running time:"
UPLOAD_MARKER = "] UploadCommand=lcg-cr"
DOWNLOAD_MARKER = "DownloadCommand=lcg-cp"
REPLICATION_MARKER = "] UploadCommand=lcg-rep"
COPY_REQUEST_MARKER = "] lcg-cp -v --connect-timeout"
PHASE_MARKERS = {
    "download_duration": "] Input download",
    "compute_duration": "] Execution time:",
    "upload_duration": "] Results upload",
    "total_duration": "] Total running",
}
OUTCOME_LINE_OFFSET = 2
OWNER_TAG = "owner_"

DEFAULT_NET_SPEED = "1000Mbps"

MACHINE_COLUMNS = [
    "name",
    "cores",
    "mips",
    "net_speed",
    "site_name",
    "country",
    "close_se",
]

Section = Callable[[], dict[str, Column]]


def is_log() -> Column:
    return col("file_name").endswith(LOG_SUFFIX)


def is_complete() -> Column:
    return col("content").contains(COMPLETION_MARKER)


def log_name(job_file_name: Column | str) -> Column:
    return concat(job_file_name, lit(LOG_SUFFIX))


def machine_section() -> dict[str, Column]:
    """Return columns that identify the job and describe the machine that ran it."""
    name = token_at(log_text.line_after("lines", "uname"), 2)
    speed = token_at(log_text.first_line_containing("lines", "NetSpeed"), 3)
    default_se = nullif(
        log_text.extract_variable("lines", "VO_BIOMED_DEFAULT_SE"), lit("DPM_HOST")
    )
    return {
        "job_id": integer(log_text.extract_variable("lines", "JOBID")),
        "job_type": null_if_empty(hosts.first_label("file_name")),
        "ts": integer(
            token_at(log_text.first_line_containing("lines", "START date"), -1)
        ),
        "name": name,
        "cores": F.size(log_text.lines_containing("lines", "processor")),
        "mips": concat_ws(
            "",
            token_at(log_text.first_line_containing("lines", "bogomips"), -1),
            lit("Mf"),
        ),
        "net_speed": when(speed.rlike("[A-Za-z]bps"), speed).otherwise(
            DEFAULT_NET_SPEED
        ),
        **_parse_environment(),
        "country": null_if_empty(hosts.last_label(name)),
        "close_se": coalesce(
            default_se, log_text.extract_variable("lines", "DPM_HOST")
        ),
    }


def phase_section() -> dict[str, Column]:
    """Return columns for the fields also recorded in the job table: worker and phase durations."""

    def parse_seconds(marker: str) -> Column:
        return integer(token_at(log_text.first_line_containing("lines", marker), -2))

    return {
        **_parse_environment(),
        **{name: parse_seconds(marker) for name, marker in PHASE_MARKERS.items()},
        "running_seconds": parse_seconds(COMPLETION_MARKER),
    }


def transfer_section() -> dict[str, Column]:
    """Parse upload, download and replication lines into the ``transfers`` array."""
    transfer_lines = array_compact(transform("lines", _match_transfer_line))
    return {"transfers": transform(transfer_lines, _parse_transfer)}


def ending_section() -> dict[str, Column]:
    """Parse the last phase (``stopped_in``) and the ``transfers`` of a possibly truncated log.

    Only complete transfer lines are used, because a truncated line may end in a partial number.
    """
    content = col("content")
    transfer_lines = array_compact(transform("lines", _match_transfer_line))
    transfers = transform(
        F.filter(transfer_lines, lambda line: line.text.endswith("ms")), _parse_transfer
    )
    stopped_in = (
        when(content == "", "empty_log")
        .when(is_complete(), "finished")
        .when(content.contains(PHASE_MARKERS["compute_duration"]), "upload")
        .when(content.contains(PHASE_MARKERS["download_duration"]), "compute")
        .otherwise("download")
    )
    valid_transfers = F.filter(
        transfers, lambda t: t.file_size.isNotNull() & t.time_ms.isNotNull()
    )
    return {"stopped_in": stopped_in, "transfers": valid_transfers}


def sighting_section() -> dict[str, Column]:
    """Parse copy requests and their outcomes into the ``sightings`` array."""
    return {"sightings": array_compact(transform("lines", _match_copy_request))}


def parse_logs(files: DataFrame, *sections: Section) -> DataFrame:
    """Return one row per log, complete or not, with the columns of the given sections."""
    columns = {name: value for section in sections for name, value in section().items()}
    return (
        files.where(is_log())
        .withColumn("lines", split("content", "\n"))
        .select(
            "workflow",
            "file_name",
            is_complete().alias("complete"),
            *(value.alias(name) for name, value in columns.items()),
        )
    )


def extract_machine_facts(parsed: DataFrame) -> DataFrame:
    """Select the machine section of every complete log."""
    return parsed.where("complete").select(
        "workflow", "file_name", "job_id", "job_type", "ts", *MACHINE_COLUMNS
    )


def extract_transfers(parsed: DataFrame) -> DataFrame:
    """Return one row per transfer line in complete logs; requires machine and transfer sections.

    The worker endpoint of a transfer is always the machine name, regardless of the logged value.
    """
    kind, machine = col("kind"), col("name")
    source = (
        when(kind == UPLOAD, machine)
        .when(kind == DOWNLOAD, col("source"))
        .otherwise(null_if_empty(hosts.strip_port("source")))
    )
    destination = when(kind == DOWNLOAD, machine).otherwise(
        null_if_empty(hosts.strip_port("destination"))
    )
    return _explode_entries(parsed, "transfers").select(
        "workflow",
        "file_name",
        "line_no",
        "ts",
        "job_id",
        source.alias("source"),
        destination.alias("destination"),
        "file_size",
        "time_ms",
        "job_type",
        "site_name",
        _classify_transfer(kind, col("file_size")).alias("up_down"),
    )


def extract_input_observations(parsed: DataFrame) -> DataFrame:
    """Return one row per successful copy request; requires machine and sighting sections.

    A file that was not downloaded, such as a cache hit, is attributed to the machine's close SE.
    """
    source_se = when(col("downloaded"), col("source")).otherwise(col("close_se"))
    return (
        _explode_entries(parsed, "sightings")
        .where("file_size IS NOT NULL")
        .select(
            "workflow",
            "file_name",
            "line_no",
            expr("concat('inputs/', coalesce(job_type, ''), '/', file) AS file_path"),
            "file_size",
            null_if_empty(hosts.strip_port(source_se)).alias("se"),
        )
    )


def real_times(parsed: DataFrame) -> DataFrame:
    """Return total download and upload seconds per complete log, excluding upload tests."""

    def total_seconds(kind: int) -> Column:
        def add_duration(acc: Column, transfer: Column) -> Column:
            matches_kind = _classify_transfer(transfer.kind, transfer.file_size) == kind
            return acc + zeroifnull(when(matches_kind, transfer.time_ms))

        return aggregate("transfers", lit(0.0), add_duration) / 1000

    return parsed.where("complete").select(
        "workflow",
        "file_name",
        "job_id",
        total_seconds(DOWNLOAD).alias("download_seconds"),
        total_seconds(UPLOAD).alias("upload_seconds"),
    )


def summarise_log_files(files: DataFrame) -> DataFrame:
    """Count logs by status, non-log files and total log bytes for each workflow."""
    is_log_file = is_log()
    size = octet_length("content")
    return files.groupBy("workflow").agg(
        count_if(is_log_file).alias("logs"),
        count_if(is_log_file & is_complete()).alias("complete_logs"),
        (count_if(is_log_file) - count_if(is_log_file & is_complete())).alias(
            "incomplete_logs"
        ),
        count_if(is_log_file & (size == 0)).alias("empty_logs"),
        count_if(~is_log_file).alias("other_files"),
        F.sum(when(is_log_file, size).otherwise(0)).alias("log_bytes"),
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per log line. A trailing newline does not produce an extra row."""
    body = expr(
        r"IF(endswith(content, '\n'), left(content, length(content) - 1), content)"
    )
    return (
        files.where(is_log() & (col("content") != ""))
        .select(
            "workflow",
            "file_name",
            posexplode(split(body, "\n")).alias("index", "line"),
        )
        .selectExpr("workflow", "file_name", "index + 1 AS line_no", "line")
    )


def _parse_environment() -> dict[str, Column]:
    return {
        "hostname": log_text.extract_variable("lines", "HOSTNAME"),
        "site_name": upper(log_text.extract_variable("lines", "SITE_NAME")),
    }


def _match_transfer_line(line: Column, index: Column) -> Column:
    kind = (
        when(line.contains(UPLOAD_MARKER), UPLOAD)
        .when(line.endswith("ms") & line.contains(DOWNLOAD_MARKER), DOWNLOAD)
        .when(line.contains(REPLICATION_MARKER), REPLICATION)
    )
    entry = struct((index + 1).alias("line_no"), kind.alias("kind"), line.alias("text"))
    return when(kind.isNotNull(), entry)


def _parse_transfer(line: Column) -> Column:
    kind, text = line.kind, line.text
    return struct(
        line.line_no.alias("line_no"),
        kind.alias("kind"),
        when(kind != UPLOAD, log_text.last_source(text)).alias("source"),
        when(kind != DOWNLOAD, log_text.field(text, "Destination")).alias(
            "destination"
        ),
        integer(log_text.field(text, "Size")).alias("file_size"),
        extract_or_null(log_text.field(text, "Time"), "(-?[0-9]+)(ms)?")
        .try_cast("long")
        .alias("time_ms"),
    )


def _classify_transfer(kind: Column, file_size: Column) -> Column:
    """Return the transfer type. Upload tests are logged as uploads and differ only in size."""
    return when(
        (kind == UPLOAD) & (file_size == UPLOAD_TEST_BYTES), UPLOAD_TEST
    ).otherwise(kind)


def _match_copy_request(line: Column, index: Column) -> Column:
    outcome = get("lines", index + OUTCOME_LINE_OFFSET)
    entry = struct(
        (index + 1).alias("line_no"),
        replace(substring_index(line, "/", -1), lit(OWNER_TAG)).alias("file"),
        unsigned(log_text.field(outcome, "Size")).alias("file_size"),
        outcome.contains("DownloadCommand=").alias("downloaded"),
        log_text.last_source(outcome).alias("source"),
    )
    return when(line.contains(COPY_REQUEST_MARKER), entry)


def _explode_entries(parsed: DataFrame, array_col: str) -> DataFrame:
    # With a plain inline, Spark first filters out empty arrays, which would parse each log twice.
    return (
        parsed.where("complete")
        .select("*", inline_outer(array_col))
        .where("line_no IS NOT NULL")
    )
