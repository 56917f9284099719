"""Read and write result folders: a workflow's tables and models as text files for other tools::

    <root>/<workflow>/csv_files/        db_dump.csv, worker_nodes.csv, file_transfer.csv
    <root>/<workflow>/timings/          real_times.csv
    <root>/<workflow>/simgrid_files/    LfcCatalog_<workflow>.csv, run_parameters.csv, XML models
    <root>/<workflow>/manifest.csv      which of these files are current; see `manifests`

Fields are never quoted or trimmed, headers can repeat mid-file and line order matters. Spark's CSV
source supports none of this, so this module splits lines and casts fields itself.
"""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    replace,
    size,
    split,
    struct,
    when,
)

from gridhaul import schemas
from gridhaul.filesystem import Folder
from gridhaul.functions.text import integer, split_non_empty, unsigned
from gridhaul.operators.catalog import LOCATION_SEPARATOR
from gridhaul.operators.documents import (
    BODY,
    HEAD,
    MODEL_FOLDER,
    SORT_COLUMNS,
    RUN_ARGUMENTS,
)
from gridhaul.operators.groups import with_row_number, union_all
from gridhaul.sources import text_files
from gridhaul.workspace import stage

OK = "ok"
SPLIT_BYTES = 16 << 20


@dataclass(frozen=True)
class Layout:
    """Text file format of one table, with lines sorted by the `order` column.

    Fields matching any of `null_texts` are read as null; nulls are written as the first entry. A
    line is rejected if it lacks a `required` field or matches the SQL predicate `bad_kind`.
    `counts` lists numeric columns that must be non-null and non-negative. The file is stored in
    `folder`; if `prefix` is set, it is named ``<prefix><workflow>.csv``.
    """

    file_name: str
    columns: schemas.Columns
    order: str
    header: str | None = None
    separator: str = ","
    null_texts: Sequence[str] = ("",)
    required: Sequence[str] = ()
    counts: Sequence[str] = ()
    bad_kind: str = "FALSE"
    folder: str = "csv_files"
    prefix: str | None = None

    def path(self) -> Column:
        """Return the file path relative to the folder of each row's ``workflow``."""
        if self.prefix:
            return concat(lit(f"{self.folder}/{self.prefix}"), "workflow", lit(".csv"))
        return lit(posixpath.join(self.folder, self.file_name))


def _file_columns(schema: schemas.Columns) -> dict[str, str]:
    return {
        name: dtype for name, dtype in schema.items() if name not in ("workflow", "seq")
    }


TRANSFERS_LAYOUT = Layout(
    "file_transfer.csv",
    _file_columns(schemas.FILE_TRANSFERS),
    order="seq",
    header="Timestamp,JobId,Source,Destination,FileSize,Time,JobType,SiteName,UpDown",
    required=tuple(_file_columns(schemas.FILE_TRANSFERS)),
    bad_kind=f"up_down NOT BETWEEN {schemas.UPLOAD_TEST} AND {schemas.REPLICATION}",
)
WORKERS_LAYOUT = Layout(
    "worker_nodes.csv",
    _file_columns(schemas.WORKER_NODES),
    order="ts",
    header="Timestamp,Name,Core,MIPS,NetSpeed,SiteName,Country,CloseSE",
)
JOB_DUMP_LAYOUT = Layout(
    "db_dump.csv",
    _file_columns(schemas.JOB_DUMPS),
    order="job_id",
    header=(
        "JobId Command Name Site CreationTime QueuingDuration DownloadStartTime DownloadDuration "
        "ComputeStartTime ComputeDuration UploadStartTime UploadDuration TotalDuration logFile"
    ),
    separator=" ",
    null_texts=("null", "NULL", ""),
    required=("job_id", "command", "name", "log_file"),
)
CATALOG_LAYOUT = Layout(
    "catalog.csv",
    _file_columns(schemas.INPUT_CATALOG),
    order="file_path",
    required=("file_path",),
    counts=("file_size",),
    folder=MODEL_FOLDER,
    prefix="LfcCatalog_",
)
REAL_TIMES_LAYOUT = Layout(
    "real_times.csv",
    {"job_id": "bigint", "download_seconds": "double", "upload_seconds": "double"},
    order="job_id",
    header="JobId,DownloadDuration_File,UploadDuration_File",
    folder="timings",
)
RUN_PARAMETERS_LAYOUT = Layout(
    "run_parameters.csv",
    {"replay": "boolean", **dict.fromkeys(RUN_ARGUMENTS, "bigint")},
    order="replay",
    header=",".join(["replay", *RUN_ARGUMENTS]),
    folder=MODEL_FOLDER,
)
MANIFEST_LAYOUT = Layout(
    "manifest.csv",
    {"listed": "string", "bytes": "bigint", "records": "bigint", "sha256": "string"},
    order="listed",
    header="file_name,bytes,records,sha256",
    required=("listed", "sha256"),
    counts=("bytes", "records"),
    folder="",
)

TABLE_LAYOUTS = {
    "job_dumps": JOB_DUMP_LAYOUT,
    "worker_nodes": WORKERS_LAYOUT,
    "file_transfers": TRANSFERS_LAYOUT,
    "input_catalog": CATALOG_LAYOUT,
    "real_times": REAL_TIMES_LAYOUT,
    "run_parameters": RUN_PARAMETERS_LAYOUT,
}
ALL_LAYOUTS = TABLE_LAYOUTS | {"manifest": MANIFEST_LAYOUT}
# The files needed to rebuild a workflow's models.
MODEL_INPUT_LAYOUTS = (
    JOB_DUMP_LAYOUT,
    WORKERS_LAYOUT,
    TRANSFERS_LAYOUT,
    CATALOG_LAYOUT,
)


def list_workflows(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``workflow`` name of each result folder in `root`."""
    folders = text_files.list_entries(spark, root).where(
        "NOT is_file AND name NOT RLIKE '^[_.]'"
    )
    return stage(folders.selectExpr("name AS workflow"))


def list_files(workflows: DataFrame, root: str) -> DataFrame:
    """List the files in the standard locations of each workflow's result folder.

    Returns the columns of `text_files.list_entries` plus ``workflow`` and ``file_name``. Temporary
    files left by failed tasks are skipped.
    """
    subdirs = lit(
        ["", *sorted({f"/{layout.folder}" for layout in TABLE_LAYOUTS.values()})]
    )
    folders = (
        workflows.select("workflow").distinct().withColumn("place", explode(subdirs))
    )
    folders = folders.selectExpr("workflow || place AS name")
    entries = text_files.list_entries(workflows.sparkSession, root, folders)
    return text_files.with_owners(entries.where("is_file AND NOT contains(name, '/.')"))


def read_result_folders(
    spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the CSV files of the result folders in `root` into a ``csv_lines`` table.

    The workflow name comes from the folder directly under `root`. If a file is not in its standard
    location, fall back to its `Layout.file_name` at the top level of that folder. Large files are
    split across tasks.
    """
    entries = list_files(list_workflows(spark, root), root)
    longest_path = max_by(struct("name", "bytes"), length("name")).alias("file")
    files = (
        _filter_known_files(entries)
        .groupBy(*text_files.FILE)
        .agg(longest_path)
        .select("file.*")
    )
    lines = stage(
        _filter_known_files(text_files.read_lines(files, root, split_bytes)).drop(
            "name"
        )
    )
    numbered_lines = with_row_number(
        lines, text_files.FILE, ["start", "place"], "line_no"
    )
    return numbered_lines.select(*schemas.CSV_LINES)


def write_result_folders(root: str, fragments: Iterable[DataFrame]) -> DataFrame:
    """Write the output of `to_text_fragments` and `documents` in a single Spark job.

    See `text_files.write_pieces`.
    """
    return text_files.write_pieces(union_all(fragments), root, SORT_COLUMNS)


def to_text_fragments(workflows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Serialize each table to text fragments, one file per workflow even if it has no rows."""

    def build_header(layout: Layout) -> Column:
        header = lit(f"{layout.header}\n" if layout.header else "")
        return struct(layout.path().alias("file_name"), header.alias("text"))

    def build_body(df: DataFrame, layout: Layout) -> DataFrame:
        null_text = lit(layout.null_texts[0])
        fields = (
            coalesce(F.col(name).cast("string"), null_text) for name in layout.columns
        )
        is_string_key = layout.columns.get(layout.order) == "string"
        key = F.col(layout.order)
        sort_key = (
            key.alias("label") if is_string_key else key.cast("bigint").alias("step")
        )
        return _lines(df, layout.path(), sort_key, concat_ws(layout.separator, *fields))

    headers = (
        workflows.select("workflow")
        .distinct()
        .select(
            "workflow",
            inline(array(*(build_header(ALL_LAYOUTS[table]) for table in tables))),
            lit(HEAD).alias("section"),
            lit(False).alias("is_record"),
            lit(None).cast("string").alias("label"),
            lit(None).cast("bigint").alias("step"),
        )
    )
    return union_all(
        [headers, *(build_body(df, ALL_LAYOUTS[table]) for table, df in tables.items())]
    )


def build_result_folder_lines(csv_lines: DataFrame, root: str) -> DataFrame:
    """Write the model inputs in a ``csv_lines`` table to result folders, one line per row."""
    Folder(csv_lines.sparkSession, root).create()
    path = coalesce(
        *(
            when(F.col("file_name") == layout.file_name, layout.path())
            for layout in MODEL_INPUT_LAYOUTS
        )
    )
    line = replace("line", lit("\n"))
    lines = _lines(csv_lines.where(path.isNotNull()), path, F.col("line_no"), line)
    return text_files.write_pieces(lines, root, ["line_no"])


def parse_csv_lines(csv_lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the data lines of `layout`'s files into typed columns and a validation ``status``.

    All fields are null for lines with the wrong field count or an invalid number.
    """
    line = F.col("line")
    data_lines = csv_lines.where(
        (F.col("file_name") == layout.file_name) & (line != "")
    )
    if layout.header:
        first_header_field = layout.header.split(layout.separator)[0]
        data_lines = data_lines.where(
            ~line.startswith(first_header_field + layout.separator)
        )

    raw_fields = {
        name: get("fields", index) for index, name in enumerate(layout.columns)
    }
    raw_fields = {
        name: when(~raw.isin(*layout.null_texts), raw)
        for name, raw in raw_fields.items()
    }
    is_parseable = "status NOT IN ('field_count', 'bad_number')"
    return (
        data_lines.withColumn("fields", split(line, layout.separator))
        .withColumns(
            {name: _cast_field(raw, name, layout) for name, raw in raw_fields.items()}
        )
        # The explode blocks predicate pushdown of status filters, which would repeat the parsing.
        .withColumn("status", explode(array(_validation_status(raw_fields, layout))))
        .selectExpr(
            "workflow",
            "line_no",
            "line",
            "status",
            *(f"IF({is_parseable}, {name}, NULL) AS {name}" for name in layout.columns),
        )
    )


def parse_catalog_locations(catalog_lines: DataFrame) -> DataFrame:
    """Split ``locations`` into an array and null out the fields of invalid catalog lines."""
    columns = {name: F.col(name) for name in CATALOG_LAYOUT.columns}
    columns["locations"] = split_non_empty("locations", LOCATION_SEPARATOR)
    is_valid = F.col("status") == OK
    return catalog_lines.withColumns(
        {name: when(is_valid, col) for name, col in columns.items()}
    )


def get_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(F.col("status") == OK).drop("line", "status")


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(F.col("status") != OK).select(
        "workflow", "line_no", "status", "line"
    )


def deduplicate_keep_first(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on `keys` within each workflow, keeping the row with the lowest ``line_no``."""
    value_columns = [name for name in rows.columns if name not in ("workflow", *keys)]
    first_row = min_by(struct(*value_columns), "line_no").alias("first")
    return (
        rows.groupBy("workflow", *keys)
        .agg(first_row)
        .select("workflow", *keys, "first.*")
    )


def find_missing_files(csv_lines: DataFrame) -> DataFrame:
    """Return each workflow with an array of its missing or empty model input files."""
    missing_files = (
        when(~bool_or(F.col("file_name") == layout.file_name), layout.file_name)
        for layout in MODEL_INPUT_LAYOUTS
    )
    return csv_lines.groupBy("workflow").agg(
        array_compact(array(*missing_files)).alias("missing")
    )


def _lines(rows: DataFrame, path: Column, sort_key: Column, line: Column) -> DataFrame:
    return rows.select(
        "workflow",
        path.alias("file_name"),
        lit(BODY).alias("section"),
        sort_key,
        concat(line, lit("\n")).alias("text"),
        lit(True).alias("is_record"),
    )


def _filter_known_files(entries: DataFrame) -> DataFrame:
    """Keep rows whose ``name`` matches a table layout; add the workflow and canonical file name."""
    canonical_names = (
        when(F.col("file_name").isin(layout.path(), layout.file_name), layout.file_name)
        for layout in TABLE_LAYOUTS.values()
    )
    normalized = text_files.with_owners(entries).withColumn(
        "file_name", coalesce(*canonical_names)
    )
    return normalized.where("file_name IS NOT NULL")


def _cast_field(raw: Column, name: str, layout: Layout) -> Column:
    data_type = layout.columns[name]
    if data_type not in ("int", "bigint"):
        return raw.try_cast(data_type)
    return (
        unsigned(raw, data_type) if name in layout.counts else integer(raw, data_type)
    )


def _validation_status(raw_fields: dict[str, Column], layout: Layout) -> Column:
    """Return a line's first validation error, or `OK`. The typed columns must already exist."""
    has_bad_number = reduce(
        or_,
        (
            (
                isnull(name)
                if name in layout.counts
                else isnull(name) & raw_fields[name].isNotNull()
            )
            for name, data_type in layout.columns.items()
            if data_type != "string"
        ),
    )
    return (
        when(size("fields") != len(layout.columns), "field_count")
        .when(has_bad_number, "bad_number")
        .when(reduce(or_, map(isnull, layout.required), lit(False)), "missing_field")
        .when(expr(layout.bad_kind), "bad_kind")
        .otherwise(OK)
    )
