"""Read and write raw grid logs: one UTF-8 file per job, in ``<root>/<workflow>/out/``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, split_part, substring_index

from gridhaul.filesystem import Folder
from gridhaul.sources import text_files
from gridhaul.workspace import stage

OUTPUT_FOLDER = "out"


def read_log_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the output folders under `root` as a ``job_logs`` table.

    `root` may also be a single workflow's folder. Returns one row per file, including empty and
    non-log files. Folder listing, file name distribution and reading all run on the executors.
    """
    return read_listed_files(list_files(spark, root), root)


def read_listed_files(files: DataFrame, root: str) -> DataFrame:
    """Read a subset of the files from `list_files` as ``job_logs`` rows.

    The result is range-partitioned by workflow without a shuffle.
    """
    return text_files.read_whole(files, root).drop("name")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files in the output folders with ``workflow``, ``file_name`` and ``modified_at``."""
    top_level_dirs = text_files.list_entries(spark, root).where("NOT is_file")
    subdir_expr = f"name || '/{OUTPUT_FOLDER}'"
    output_dirs = top_level_dirs.selectExpr(
        f"explode(IF(name = '{OUTPUT_FOLDER}', array(name, {subdir_expr}), array({subdir_expr}))) AS name"
    )
    files = text_files.list_entries(spark, root, output_dirs).where("is_file")
    path = concat_ws("/", lit(posixpath.basename(Folder(spark, root).path)), "name")
    workflow = split_part(path, lit("/"), lit(-3)).alias("workflow")
    file_name = substring_index("name", "/", -1).alias("file_name")
    return stage(files.select("name", workflow, file_name, "modified_at"))


def write_log_folders(job_logs: DataFrame, root: str) -> int:
    """Write a ``job_logs`` table to workflow folders and return the number of files written."""
    files = job_logs.selectExpr(
        "workflow", f"'{OUTPUT_FOLDER}/' || file_name AS file_name", "content AS text"
    )
    return text_files.write_whole(files, root)
