"""JDBC reader for a workflow's scheduler job database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridhaul.schemas import JOBS_RAW

TABLE = "JOBS"
# Maps each jobs_raw column to its source column in the scheduler's table.
COLUMNS = {
    "job_id": "ID",
    "command": "COMMAND",
    "node_name": "NODE_NAME",
    "node_site": "NODE_SITE",
    "queued_at": "QUEUED",
    "download_at": "DOWNLOAD",
    "running_at": "RUNNING",
    "upload_at": "UPLOAD",
    "end_at": "END_E",
    "status": "STATUS",
    "file_name": "FILE_NAME",
}


def read_job_database(
    spark: SparkSession, workflow: str, url: str, **options: str
) -> DataFrame:
    """Read a workflow's jobs, regardless of status, as a ``jobs_raw`` table.

    `options` are passed to Spark's JDBC source. Use them for credentials and, for a large
    database, ``partitionColumn`` and its bounds.
    """
    scheduler_df = (
        spark.read.format("jdbc").options(url=url, dbtable=TABLE, **options).load()
    )
    return to_jobs_raw(scheduler_df, workflow)


def to_jobs_raw(scheduler_df: DataFrame, workflow: str) -> DataFrame:
    """Rename and cast the scheduler's columns to match the ``jobs_raw`` schema."""
    return scheduler_df.select(
        lit(workflow).alias("workflow"),
        *(
            col(source).cast(JOBS_RAW[target]).alias(target)
            for target, source in COLUMNS.items()
        ),
    )
