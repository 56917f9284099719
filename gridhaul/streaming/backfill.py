"""Backfill a stream by replaying historical data from the tables of a data folder."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand

from gridhaul.filesystem import Folder
from gridhaul.sources.tables import Tables
from gridhaul.streaming.feeds import Stream
from gridhaul.workspace import background_jobs, new_result_path

DEFAULT_DELIVERIES = 3
# Marker file holding the staging folder's name, created once all deliveries are written.
PARTITIONED_FOLDER = "dealt"


def replay(
    stream: Stream,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay all input rows, unchanged, through the stream's inbox and return its output table.

    The input is split into chunks (deliveries) so that a failure requires reprocessing at most one.
    The query starts and stops for each delivery, so all but the first restart from the checkpoint.
    An interrupted replay resumes when rerun, and live input can use the same inbox afterwards.
    """
    out_dir = out_dir or new_result_path(spark)
    stream_dir = Folder(spark, stream.home(out_dir))
    inbox = stream_dir.child("inbox")
    if PARTITIONED_FOLDER not in stream_dir:
        attempt = f"waiting-{uuid.uuid4().hex}"
        _partition_into_deliveries(
            spark, data_dir, stream.inputs, stream_dir.child(attempt), num_deliveries
        )
        stream_dir.write_text(PARTITIONED_FOLDER, attempt)

    staging_dir = stream_dir.child(stream_dir.read_text(PARTITIONED_FOLDER))
    table_dirs = {table: staging_dir.child(table) for table in stream.inputs}
    pending = sorted(
        {name for table_dir in table_dirs.values() for name in table_dir.names()}
    )
    # Run once even if nothing is pending: the last delivery may have been moved but not processed.
    for delivery in pending or [None]:
        for table, table_dir in table_dirs.items():
            if delivery in table_dir.names():
                table_dir.hand_over(delivery, inbox.child(table))
        stream.start(spark, inbox.path, out_dir).awaitTermination()
    return stream.read(spark, out_dir)


def _partition_into_deliveries(
    spark: SparkSession,
    data_dir: str,
    inputs: Sequence[str],
    staging_dir: Folder,
    num_deliveries: int,
) -> None:
    tables = Tables(spark, data_dir)
    delivery_id = floor(rand(seed=0) * num_deliveries)
    with background_jobs(spark) as submit:
        for table in inputs:
            writer = getattr(tables, table).withColumn("delivery", delivery_id).write
            submit(
                writer.partitionBy("delivery").parquet, f"{staging_dir.path}/{table}"
            )
