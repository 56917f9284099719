"""Jobs that incrementally update a stored copy of the archive from new logs.

Each job initialises its table from the archive if it does not exist yet, then adds only the
missing data. The jobs are therefore idempotent and safe to stop, restart or rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gridhaul.operators import catalog, extraction, logs
from gridhaul.operators.groups import lookup
from gridhaul.plans.extraction import Extraction, build_input_catalog
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import Tables
from gridhaul.workspace import background_jobs, stage

DEFAULT_NUM_BATCHES = 2


def add_workers(store: ResultStore, extracted: DataFrame) -> bool:
    """Append worker records missing from ``known_workers``; return whether any were added."""
    new_workers = stage(
        extraction.absent_workers(extracted, store.read("known_workers"))
    )
    if new_workers.isEmpty():
        return False
    with store.release() as release:
        release.append("known_workers", new_workers.withColumn("is_new", lit(True)))
    return True


def merge_catalog(store: ResultStore, extracted: DataFrame) -> bool:
    """Upsert new files and locations into ``known_inputs``; return whether anything changed."""
    changes = stage(catalog.changes(store.read("known_inputs"), extracted))
    if changes.isEmpty():
        return False
    with store.release() as release:
        release.upsert("known_inputs", changes, catalog.FILE)
    return True


def append_transfers(
    store: ResultStore, transfers: DataFrame, instalments: int = DEFAULT_NUM_BATCHES
) -> bool:
    """Append the next pending batch to ``known_transfers``; return whether there was one.

    Workflows are hash-partitioned into `instalments` batches, so an interruption loses at most one
    batch of work. A batch's source logs are recorded in ``extracted_logs`` in the same release as
    its rows.
    """
    pending = transfers.withColumn(
        "instalment", pmod(xxhash64("workflow"), instalments)
    )
    if "extracted_logs" in store:
        pending = lookup(
            pending, store.read("extracted_logs"), logs.LOG_KEY, "left_anti"
        )
    next_batch_id = pending.agg(F.min("instalment")).first()[0]
    if next_batch_id is None:
        return False
    pending = pending.where(col("instalment") == next_batch_id)
    with store.release() as release, background_jobs(store.spark) as submit:
        submit(
            release.append, "extracted_logs", pending.select(*logs.LOG_KEY).distinct()
        )
        existing = store.read("known_transfers")
        new_rows = extraction.continue_sequence(
            extraction.sequenced_transfers(pending), existing
        )
        release.append("known_transfers", new_rows.withColumn("is_new", lit(True)))
    return True


def append_new_workers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the worker records from the logs that are not already stored.

    Repeats until there is nothing left to add, which the second pass confirms.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    with background_jobs(spark) as submit:
        archived = tables.worker_nodes.distinct().withColumn("is_new", lit(False))
        submit(_create_table_if_missing, store, "known_workers", archived)
        extracted = stage(Extraction.of(tables).workers())
    while add_workers(store, extracted):
        continue
    return store.read("known_workers")


def upsert_input_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the files and locations from the logs into the stored catalog.

    Repeats until there is nothing left to merge, which the second pass confirms.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    with background_jobs(spark) as submit:
        archived = tables.input_catalog.withColumn("action", lit("unchanged"))
        submit(_create_table_if_missing, store, "known_inputs", archived)
        parsed_logs = logs.parse_logs(
            tables.job_logs, logs.machine_section, logs.sighting_section
        )
        extracted = stage(build_input_catalog(parsed_logs))
    while merge_catalog(store, extracted):
        continue
    return store.read("known_inputs")


def resume_transfer_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instalments: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append the transfers from the logs to the stored table exactly once, in batches.

    After each batch the job reopens the store and resumes from persisted state alone, as it would
    after a crash, until there is nothing left to append.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    with background_jobs(spark) as submit:
        archived = tables.file_transfers.distinct().withColumn("is_new", lit(False))
        submit(_create_table_if_missing, store, "known_transfers", archived)
        transfers = stage(
            Extraction.of(tables, logs.transfer_section).usable_transfers()
        )
    while append_transfers(store, transfers, instalments):
        store = ResultStore(spark, store.root)
    return store.read("known_transfers")


def _create_table_if_missing(
    store: ResultStore, table: str, archived: DataFrame
) -> None:
    if table not in store:
        store.overwrite(**{table: archived})
