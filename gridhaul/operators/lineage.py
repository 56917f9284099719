"""Match each gate job's result upload to the merge job download that fetched it.

Logs do not name result files, so a result is identified by its SE and size. Results that share
both are matched in FIFO order: each fetch takes the oldest available unmatched result. This needs
no iteration. In time order, a fetch finds the queue empty (an orphan) exactly when the running
count of fetches minus results reaches a new positive maximum, and the n-th non-orphan fetch
matches the n-th result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from gridhaul.functions import hosts
from gridhaul.operators.groups import (
    apply_by_group_size,
    lookup,
    with_row_number,
    totals_in_blocks,
    totals_in_window,
)
from gridhaul.operators.statistics import MERGE_INPUTS
from gridhaul.operators.transfers import (
    JOB,
    TRANSFER_KEY,
    filter_complete,
    distinct_transfers,
)
from gridhaul.schemas import DOWNLOAD, UPLOAD
from gridhaul.workspace import stage

QUEUE_KEY = ["workflow", "se", "file_size"]
# Results sort first on ties, since a result can be fetched in the same second its job starts.
EVENT_ORDER = ["ts", "is_fetch", "seq"]


def match_results_to_fetches(transfers: DataFrame) -> DataFrame:
    """Match results to fetches, with status ``merged``, ``not_merged`` or ``no_producer``."""
    columns = ["job_id", "ts", hosts.strip_port("se").alias("se"), "file_size"]
    columns.append((col("up_down") == DOWNLOAD).alias("is_fetch"))
    results = distinct_transfers(
        filter_complete(transfers, UPLOAD).where("job_type = 'gate'"), *columns
    )
    downloads = filter_complete(transfers, DOWNLOAD).where("job_type = 'merge'")
    downloads = with_row_number(
        downloads, JOB, ["seq"], "position", transfers, drop_copies=True
    )
    fetches = downloads.where(col("position") > MERGE_INPUTS).select(
        *TRANSFER_KEY, *columns
    )
    events = results.union(fetches)
    flagged = apply_by_group_size(
        events,
        QUEUE_KEY,
        _flag_orphans_with_window,
        _flag_orphans_with_running_totals,
        transfers,
        costly=True,
    )

    def max_for_event_type(is_fetch: bool, name: str) -> Column:
        return F.max(when(col("is_fetch") == is_fetch, col(name)))

    match_key = "CASE WHEN is_orphan THEN -fetches WHEN is_fetch THEN fetches - orphans ELSE results END"
    status = """CASE
        WHEN fetch_seq IS NULL THEN 'not_merged'
        WHEN result_seq IS NULL THEN 'no_producer'
        ELSE 'merged'
    END AS status"""
    paired = flagged.groupBy(*QUEUE_KEY, expr(match_key)).agg(
        max_for_event_type(False, "seq").alias("result_seq"),
        max_for_event_type(True, "seq").alias("fetch_seq"),
        max_for_event_type(False, "job_id").alias("gate_job_id"),
        max_for_event_type(True, "job_id").alias("merge_job_id"),
    )
    return paired.selectExpr(
        "workflow",
        "result_seq",
        "fetch_seq",
        *QUEUE_KEY[1:],
        "gate_job_id",
        "merge_job_id",
        status
    )


def _event_counters() -> dict[str, Column]:
    return {"fetches": expr("int(is_fetch)"), "results": expr("int(NOT is_fetch)")}


def _flag_orphans_with_window(events: DataFrame) -> DataFrame:
    """Add running counts and the ``is_orphan`` flag, for queues that fit in a single task."""
    window = Window.partitionBy(*QUEUE_KEY).orderBy(*EVENT_ORDER)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    excess_fetches = col("fetches") - col("results")
    return (
        totals_in_window(events, QUEUE_KEY, EVENT_ORDER, _event_counters())
        .withColumn("orphans", greatest(F.max(excess_fetches).over(preceding), lit(0)))
        .withColumn("is_orphan", excess_fetches > col("orphans"))
    )


def _flag_orphans_with_running_totals(events: DataFrame) -> DataFrame:
    """Flag the first fetch to reach each positive ``lead`` as an orphan, for queues of any size."""
    counted = totals_in_blocks(events, QUEUE_KEY, EVENT_ORDER, _event_counters())
    counted = stage(counted.selectExpr("*", "fetches - results AS lead"))
    first_fetches = (
        counted.where("lead > 0")
        .groupBy(*QUEUE_KEY, "lead")
        .agg(F.min("fetches").alias("first"))
    )
    flagged = lookup(counted, first_fetches, [*QUEUE_KEY, "lead"]).withColumn(
        "is_orphan", expr("is_fetch AND fetches <=> first")
    )
    orphan_counter = {"orphans": expr("int(is_orphan)")}
    return totals_in_blocks(
        flagged.drop("lead", "first"), QUEUE_KEY, EVENT_ORDER, orphan_counter
    )
