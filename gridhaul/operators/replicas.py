"""Rank the SEs where extra replicas of gate job input files would save the most download time.

Replicas are added greedily. At each site, a set of replicas saves as much as its best member does
alone, so Spark first aggregates the downloads to one saving per file, site and SE. The input to
the greedy step is then bounded by the number of measured links, regardless of the download count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, min_by, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridhaul.operators.catalog import LOCATION_SEPARATOR
from gridhaul.operators.groups import lookup
from gridhaul.operators.membership import sparse_lookup
from gridhaul.operators.transfers import filter_complete, distinct_transfers
from gridhaul.schemas import DOWNLOAD
from gridhaul.workspace import stage

LATENCY_MS = 1000
# Smaller downloads are dominated by latency, so they are poor samples of the link rate.
MIN_RATE_SAMPLE_BYTES = 50_000_000
GATE_INPUT_PREFIX = "inputs/gate/"
# Transfers do not record a file name, so size identifies a file within a workflow.
INPUT_KEY = ["workflow", "file_size"]
# Target number of (download, SE) pairs evaluated per task.
PAIRS_PER_TASK = 4_000_000
PLACEMENT_SCHEMA = "workflow string, file_path string, rank int, se string, saved_ms long, remaining_ms long"


def timed_downloads(transfers: DataFrame) -> DataFrame:
    """Return the distinct non-empty downloads that took longer than `LATENCY_MS`."""
    downloads = filter_complete(transfers, DOWNLOAD).where(
        f"file_size > 0 AND time_ms > {LATENCY_MS}"
    )
    return distinct_transfers(
        downloads, "job_type", "se", "site_name", "file_size", "time_ms"
    ).drop("seq")


def link_rates(downloads: DataFrame) -> DataFrame:
    """Compute each SE-to-site ``rate`` across all workflows, in whole bytes per millisecond."""
    decimal_sum = "sum(CAST({} AS DECIMAL(19)))".format
    total_bytes = decimal_sum("file_size")
    total_ms = decimal_sum(f"time_ms - {LATENCY_MS}")
    links = downloads.where(col("file_size") >= MIN_RATE_SAMPLE_BYTES).groupBy(
        "se", "site_name"
    )
    return links.agg(expr(f"greatest({total_bytes} div {total_ms}, 1) AS rate"))


def rank_placements(transfers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank the SEs to replicate each input file to, with ``saved_ms`` and ``remaining_ms``.

    A download costs the lower of its measured time and the time estimated from a replica's rate to
    its site. Each step adds the SE that reduces the file's total most, breaking ties by name. If
    several inputs in a workflow have the same size, downloads are attributed to the first by path.
    """

    def place_greedily(file_table: pa.Table, savings: pa.Table) -> pa.Table:
        (ses, se_indices), (sites, site_indices) = (
            np.unique(savings[name].to_numpy(), return_inverse=True)
            for name in ("se", "site_name")
        )
        savings_matrix = np.zeros((len(ses), len(sites)), np.int64)
        savings_matrix[se_indices, site_indices] = savings["saved_ms"].to_numpy()
        (file_info,), placements = file_table.to_pylist(), []
        best_savings = savings_matrix[[se in file_info["holders"] for se in ses]].max(
            axis=0, initial=0
        )
        while (gains := np.maximum(savings_matrix - best_savings, 0).sum(axis=1)).any():
            best_savings = np.maximum(best_savings, savings_matrix[gains.argmax()])
            step = {
                "rank": len(placements) + 1,
                "se": ses[gains.argmax()],
                "saved_ms": gains.max(),
            }
            placements.append(
                file_info
                | step
                | {"remaining_ms": file_info["measured_ms"] - best_savings.sum()}
            )
        return pa.Table.from_pylist(placements, schema)

    downloads = stage(timed_downloads(transfers))
    gate_downloads = downloads.where("job_type = 'gate'").select(
        *INPUT_KEY, "site_name", "time_ms"
    )
    measured_totals = gate_downloads.groupBy(*INPUT_KEY).agg(
        F.sum("time_ms").alias("measured_ms")
    )
    files = stage(_gate_inputs(catalog).join(measured_totals, INPUT_KEY))
    input_downloads = stage(
        lookup(gate_downloads, files.select(*INPUT_KEY), INPUT_KEY, "left_semi")
    )
    rates = stage(link_rates(downloads))
    num_partitions = _estimate_partition_count(input_downloads, rates)
    savings = (
        sparse_lookup(
            input_downloads.repartition(num_partitions, *INPUT_KEY, "site_name"),
            rates,
            ["site_name"],
            "inner",
        )
        .selectExpr("*", f"time_ms - {LATENCY_MS} - file_size div rate AS saved_ms")
        .where("saved_ms > 0")
        .groupBy(*INPUT_KEY, "site_name", "se")
        .agg(F.sum("saved_ms").alias("saved_ms"))
    )
    schema = to_arrow_schema(StructType.fromDDL(PLACEMENT_SCHEMA))
    files, savings = (
        df.repartition(num_partitions, *INPUT_KEY).groupBy(*INPUT_KEY)
        for df in (files, savings)
    )
    return files.cogroup(savings).applyInArrow(place_greedily, PLACEMENT_SCHEMA)


def _estimate_partition_count(downloads: DataFrame, rates: DataFrame) -> int:
    """Size the download-to-SE join by its fan-out, which adaptive execution cannot predict."""
    download_counts, se_counts = (
        df.groupBy("site_name").count() for df in (downloads, rates)
    )
    site_counts = download_counts.join(
        se_counts.withColumnRenamed("count", "ses"), "site_name"
    )
    (num_pairs,) = site_counts.selectExpr("zeroifnull(sum(count * ses))").first()
    return max(
        downloads.sparkSession.sparkContext.defaultParallelism,
        -(-num_pairs // PAIRS_PER_TASK),
    )


def _gate_inputs(catalog: DataFrame) -> DataFrame:
    replica_ses = coalesce(
        split(min_by("locations", "file_path"), LOCATION_SEPARATOR), array()
    )
    inputs = catalog.where(col("file_path").startswith(GATE_INPUT_PREFIX)).groupBy(
        *INPUT_KEY
    )
    return inputs.agg(
        F.min("file_path").alias("file_path"), replica_ses.alias("holders")
    )
