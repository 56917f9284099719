"""Jobs for tracing result file lineage and planning input replica placement."""

from pyspark.sql import DataFrame, SparkSession

from gridhaul.operators import lineage, replicas
from gridhaul.sources.tables import Tables


def trace_gate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each gate job's result to the merge job download that fetched it.

    Results marked ``not_merged`` are missing from the workflow's output, and fetches marked
    ``no_producer`` indicate missing logs. Every result and every fetch appears exactly once.
    """
    return lineage.match_results_to_fetches(Tables(spark, data_dir).file_transfers)


def plan_replica_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate SEs for each gate input by the download time a new replica would save.

    Link throughput is estimated from large downloads across all workflows.
    """
    tables = Tables(spark, data_dir)
    return replicas.rank_placements(tables.file_transfers, tables.input_catalog)
