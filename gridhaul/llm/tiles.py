"""Tiled comparison of inverted list members, without materializing candidate pairs as rows.

Nodes are grouped by their longest list into blocks of bounded size. A node that shares a list with
another block *probes* that block once, regardless of how many candidates it has there. A tile is a
block plus a bounded subset of its probes. It holds each node's value once and is compared in a
single kernel call; see `kernels.meetings`. This spreads a skewed list over many tiles and tasks.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridhaul.llm.frames import broadcast_if_small, shuffle_partitions
from gridhaul.llm.kernels.arrays import thrifty_memory
from gridhaul.operators.groups import explode_range, lookup
from gridhaul.workspace import stage

BLOCK_BYTES_SETTING = "spark.gridhaul.blockBytes"
DEFAULT_BLOCK_BYTES = 2 << 20
# Minimum node weight in bytes, which bounds the number of pairs per tile.
MIN_WEIGHT = 2 << 10
TILES_PER_TASK = 16


def assign_blocks(entries: DataFrame) -> DataFrame:
    """Assign nodes to blocks and stage ``node``, ``weight``, ``entries`` and ``block``.

    `entries` is read twice and has ``list``, ``node``, ``size``, ``reach`` and ``weight`` (the size
    of the node's value in bytes); extra columns are kept in each entry. Two nodes are candidates if
    in some list neither's size exceeds the other's reach. Nodes that can have none are dropped.
    """
    list_stats = entries.groupBy("list").agg(
        count("*").alias("members"), *_size_bound_aggregates()
    )
    entry_struct = struct("reach", *entries.drop("node", "weight", "reach").columns)
    nodes = stage(
        lookup(entries, list_stats.where("members > 1"), ["list"], "inner")
        .where("least_size <= reach AND size <= most_reach")
        .groupBy("node", greatest("weight", lit(MIN_WEIGHT)).alias("weight"))
        .agg(
            sort_array(collect_list(entry_struct), asc=False).alias("entries"),
            F.max(struct("members", "list"))["list"].alias("anchor"),
        )
    )
    block_bytes = _block_bytes(entries.sparkSession)
    min_blocks = -(-nodes.select(zeroifnull(F.sum("weight"))).first()[0] // block_bytes)
    anchor_loads = nodes.groupBy("anchor").agg(
        (F.sum("weight") / block_bytes).alias("load")
    )
    skewed_anchors = broadcast_if_small(
        anchor_loads.where("load > 1 / 4"), 4 * min_blocks
    )
    # Skewed anchors get dedicated blocks with negative IDs. The remaining anchors share blocks.
    dedicated_block = xxhash64(
        "anchor", pmod(xxhash64("node"), ceil("load"))
    ).bitwiseOR(-1 << 63)
    num_shared = max(min_blocks, shuffle_partitions(entries.sparkSession))
    block = when(isnull("load"), pmod(xxhash64("anchor"), lit(num_shared))).otherwise(
        dedicated_block
    )
    return stage(
        lookup(nodes, skewed_anchors, ["anchor"])
        .withColumn("block", block)
        .drop("anchor", "load")
    )


def explode_entries(nodes: DataFrame) -> DataFrame:
    """Explode the output of `assign_blocks` into one row per entry."""
    return nodes.select("node", "weight", "block", inline("entries"))


def plan_block_probes(entries: DataFrame) -> DataFrame:
    """Stage the probes for the output of `explode_entries`: ``node``, ``weight``, ``target`` block.

    Only entries flagged ``travels`` probe other blocks. If two blocks have all their entries in a
    list flagged, the block with the higher ID probes the other, so each pair is compared once.
    """
    block_stats = entries.groupBy("list", "block").agg(
        *_size_bound_aggregates(),
        bool_or("travels").alias("some"),
        bool_and("travels").alias("all")
    )
    targets = block_stats.withColumnRenamed("block", "target").drop("some")
    block_pairs = lookup(
        block_stats.where("some").select("list", "block"), targets, ["list"], "inner"
    )
    block_pairs = block_pairs.where("target < block OR (target > block AND NOT all)")
    # The join has a small input but a high fan-out, so its partitions must not be coalesced.
    num_partitions = shuffle_partitions(entries.sparkSession)
    return stage(
        entries.where("travels")
        .repartition(num_partitions, "list", "block")
        .join(block_pairs, ["list", "block"])
        .where("least_size <= reach AND size <= most_reach")
        .select("node", "weight", "target")
        .distinct()
    )


def compare_in_tiles(
    nodes: DataFrame,
    values: DataFrame,
    probes: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    at_home: bool = True,
) -> DataFrame:
    """Apply `compare` to each tile. If `at_home` is set, also compare each block with itself once.

    `probes` has the schema returned by `plan_block_probes`. A tile has the columns of `nodes` and
    `values`, joined on ``node``, plus the flags ``is_resident`` and ``is_visitor``.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        with thrifty_memory():
            return compare(tile.combine_chunks().to_batches()[0])

    spark = nodes.sparkSession
    num_parts = ceil(F.sum("weight") / _block_bytes(spark)).alias("parts")
    probed_blocks = stage(probes.groupBy("target").agg(num_parts))
    num_blocks, num_tiles = probed_blocks.select(
        count("*"), zeroifnull(F.sum("parts"))
    ).first()
    probed_blocks = broadcast_if_small(probed_blocks, num_blocks)

    probe_rows = lookup(probes, probed_blocks, ["target"], "inner").selectExpr(
        "node",
        "target",
        "pmod(xxhash64(target, node), parts) AS part",
        "TRUE AS is_visitor",
    )
    block_rows = nodes.selectExpr("node", "block AS target")
    block_rows = lookup(
        block_rows, probed_blocks, ["target"], "left" if at_home else "inner"
    )
    replicated = explode_range(
        block_rows, "part", lit(0).cast("long"), zeroifnull(col("parts") - 1)
    )
    replicated = replicated.select(
        "node", "target", "part", (col("part") == 0) & lit(at_home)
    )
    return (
        probe_rows.union(replicated)
        .join(nodes.join(values, "node"), "node")
        .withColumn("is_resident", col("block") == col("target"))
        .repartition(
            max(shuffle_partitions(spark), num_tiles // TILES_PER_TASK),
            "target",
            "part",
        )
        .groupBy("target", "part")
        .applyInArrow(compare_tile, schema)
    )


def _size_bound_aggregates() -> list:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
