"""Assign whole groups of rows to shards of nearly equal size using Karmarkar-Karp differencing.

A bounded number of the heaviest groups are balanced first. The rest are hash-partitioned into
bounded-size chunks. Each chunk starts from a proportional share of the heavy groups' shard loads,
so the chunks jointly fill the underloaded shards and no task processes more than a chunk at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64

from gridhaul.llm.frames import stage_with_row_ids, text_or_empty
from gridhaul.llm.kernels.differencing import partition_weights
from gridhaul.operators.groups import totals_in_blocks
from gridhaul.workspace import stage

GROUPS_PER_CHUNK = 30_000


def shard_documents(
    docs: DataFrame,
    num_shards: int = 16,
    with_text: bool = True,
    chunk_groups: int = GROUPS_PER_CHUNK,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, assigning identical texts to one shard.

    ``size`` is the text's UTF-8 byte length plus one for a separator; null text is treated as empty.
    Slots are zero-based within each shard and ordered by hash to spread duplicates. Duplicate rows
    and null ids get their own slots. Existing columns with these names are replaced. If `with_text`
    is false, the text is dropped to avoid shuffling it. A group larger than the average shard gets
    a dedicated shard, and other groups are balanced across the rest. The assignment order of
    equal-weight groups is unspecified.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    docs = docs.drop("size", "shard", "slot")
    row = struct("*") if with_text else struct("*").dropFields("text")
    # Hash collisions are harmless: the colliding texts just end up in the same shard.
    sized_docs = docs.select(
        row.alias("row"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        xxhash64(text_or_empty()).alias("group"),
    )
    sized_docs = stage_with_row_ids(sized_docs, "number")
    groups = sized_docs.groupBy("group").agg(F.sum("size").alias("weight"))
    sort_keys = sized_docs.select(
        "number", "group", xxhash64("row.doc_id", "group").alias("draw")
    )
    assignments = sort_keys.join(
        stage(balance_groups(groups, num_shards, chunk_groups)), "group"
    )
    running_counts = totals_in_blocks(
        assignments["number", "shard", "draw"],
        ["shard"],
        ["draw", "number"],
        {"slots": lit(1)},
    )
    placements = running_counts.select(
        "number", "shard", (col("slots") - 1).alias("slot")
    )
    return sized_docs.join(placements, "number").select(
        "row.*", "size", "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int = 16) -> None:
    """Write each shard to a new Parquet directory ``shard=<n>``; file names sort in slot order."""
    sort_cols = ["shard", "slot"]
    sharded = (
        shard_documents(docs, num_shards)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sharded.write.partitionBy("shard").parquet(path)


def balance_groups(
    groups: DataFrame, num_shards: int, chunk_groups: int = GROUPS_PER_CHUNK
) -> DataFrame:
    """Add ``shard`` to a table of distinct 64-bit ``group`` ids with positive ``weight`` values."""
    groups = stage(groups)
    num_groups, total_weight = groups.select(count("*"), F.sum("weight")).first()
    # At most `chunk_groups` groups can exceed this threshold.
    is_heavy = col("weight") > (
        total_weight // chunk_groups if num_groups > chunk_groups else 0
    )
    heavy_groups = stage(
        _balance_chunks(groups.where(is_heavy), lit(0), np.zeros(num_shards))
    )
    if num_groups <= chunk_groups:
        return heavy_groups
    loads = np.zeros(num_shards)
    for shard, load in heavy_groups.groupBy("shard").sum("weight").collect():
        loads[shard] = load
    chunk_id = pmod(xxhash64("group"), lit(-(-num_groups // chunk_groups)))
    return heavy_groups.union(
        _balance_chunks(
            groups.where(~is_heavy), chunk_id, loads / (total_weight - loads.sum())
        )
    )


def _balance_chunks(
    groups: DataFrame, chunk_id: Column, loads_per_byte: np.ndarray
) -> DataFrame:
    """Balance each chunk, rotating shards by chunk id so remainders do not accumulate in one shard."""

    def balance_chunk(chunk: pa.Table) -> pa.Table:
        chunk, rotation = chunk.sort_by("group"), chunk["chunk"][0].as_py()
        weights = chunk["weight"].to_pylist()
        assignments = partition_weights(
            weights, np.roll(loads_per_byte * sum(weights), -rotation).tolist()
        )
        shard_ids = pa.array((assignments + rotation) % len(loads_per_byte), pa.int32())
        return chunk.select(["group", "weight"]).append_column("shard", shard_ids)

    chunks = groups.select("group", "weight", chunk_id.alias("chunk")).groupBy("chunk")
    return chunks.applyInArrow(balance_chunk, "group long, weight long, shard int")
