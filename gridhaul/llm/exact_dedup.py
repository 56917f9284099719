"""Exact deduplication with deterministic block IDs, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted and ranked to give each distinct block a
unique integer ID. Adjacent IDs are then paired and the pairs ranked in the same way, halving each
document until a single pair represents it. Hashes are used only for partitioning, never for
equality, so different texts cannot get the same content ID.

The text is shuffled once. Each subsequent level shuffles only a few integers per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gridhaul.llm.frames import (
    DOCUMENT_KEY,
    ascii_lower,
    join_documents,
    filter_kept_documents,
    select_keyed_texts,
)
from gridhaul.operators.groups import lookup, union_all
from gridhaul.workspace import stage

BLOCK_BYTES = 1024
# Number of hash buckets used for sorting. An ID encodes a bucket and a rank within it.
NUM_BUCKETS = 1 << 24
# Blocks that make up FREQUENT_SHARE of a sample are salted across SALTS buckets to avoid skew.
# Sampling only affects partitioning; every block of every row still gets an ID.
FREQUENT_SHARE = 1e-4
SAMPLE_SHARE = 1 / 16
SALTS = 1 << 10


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are compared after ASCII lowercasing, with null treated as empty. Each duplicate group
    keeps its largest ``doc_id``; a null ID is kept only if the group has no other. Repeated rows
    all count towards ``group_size`` and get the same result. Existing columns with these names are
    overwritten.
    """
    return join_documents(docs, _resolve_duplicates(docs, block_bytes).drop("repeats"))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one row per `mark_exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(docs, _resolve_duplicates(docs, block_bytes))


def assign_content_ids(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return one row per document key with its count (``repeats``) and content ID (``identity``).

    Only exact duplicates share a content ID.
    """
    sampled_blocks = _blocks(
        select_keyed_texts(docs.sample(SAMPLE_SHARE, seed=0)), block_bytes
    )
    hot_hashes = sampled_blocks.freqItems(["route"], FREQUENT_SHARE).first()[0]
    block_ids = _assign_block_ids(
        _blocks(select_keyed_texts(docs), block_bytes), hot_hashes, buckets
    )
    levels = [stage(_pair_adjacent_ids(block_ids))]
    max_position = levels[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_position.bit_length()):
        levels.append(
            stage(
                _pair_adjacent_ids(
                    _assign_pair_ids(levels[-1].where("last > 0"), buckets)
                )
            )
        )
    return union_all(
        pairs.where("last = 0").select(
            *DOCUMENT_KEY,
            "repeats",
            struct(lit(level).alias("level"), "left", "right").alias("identity"),
        )
        for level, pairs in enumerate(levels)
    )


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = assign_content_ids(docs, block_bytes)
    doc_key = struct(*DOCUMENT_KEY)
    groups = content_ids.groupBy("identity").agg(
        F.max(doc_key).alias("winner"), F.sum("repeats").alias("group_size")
    )
    return lookup(content_ids, groups, ["identity"], "inner").select(
        *DOCUMENT_KEY,
        "repeats",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (doc_key == col("winner")).alias("kept"),
    )


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks, each with its ``position`` and the text's ``last`` position.

    Empty text produces a single block.
    """
    last_position = f"greatest(length(bytes) - 1, 0) div {block_bytes}"
    return (
        texts.select(
            *DOCUMENT_KEY, ascii_lower(col("text")).cast("binary").alias("bytes")
        )
        .selectExpr("*", f"explode(sequence(0, {last_position})) AS position")
        .selectExpr(
            *DOCUMENT_KEY,
            "position",
            f"{last_position} AS last",
            f"substring(bytes, int(position * {block_bytes} + 1), {block_bytes}) AS block",
        )
        .withColumn("route", xxhash64("block"))
    )


def _assign_block_ids(
    blocks: DataFrame, hot_hashes: Sequence[int], buckets: int
) -> DataFrame:
    """Assign block IDs within sorted buckets, avoiding a join back to the text.

    A frequent block initially gets one ID per salt. One representative is kept for each ID, and
    this small set is compared to select the smallest as the canonical ID.
    """
    is_hot = expr(
        f"route IN ({', '.join(f'{block_hash}L' for block_hash in [0, *hot_hashes])})"
    )
    salt = when(is_hot, spark_partition_id() % SALTS).otherwise(0)
    window = Window.partitionBy("bucket").orderBy("block")
    is_representative = is_hot & (F.rank().over(window) == row_number().over(window))
    block_ids = stage(
        blocks.withColumn("bucket", pmod("route", lit(buckets)) * SALTS + salt).select(
            *DOCUMENT_KEY,
            "position",
            "last",
            _bucketed_rank_id(buckets * SALTS, "block"),
            when(is_representative, col("block")).alias("specimen"),
        )
    )
    canonical_ids = block_ids.where("specimen IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("specimen")).alias("settled")
    )
    return block_ids.join(canonical_ids, "name", "left").selectExpr(
        *DOCUMENT_KEY,
        "position",
        "last",
        "coalesce(settled, name) AS name",
        "1L AS repeats",
    )


def _assign_pair_ids(pairs: DataFrame, buckets: int) -> DataFrame:
    """Rank only distinct pairs, then attach their IDs with a join whose skew Spark can handle."""
    join_keys = ["left", "right"]
    pair_ids = (
        pairs.select(*join_keys)
        .distinct()
        .withColumn("bucket", pmod(xxhash64(*join_keys), lit(buckets)))
        .select(*join_keys, _bucketed_rank_id(buckets, *join_keys))
    )
    return lookup(pairs, pair_ids, join_keys, "inner").drop(*join_keys)


def _bucketed_rank_id(buckets: int, *order_cols: str) -> Column:
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy(*order_cols))
    return (rank.cast("long") * buckets + col("bucket")).alias("name")


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs as ``left`` and ``right``. A trailing unpaired ID has a null ``right``."""
    is_left = col("position") % 2 == 0
    pair_positions = (
        expr(f"{col_name} div 2").alias(col_name) for col_name in ("position", "last")
    )
    return ids_df.groupBy(*DOCUMENT_KEY, *pair_positions).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
        F.sum(when(is_left, col("repeats"))).alias("repeats"),
    )
