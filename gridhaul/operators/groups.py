"""Skew-aware group operators that stay distributed when one group dominates a table.

A window or a grouped function processes a whole group in one task. That is the cheapest plan for
nearly all workflows, but does not scale to a campaign that holds a third of the rows. These
operators count the rows per group first and route the skewed (*heavy*) groups through a second,
equally exact path that distributes them across the cluster.
"""

import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from gridhaul.functions.clock import int_div
from gridhaul.workspace import stage

MAX_GROUP_ROWS_SETTING = "spark.gridhaul.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
# Above this many heavy groups, skip the IN-list filter and route all rows through the heavy path.
MAX_LISTED_GROUPS = 10_000
RANGE_CHUNK = 10_000
# Target row count for tasks that sort several times, so that their rows stay in memory.
ROWS_PER_TASK = 250_000
RANGE_CHUNK_SIZE = 50_000

Transformation = Callable[[DataFrame], DataFrame]
Order = Sequence[Column | str]

# Skewed key hashes for each DataFrame still in use, with a lock that guards computing them.
_skewed_key_cache: WeakKeyDictionary = WeakKeyDictionary()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may hold at once."""
    limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    if limit < 1:
        raise ValueError(f"{MAX_GROUP_ROWS_SETTING} must be positive, not {limit}")
    return limit


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    light: Transformation,
    heavy: Transformation,
    sizing: DataFrame | None = None,
    limit: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Apply `light` to groups of at most `limit` rows and `heavy` to the others.

    Pass `sizing` to be counted instead of `rows` when `rows` is expensive to compute. It must have
    the first key column or all of them, and at least as many rows per key as any matching group.
    Its counts are shared by all operators: if no workflow is heavy, a single count also rules out
    skew in its jobs and links.

    Groups are identified by key hash, so a collision only routes an extra group through the heavy
    path. When both paths are used, each reads `rows`. Set `costly` if `rows` is more than a plain
    scan, so that it is staged once for both.
    """
    limit = limit or get_max_group_rows(rows.sparkSession)
    if sizing is None:
        sizing = rows
    elif not _find_skewed_key_hashes(sizing, keys[:1], limit):
        return light(rows)
    elif not set(keys) <= set(sizing.columns):
        return apply_by_group_size(
            stage(rows) if costly else rows, keys, light, heavy, limit=limit
        )
    if not (skewed_hashes := _find_skewed_key_hashes(sizing, keys, limit)):
        return light(rows)
    rows = stage(rows) if costly else rows
    if len(skewed_hashes) > MAX_LISTED_GROUPS:
        return heavy(rows)
    is_heavy = _key_hash_in(keys, skewed_hashes)
    return light(rows.where(~is_heavy)).unionByName(heavy(rows.where(is_heavy)))


def apply_by_cogroup_size(
    tables: Sequence[DataFrame],
    key: str,
    light: Callable[..., DataFrame],
    heavy: Callable[..., DataFrame],
) -> DataFrame:
    """Like `apply_by_group_size`, but groups span `tables`; each path gets its subset of each."""
    all_keys = union_all(df.select(key) for df in tables)
    if not (
        skewed_hashes := _find_skewed_key_hashes(
            all_keys, [key], get_max_group_rows(all_keys.sparkSession)
        )
    ):
        return light(*tables)
    if len(skewed_hashes) > MAX_LISTED_GROUPS:
        return heavy(*tables)
    is_heavy = _key_hash_in([key], skewed_hashes)
    light_result = light(*(df.where(~is_heavy) for df in tables))
    return light_result.unionByName(heavy(*(df.where(is_heavy) for df in tables)))


def union_and_colocate(
    tables: Sequence[DataFrame], key: str, sizing: DataFrame
) -> DataFrame:
    """Union `tables` and repartition by `key`, colocating each light group in one partition.

    Windows over subgroups then need no further shuffle. `sizing` should have roughly as many rows
    as the union. The partition count is set explicitly because adaptive query execution uses
    compressed size, which is a poor estimate of sort cost.
    """
    num_partitions = max(
        sizing.count() // ROWS_PER_TASK,
        sizing.sparkSession.sparkContext.defaultParallelism,
    )
    return union_all(tables).repartition(num_partitions, key)


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    return expr(f"xxhash64({', '.join(keys)}) IN ({hash_literals})")


def _find_skewed_key_hashes(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> list[int]:
    """Return the hashes of keys with more than `limit` rows, cached per DataFrame."""
    lock, cache = _skewed_key_cache.setdefault(rows, (threading.Lock(), {}))
    with lock:
        if (limit, *keys) not in cache:
            counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
            skewed_groups = (
                counts.where(f"count > {limit}")
                .orderBy("key_hash")
                .take(MAX_LISTED_GROUPS + 1)
            )
            cache[limit, *keys] = [group.key_hash for group in skewed_groups]
        return cache[limit, *keys]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group values from `table` to `rows` using null-safe equality on `keys`.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from
    a shuffle, which an aggregate on the same keys does not. Null-safe equality produces different
    join key expressions, which forces the join to use its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(join_condition), how)
    return joined.drop(*key_aliases.values())


def stage_distinct(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate and stage `rows`, recording this in the `key` column's metadata for `deduplicate`.

    Rows are partitioned by workflow and ranges of the numeric `key`. Without that locality they
    would compress poorly in every later shuffle, and map-side aggregation could not reduce them.
    """
    chunked = rows.withColumn("_run", expr(f"{key} div {RANGE_CHUNK_SIZE}"))
    deduplicated = chunked.repartition("workflow", "_run").distinct().drop("_run")
    return stage(deduplicated).withMetadata(key, {"has_copies": False})


def deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows, skipping the shuffle if they come from `stage_distinct`."""
    return (
        rows.distinct() if rows.schema[key].metadata.get("has_copies", True) else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column],
    sizing: DataFrame | None = None,
    drop_copies: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry of `sums`.

    `order` must be unique within a group. With `drop_copies`, duplicate rows are allowed and are
    dropped first, which needs no extra shuffle for light groups. See `apply_by_group_size` for
    `sizing` and `costly`.
    """

    def sum_in_window(df: DataFrame) -> DataFrame:
        df = deduplicate_in_window(df, keys, order) if drop_copies else df
        return totals_in_window(df, keys, order, sums)

    def sum_in_blocks(df: DataFrame) -> DataFrame:
        return totals_in_blocks(df.distinct() if drop_copies else df, keys, order, sums)

    return apply_by_group_size(
        rows, keys, sum_in_window, sum_in_blocks, sizing, costly=costly
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    sizing: DataFrame | None = None,
    drop_copies: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Add the 1-based row number within each group as column `name`; see `with_running_totals`."""
    return with_running_totals(
        rows, keys, order, {name: lit(1)}, sizing, drop_copies, costly
    )


def with_dense_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    sizing: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Add the 1-based dense rank by `order` within each group as column `name`."""

    def rank_in_window(df: DataFrame) -> DataFrame:
        rank = dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, rank.cast("bigint"))

    def rank_in_blocks(df: DataFrame) -> DataFrame:
        distinct_values = df.select(*keys, *order).distinct()
        ranks = totals_in_blocks(distinct_values, keys, order, {name: lit(1)})
        return lookup(df, ranks, [*keys, *order])

    return apply_by_group_size(
        rows, keys, rank_in_window, rank_in_blocks, sizing, costly=costly
    )


def deduplicate_in_window(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Keep one row per value of `order` in each group. Each group must fit in a single task."""
    previous = lag(struct(*order)).over(Window.partitionBy(*keys).orderBy(*order))
    flagged = rows.withColumn("_is_copy", previous.eqNullSafe(struct(*order)))
    return flagged.where("NOT _is_copy").drop("_is_copy")


def totals_in_window(
    rows: DataFrame, keys: Sequence[str], order: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add running totals using a window. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(value).over(window) for name, value in sums.items()}
    )


def totals_in_blocks(
    rows: DataFrame, keys: Sequence[str], order: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add running totals for groups of any size, using a distributed prefix sum.

    A distributed sort splits the rows into consecutive blocks of bounded size. Each block is summed
    independently, then offset by the totals of the preceding blocks. The blocks are staged because
    both steps must see the same block boundaries, even after a retry.
    """
    block_id = int_div(
        monotonically_increasing_id(), get_max_group_rows(rows.sparkSession)
    )
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    blocks = stage(sorted_rows.withColumn("_block", block_id))
    block_keys = [*keys, "_block"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_before_{name}" for name in sums}
    block_offsets = blocks.groupBy(*block_keys).agg(
        *(
            F.sum(F.sum(value)).over(preceding_window).alias(offset_cols[name])
            for name, value in sums.items()
        )
    )
    return (
        lookup(
            totals_in_window(blocks, block_keys, order, sums), block_offsets, block_keys
        )
        .withColumns(
            {
                name: col(name) + zeroifnull(offset)
                for name, offset in offset_cols.items()
            }
        )
        .drop("_block", *offset_cols.values())
    )


def sort_groups_within_partitions(
    rows: DataFrame, keys: Sequence[str], order: Order = ()
) -> DataFrame:
    """Sort each partition so that the rows of a group are contiguous and ordered by `order`.

    Sorting is fast when the 8-byte prefix of the sort key resolves comparisons. Names often share
    that prefix, so the key hash is used as the leading sort column.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    return hashed.sortWithinPartitions("_hash", *keys, *order).drop("_hash")


def explode_range(
    rows: DataFrame, name: str, start: Column, end: Column, step: int = 1
) -> DataFrame:
    """Explode each row over the range `start` to `end` (inclusive), with the value in column `name`.

    Rows with an empty or null range are dropped. The range is generated in chunks to avoid
    materialising a long range as a single array.
    """
    chunk_starts = sequence(start, greatest(start, end), lit(step * RANGE_CHUNK))
    chunk_start = col("_chunk")
    chunk_end = least(chunk_start + step * (RANGE_CHUNK - 1), end)
    return (
        rows.where(start <= end)
        .withColumn("_chunk", explode(chunk_starts))
        .withColumn(name, explode(sequence(chunk_start, chunk_end, lit(step))))
        .drop("_chunk")
    )
