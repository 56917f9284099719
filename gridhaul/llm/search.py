"""Exact top-k inner product search: run MaxScore on each shard, then merge the results.

Neither side is broadcast, since both can be large. Vectors are partitioned into shards and queries
into blocks, both of bounded size, and each task searches one shard for one block. Each vector is
shuffled once per block and each query once per shard, so both are downcast to the narrowest
integer type that fits.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from gridhaul.llm.kernels.maxscore import search_shard
from gridhaul.operators.groups import explode_range
from gridhaul.workspace import stage

SHARD_ROWS, BLOCK_ROWS = 32_768, 32_768
# Partitions hold fewer rows when vectors are high-dimensional or cores would otherwise be idle.
PART_COMPONENTS, LEAST_SHARD_ROWS = 4 << 20, 4096
MAX_TASKS = 1 << 16
# Integer types that components can be downcast to for the shuffle, with bit widths excluding sign.
INT_TYPE_BITS = {"tinyint": 7, "smallint": 15, "int": 31}
SCORE_LIMITS = np.iinfo(np.int64)
# Scores that overflow int64 are clamped, and `excess` holds the sign of the overflow.
HIT_COLUMNS = ["query_id", "vec_id", "score", "excess"]


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` for each component, or null where ``x`` is not finite.

    Results are doubles, which represent them exactly even beyond the 64-bit integer range.
    """

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        floored = when(
            F.abs(scaled) < 2.0**53, floor(scaled).cast("double")
        ).otherwise(scaled)
        return when(F.abs(value) < math.inf, floored)

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top `k` vectors.

    Both inputs need ``vec_id`` and a ``vector`` of whole numbers of any magnitude, as integers or
    doubles; other columns are ignored. Self-matches are excluded by id, ties go to the smaller id,
    and a query with fewer than `k` candidates returns them all. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Rows with a null id, vector or
    component are dropped.

    All scores are exact. Overflow fails the job only if a returned score exceeds 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    hits = _top_k_per_shard(
        k, _stage_vectors(queries), _stage_vectors(vectors), shard_rows, block_rows
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("excess"), desc("score"), "vec_id"
    )
    overflow_message = "format_string('the score of %d for query %d exceeds 64 bits', vec_id, query_id)"
    score_expr = f"IF(excess = 0, score, raise_error({overflow_message})) AS score"
    ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.selectExpr("query_id", "rank", "vec_id", score_expr)


class _StagedVectors(NamedTuple):
    """Staged vectors with their row count and maximum dimension."""

    rows: DataFrame
    size: int
    width: int

    def parts(self, rows_per_partition: int) -> int:
        return max(
            1,
            -(-self.size // rows_per_partition),
            -(-self.size * self.width // PART_COMPONENTS),
        )


def _stage_vectors(df: DataFrame) -> _StagedVectors:
    """Stage valid, deduplicated vectors and downcast them to the narrowest type that fits."""
    valid_vectors = stage(
        df.selectExpr("bigint(vec_id) AS vec_id", "vector")
        .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    stat_exprs = (
        "count(*)",
        "max(size(vector))",
        "min(array_min(vector))",
        "max(array_max(vector))",
    )
    num_rows, max_dim, min_value, max_value = (
        stat or 0 for stat in valid_vectors.selectExpr(*stat_exprs).first()
    )
    for type_name, bits in INT_TYPE_BITS.items():
        if -(1 << bits) <= min_value and max_value < 1 << bits:
            valid_vectors = valid_vectors.withColumn(
                "vector", col("vector").cast(f"array<{type_name}>")
            )
            break
    return _StagedVectors(valid_vectors, num_rows, max_dim)


def _top_k_per_shard(
    k: int,
    queries: _StagedVectors,
    vectors: _StagedVectors,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return the top `k` hits in each shard for every query.

    A cell (one shard paired with one block) is small but compute-heavy. Cells are therefore
    partitioned explicitly by id, since adaptive query execution would coalesce them by size.
    """
    num_cores = vectors.rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = queries.parts(block_rows)
    num_shards = max(
        vectors.parts(shard_rows),
        min(vectors.parts(LEAST_SHARD_ROWS), num_cores // num_blocks),
    )

    def group_by_cell(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        assigned = df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions))
        )
        replicated = explode_range(assigned, replica_col, lit(0), lit(num_replicas - 1))
        keyed = replicated.selectExpr(
            "vec_id", "vector", f"int(block * {num_shards}L + shard) AS cell"
        )
        return keyed.repartitionById(
            min(num_shards * num_blocks, MAX_TASKS), "cell"
        ).groupBy("cell")

    return (
        group_by_cell(queries.rows, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_cell(vectors.rows, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            partial(_search, k), ", ".join(f"{name} long" for name in HIT_COLUMNS)
        )
    )


def _search(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    if not len(queries) or not len(vectors):
        return pa.table(dict.fromkeys(HIT_COLUMNS, np.empty(0, np.int64)))
    vectors = vectors.sort_by("vec_id")
    arrays = [table["vector"].combine_chunks() for table in (queries, vectors)]
    max_dim = max(array.value_lengths().to_numpy().max(initial=1) for array in arrays)
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    hits = search_shard(
        query_ids,
        _to_matrix(arrays[0], max_dim),
        vector_ids,
        _to_matrix(arrays[1], max_dim),
        k,
    )
    scores = hits.scores
    overflow_signs = np.zeros(len(hits.scores), np.int64)
    if scores.dtype == object:
        scores = np.clip(hits.scores, SCORE_LIMITS.min, SCORE_LIMITS.max)
        overflow_signs[:] = np.sign(hits.scores - scores)
    columns = [
        query_ids[hits.queries],
        vector_ids[hits.vectors],
        scores.astype(np.int64),
        overflow_signs,
    ]
    return pa.table(columns, HIT_COLUMNS)


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded int64 matrix, falling back to Python ints for large values."""
    values = list_array.flatten().to_numpy()
    fits_int64 = np.abs(values, dtype=float).max(initial=0) < 2.0**62
    matrix = np.zeros((len(list_array), width), np.int64 if fits_int64 else object)
    is_present = np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
    matrix[is_present] = (
        values if fits_int64 else np.array(list(map(int, values.tolist())), object)
    )
    return matrix
