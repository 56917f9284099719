"""DataFrame transformations shared by multiple operators."""

import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    translate,
    when,
    xxhash64,
)

from gridhaul.llm.kernels.arrays import SLICE_BYTES, slices, thrifty_memory
from gridhaul.operators.groups import lookup
from gridhaul.operators.membership import split_by_bloom_filter, bloom_filtered_lookup
from gridhaul.workspace import stage

MAX_BROADCAST_ROWS_SETTING = "spark.gridhaul.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

# Composite key that distinguishes documents even when IDs are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]

Batches = Iterator[pa.RecordBatch]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but include all `DOCUMENT_KEY` columns."""
    # Wrap the hash in its own generator, or Spark recomputes it for each row of a later generator.
    text_hash = explode(array(xxhash64("text")))
    return select_texts(docs).select("doc_id", text_hash.alias("text_hash"), "text")


def join_documents(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to `results`, which has one row per `DOCUMENT_KEY`.

    Non-key columns in `results` replace document columns with the same name.
    """
    docs = docs.drop(*(name for name in results.columns if name not in DOCUMENT_KEY))
    left_hash, right_id, right_hash = (
        unique_column_name(docs, name) for name in ("own", "id", "hash")
    )
    docs = docs.withColumn(left_hash, xxhash64(text_or_empty()))
    results = results.withColumnsRenamed({"doc_id": right_id, "text_hash": right_hash})
    condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_hash) == col(right_hash)
    )
    return docs.join(results, condition, how).drop(left_hash, right_id, right_hash)


def join_selective(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, semi or anti join against a narrow staged table that matches few rows of `df`.

    A small lookup table is broadcast. For a larger one, only a Bloom filter is broadcast, which
    keeps almost all unmatched rows out of the shuffle. If the filter is also too large, all rows
    are shuffled.
    """
    if _is_broadcastable(lookup_df):
        return lookup(df, broadcast(lookup_df), keys, how)
    return bloom_filtered_lookup(df, lookup_df, keys, how)


def join_documents_selective(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run `join_documents` with the broadcast or Bloom filter strategy of `join_selective`."""
    if _is_broadcastable(lookup_df):
        return join_documents(docs, broadcast(lookup_df), how)
    keys = [unique_column_name(docs, name) for name in DOCUMENT_KEY]
    key_exprs = col("doc_id").cast("long"), xxhash64(text_or_empty())
    bloom_split = split_by_bloom_filter(
        docs.withColumns(dict(zip(keys, key_exprs))),
        lookup_df[DOCUMENT_KEY].toDF(*keys),
        keys,
    )
    if not bloom_split:
        return join_documents(docs, lookup_df, how)
    joined = join_documents(bloom_split.passed.drop(*keys), lookup_df, how)
    return (
        joined.union(bloom_split.stopped.drop(*keys)) if how == "left_anti" else joined
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs` for each key flagged as ``kept``.

    `decisions` has one row per `DOCUMENT_KEY`, with that key's row count in ``repeats``.
    """
    affected_keys = stage(
        decisions.where("NOT kept OR repeats > 1").select(*DOCUMENT_KEY, "kept")
    )
    unique_docs = join_documents_selective(
        docs, affected_keys.drop("kept"), "left_anti"
    )
    duplicate_keys = affected_keys.where("kept").drop("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    text_col = unique_column_name(docs, "text")
    duplicates = join_documents_selective(docs, duplicate_keys, "left_semi")
    deduped = duplicates.withColumn(text_col, text_or_empty()).dropDuplicates(
        ["doc_id", text_col]
    )
    return unique_docs.union(deduped.drop(text_col))


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow staged table if it is small enough, avoiding a shuffle."""
    return broadcast(df) if _is_broadcastable(df, row_count) else df


def _is_broadcastable(df: DataFrame, row_count: int | None = None) -> bool:
    return (df.count() if row_count is None else row_count) <= max_broadcast_rows(
        df.sparkSession
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def stage_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Stage `df` with unique row IDs that are stable across retries once written."""
    return stage(df.withColumn(id_col, monotonically_increasing_id()))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    columns: Sequence[str] = ("text",),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel`, which returns a column dict, to about `limit` bytes of `columns` per call."""

    def apply_kernel(batches: Batches) -> Batches:
        for batch in slices(batches, columns, limit):
            yield pa.RecordBatch.from_pydict(kernel(batch))

    return map_batches(df, apply_kernel, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `DataFrame.mapInArrow` with memory handling tuned for many large, short-lived arrays."""

    def run(batches: Batches) -> Batches:
        with thrifty_memory():
            yield from func(batches)

    return df.mapInArrow(run, schema)
