"""Prefilter wide rows by a set of keys before expensive operations, without shuffling them.

The keys are stored as a blocked Bloom filter in a regular DataFrame: a key's hash selects one row
and sets one bit in each of that row's words. The filter is sized from the key count, so the false
positive rate is about 0.1% regardless of the number of keys.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from gridhaul.operators.groups import lookup, union_all

MAX_FILTER_BYTES_SETTING = "spark.gridhaul.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 64 << 20
BYTES_PER_KEY = 2
WORDS_PER_BLOCK = 8
BYTES_PER_BLOCK = 8 * WORDS_PER_BLOCK
# Empty blocks are not stored, so this minimum costs nothing and makes small filters nearly exact.
MIN_BLOCKS = 256
# Per-row overhead of a broadcast table, excluding its values.
ROW_BYTES = 64


class BloomFilterSplit(NamedTuple):
    """Rows split by a Bloom filter: possible matches (`passed`) and non-matches (`stopped`)."""

    passed: DataFrame
    stopped: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit | None:
    """Split `df` with a Bloom filter built from `keys_df`, which is read twice. Null keys match.

    Return None if the filter would exceed the session's size limit for broadcast filters.
    """
    num_blocks = max(MIN_BLOCKS, -(-keys_df.count() * BYTES_PER_KEY // BYTES_PER_BLOCK))
    if num_blocks * BYTES_PER_BLOCK > _get_max_filter_bytes(df):
        return None

    prefix = _unused_column_prefix(df)
    block_col = f"{prefix}block"
    bits_col = f"{prefix}bits"
    filter_block_col = f"{prefix}filled"
    hashes = {
        block_col: pmod(xxhash64(*keys), lit(num_blocks)),
        bits_col: xxhash64(lit(0), *keys),
    }
    word_masks = {
        f"{prefix}word_{i}": _bit_mask(bits_col, i) for i in range(WORDS_PER_BLOCK)
    }
    bloom_filter = (
        _cast_keys_to_match(df, keys_df, keys)
        .withColumns(hashes)
        .groupBy(col(block_col).alias(filter_block_col))
        .agg(*(bit_or(mask).alias(word) for word, mask in word_masks.items()))
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in word_masks.items())
    might_contain = reduce(and_, bit_checks, col(block_col) == col(filter_block_col))

    def probe_filter(how: str) -> DataFrame:
        return (
            df.withColumns(hashes)
            .join(broadcast(bloom_filter), might_contain, how)
            .drop(*hashes)
        )

    return BloomFilterSplit(probe_filter("left_semi"), probe_filter("left_anti"))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are in `keys_df`, plus a few false positives. Null keys match.

    If there are too many keys for `split_by_bloom_filter`, fall back to an exact semi join, which
    shuffles the rows.
    """
    if split := split_by_bloom_filter(df, keys_df, keys):
        return split.passed
    return lookup(
        df, _cast_keys_to_match(df, keys_df, keys).distinct(), keys, "left_semi"
    )


def bloom_filtered_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an exact `lookup` in a staged table, shuffling only rows that pass its Bloom filter."""
    split = split_by_bloom_filter(df, lookup_df, keys)
    joined = lookup(split.passed if split else df, lookup_df, keys, how)
    keeps_unmatched = how in ("left", "left_anti")
    return union_all([joined, split.stopped]) if split and keeps_unmatched else joined


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `lookup` for wide rows when few of them have a match in the staged `lookup_df`.

    Broadcast the table if its estimated size is within the filter size limit. Otherwise use
    `bloom_filtered_lookup`, which reads `df` twice if the join keeps unmatched rows.
    """
    size_df = lookup_df.select(
        F.sum(octet_length(concat_ws("", *lookup_df.columns)) + ROW_BYTES)
    )
    if (size_df.first()[0] or 0) <= _get_max_filter_bytes(df):
        return lookup(df, broadcast(lookup_df), keys, how)
    return bloom_filtered_lookup(df, lookup_df, keys, how)


def _get_max_filter_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_FILTER_BYTES_SETTING, str(DEFAULT_MAX_FILTER_BYTES)
        )
    )


def _cast_keys_to_match(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the key columns of `keys_df` to their types in `df`, since hashes depend on the type."""
    return keys_df.select(*(col(key).cast(df.schema[key].dataType) for key in keys))


def _unused_column_prefix(df: DataFrame) -> str:
    """Return a run of underscores that no column name in `df` starts with."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))


def _bit_mask(bits_col: str, word_index: int) -> Column:
    """Return a key's bit mask for one word of its block, chosen by six bits of its second hash."""
    return expr(f"shiftleft(1L, int(shiftright({bits_col}, {6 * word_index}) & 63))")
