"""Build an inverted index, dropping single-owner posting lists (the vast majority).

Postings are shuffled as packed arrays, one per slice and bucket. Only postings whose key has
multiple owners are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridhaul.llm.frames import Batches, map_batches, shuffle_partitions
from gridhaul.llm.kernels.arrays import Ragged, mix64, run_starts, binary_to_ragged

POSTINGS_PER_BUCKET = 1_000_000
POSTING_DTYPE = np.dtype([("key", "<i8"), ("owner", "<i8"), ("is_shared", "?")])

PostingsExtractor = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]


def shared_postings(
    df: DataFrame, extract_postings: PostingsExtractor, estimated_count: int
) -> DataFrame:
    """Return ``key`` and ``owner`` for keys with multiple owners; the result may contain duplicates.

    `extract_postings` converts a task's batches into arrays of 64-bit keys and owners, about
    `estimated_count` postings overall. If a key is already shared within one array, only one posting
    goes to the key's bucket. The rest are salted by owner so that hot keys do not cause skew.
    """
    num_buckets = max(
        shuffle_partitions(df.sparkSession), -(-estimated_count // POSTINGS_PER_BUCKET)
    )

    def partition_postings(batches: Batches) -> Batches:
        for keys, owners in extract_postings(batches):
            postings = np.zeros(len(keys), POSTING_DTYPE)
            postings["key"], postings["owner"] = keys.view(np.int64), owners.view(
                np.int64
            )
            postings = _mark_shared_postings(postings)
            partition_keys = np.where(
                run_starts(postings["key"]),
                postings["key"],
                postings["key"] + postings["owner"],
            )
            bucket_ids = (
                mix64(partition_keys.view(np.uint64)) % np.uint64(num_buckets)
            ).astype(np.int32)
            order = np.argsort(bucket_ids)
            starts = np.flatnonzero(run_starts(bucket_ids[order]))
            packed_postings = Ragged(
                postings.take(order), np.append(starts, len(postings))
            ).to_binary()
            yield pa.record_batch(
                {"bucket": bucket_ids[order][starts], "parcel": packed_postings}
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        postings = _mark_shared_postings(
            binary_to_ragged(bucket["parcel"].combine_chunks(), POSTING_DTYPE).values
        )
        return pa.table(
            {name: postings[name][postings["is_shared"]] for name in ("key", "owner")}
        )

    packed_postings = map_batches(df, partition_postings, "bucket int, parcel binary")
    by_bucket = packed_postings.repartitionById(num_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(filter_shared, "key long, owner long")


def _mark_shared_postings(postings: np.ndarray) -> np.ndarray:
    """Sort postings by key, flag shared keys, and deduplicate unshared keys to one posting each."""
    postings = postings.take(np.argsort(np.ascontiguousarray(postings["key"])))
    is_first = run_starts(postings["key"])
    key_indices = np.cumsum(is_first) - 1
    is_shared = np.zeros(len(postings), bool)
    is_shared[
        key_indices[postings["is_shared"] | (run_starts(postings["owner"]) & ~is_first)]
    ] = True
    postings["is_shared"] = is_shared[key_indices]
    return postings.compress(is_first | postings["is_shared"])
