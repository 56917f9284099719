"""Pack documents into fixed-length training sequences using bound-certified repacking.

Pieces are hash-partitioned into bounded-size partitions, each packed with best-fit decreasing.
A partition whose sequence count equals its lower bound is certified optimal and never repacked.
In the remaining partitions, underfilled sequences are reshuffled and their pieces are packed
again. A new packing is accepted only if it uses no more sequences than the previous one, so the
total never increases.

The packing rounds use only lengths. Token ids are shuffled once, in the final join to placements.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from gridhaul.llm.frames import (
    unique_column_name,
    map_slices,
    stage_with_row_ids,
    select_texts,
)
from gridhaul.llm.kernels.arrays import Ragged, lengths_to_offsets
from gridhaul.llm.kernels.bins import best_fit_decreasing, lower_bound
from gridhaul.llm.kernels.tokenizer import Tokenizer
from gridhaul.operators.groups import union_all
from gridhaul.workspace import stage

PIECES_PER_PARTITION = 100_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = (
    "item long, tie long, length long, part long, bin long, offset long, filled long,"
    " certified boolean"
)


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Split documents with `split_documents` and assign the pieces to sequences with `pack_pieces`."""
    return pack_pieces(
        split_documents(docs, tokenizer, capacity, eos_token_id), capacity
    )


def split_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. Only a document's
    first piece can be shorter than `capacity`. A null or empty text yields one piece containing
    `eos_token_id`. Duplicate rows and null ids are processed normally; other columns are dropped.
    """

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids = tokenizer.encode(batch["text"])
        doc_lengths = token_ids.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_token_id)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Ragged(ids_with_eos, lengths_to_offsets(lengths)).to_binary(),
        }

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_slices(texts, split_batch, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to rows with ``doc_id`` and ``length``.

    Pieces in a sequence are contiguous from offset 0. ``certified`` means the partition that
    produced the sequence provably used the minimum number of sequences. Repacking stops early when
    a round brings no improvement. Every row is placed, including duplicates; ties in length are
    broken by a hash of ``doc_id``. The job fails if a length is null or outside 1 to `capacity`.
    """
    pieces = pieces.drop("sequence_id", "offset", "certified")
    row_id_col = unique_column_name(pieces, "item")
    pieces = stage_with_row_ids(pieces, row_id_col)
    pending = pieces.selectExpr(
        f"{row_id_col} AS item",
        "xxhash64(doc_id) AS tie",
        "bigint(length) AS length",
        f"-1 - {row_id_col} AS sequence_id",
    )
    completed = []
    num_pieces = num_input_sequences = pieces.count()
    for round_index in range(max_repack_rounds + 1):
        num_partitions = max(1, -(-num_pieces // pieces_per_partition))
        partition_hash = xxhash64("sequence_id", lit(round_index))
        packed = _repack_partitions(
            pending.withColumn("part", pmod(partition_hash, lit(num_partitions))),
            capacity,
        )
        sequence_id = (col("bin") * num_partitions + col("part")) * (
            max_repack_rounds + 1
        ) + round_index
        packed = stage(packed.withColumn("sequence_id", sequence_id))
        is_open = ~col("certified") & (col("filled") < capacity)
        num_sequences, num_open_sequences, num_pieces = _packing_stats(packed, is_open)
        if (
            num_partitions == 1
            or round_index == max_repack_rounds
            or num_sequences == num_input_sequences
            or not num_pieces
        ):
            completed.append(packed)
            break
        completed.append(packed.where(~is_open))
        pending = packed.where(is_open).select(*pending.columns)
        num_input_sequences = num_open_sequences
    placements = union_all(completed).selectExpr(
        f"item AS {row_id_col}", "sequence_id", "offset", "certified"
    )
    return pieces.join(placements, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def sequence_count_lower_bound(pieces: DataFrame, capacity: int = 2048) -> int:
    """Compute a corpus-wide lower bound from a length histogram of at most `capacity` rows."""
    histogram = pieces.groupBy("length").count().toArrow()
    return lower_bound(
        histogram["length"].to_numpy(), histogram["count"].to_numpy(), capacity
    )


def _packing_stats(packed: DataFrame, is_open: Column) -> tuple[int, int, int]:
    """Count all sequences, open sequences, and pieces in open sequences."""
    is_first = col("offset") == 0
    return tuple(
        packed.select(*map(count_if, (is_first, is_first & is_open, is_open))).first()
    )


def _repack_partitions(partitioned: DataFrame, capacity: int) -> DataFrame:
    """Repack each partition, keeping the previous packing if it uses fewer sequences."""

    def repack(items: pa.Table) -> pa.Table:
        items = items.sort_by([("tie", "ascending"), ("item", "ascending")])
        lengths = items["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        bins, offsets = best_fit_decreasing(lengths, capacity)
        _, previous_bins = np.unique(
            items["sequence_id"].to_numpy(), return_inverse=True
        )
        if previous_bins.max() < bins.max():
            bins = previous_bins
            order = np.argsort(previous_bins, kind="stable")
            bin_starts = lengths_to_offsets(np.bincount(bins, lengths))
            offsets[order] = (
                lengths_to_offsets(lengths[order])[:-1] - bin_starts[bins[order]]
            )
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
        return pa.table(
            {name: items[name] for name in ("item", "tie", "length", "part")}
            | {"bin": bins, "offset": offsets, "filled": bin_loads[bins]}
            | {"certified": np.full(len(items), len(bin_loads) == bound)}
        )

    return partitioned.groupBy("part").applyInArrow(repack, PLACEMENT_SCHEMA)
