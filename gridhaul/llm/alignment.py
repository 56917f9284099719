"""Align two tokenisations of a corpus to transfer labels, logits or embeddings between models.

Texts are encoded and aligned map-side. In each batch, two as-of merges keyed by text match every
token to the token from the other tokenizer that covers its start offset. Together they yield all
overlaps, and shared end offsets mark group boundaries. Only the distinct token ID pairs of each
text are then stored and counted.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    length,
    when,
    zeroifnull,
)

from gridhaul.llm.frames import (
    unique_column_name,
    map_slices,
    max_broadcast_rows,
    stage_with_row_ids,
    select_texts,
)
from gridhaul.llm.kernels.arrays import SLICE_BYTES, Ragged, lengths_to_offsets
from gridhaul.llm.kernels.pieces import PieceTokenizer
from gridhaul.llm.kernels.token_links import Encoder, align
from gridhaul.operators.groups import lookup
from gridhaul.workspace import stage

ID_PAIR = ["a_id", "b_id"]
LINK_SCORE_COLUMNS = ["n_best", "count_sum"]
ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " id_pairs array<struct<a_id: int, b_id: int, links: int>>"
)
TOKEN_SCHEMA_SUFFIX = (
    ", a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int>>"
)


def load_sentencepiece_tokenizer(
    file_name: str, tokenizer_dir: str | None = None
) -> PieceTokenizer:
    """Load a SentencePiece model on the driver, from ``$TOKENIZER_DIR`` by default."""
    return PieceTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def align_tokens(
    docs: DataFrame, encoder_a: Encoder, encoder_b: Encoder, with_tokens: bool = True
) -> DataFrame:
    """Return ``doc_id`` and the token alignment of each text, encoded with a leading space.

    A *link* is a pair of A and B tokens with overlapping byte ranges. A *group* is the span between
    consecutive token boundaries shared by both encoders. ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` hold the token, group and link counts. ``groups`` lists token IDs in the format
    ``a1,a2|b1;a3|b2,b3``, and ``id_pairs`` holds each distinct linked (``a_id``, ``b_id``) pair
    with its ``links`` count. `with_tokens` adds ``a_ids``, ``b_ids`` and ``links``, whose ``a``
    and ``b`` fields are 0-based indices into those arrays.

    Text that is null, empty or not encoded losslessly by both encoders yields zero counts and empty
    values. Special token strings are treated as plain text, text is never truncated, and invalid
    UTF-8 is replaced with U+FFFD. Duplicate rows and null IDs are aligned normally, other columns
    are dropped, and empty input produces no rows.
    """

    def align_batch(batch: pa.RecordBatch) -> dict:
        alignment = align(batch["text"], encoder_a, encoder_b)
        n_a = alignment.a.ids.lengths
        n_b = alignment.b.ids.lengths
        n_groups = alignment.group_counts()
        n_links = n_a + n_b - n_groups
        links = alignment.links()
        columns = {
            "doc_id": batch["doc_id"],
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
        }
        columns |= {"n_links": n_links, "groups": alignment.group_texts()}
        columns["id_pairs"] = alignment.id_pairs(*links)
        if with_tokens:
            offsets = (
                np.repeat(encoding.ids.offsets[:-1], n_links) for encoding in alignment
            )
            positions = [
                (indices - offset).astype(np.int32)
                for indices, offset in zip(links, offsets)
            ]
            columns |= {
                "a_ids": alignment.a.ids.to_lists(),
                "b_ids": alignment.b.ids.to_lists(),
            }
            link_structs = pa.StructArray.from_arrays(positions, ["a", "b"])
            columns["links"] = Ragged(
                link_structs, lengths_to_offsets(n_links)
            ).to_lists()
        return columns

    prefixed_text = expr("IF(text = '', '', ' ' || make_valid_utf8(text))")
    texts = select_texts(docs).withColumn("text", prefixed_text)
    return map_slices(
        texts,
        align_batch,
        ALIGNMENT_SCHEMA + TOKEN_SCHEMA_SUFFIX * with_tokens,
        limit=SLICE_BYTES // 2,
    )


def count_id_pairs(alignments: DataFrame) -> DataFrame:
    """Compute the document frequency (``documents``) of each linked (``a_id``, ``b_id``) pair.

    ``is_best`` flags the most frequent pairs for each ``a_id``, including ties. These pairs form a
    translation table from one vocabulary to the other.
    """
    grouped_pairs = alignments.select(inline("id_pairs")).groupBy(*ID_PAIR)
    pair_counts = stage(grouped_pairs.agg(count("*").alias("documents")))
    max_counts = pair_counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    return lookup(pair_counts, max_counts, ["a_id"], "inner").selectExpr(
        *pair_counts.columns, "documents = highest AS is_best"
    )


def score_links(alignments: DataFrame) -> DataFrame:
    """Score each row from `align_tokens` by the corpus-wide frequency of its links.

    ``n_best`` counts the links that `count_id_pairs` flags as best, and ``count_sum`` sums
    ``documents`` over all links. Both are 0 for rows without links and overwrite existing columns
    of the same name. Duplicate rows are counted separately. The most frequent pairs are broadcast,
    up to the session limit, so the shuffle join only handles rarer pairs and has no hot keys.
    """
    row_id_col = unique_column_name(alignments, "row")
    alignments = stage_with_row_ids(alignments.drop(*LINK_SCORE_COLUMNS), row_id_col)
    pair_counts = stage(count_id_pairs(alignments))
    threshold = _broadcast_count_threshold(pair_counts)
    frequent_pairs = broadcast(pair_counts.where(col("documents") > threshold))
    links = alignments.select(row_id_col, inline("id_pairs"))
    scored = links.join(frequent_pairs, ID_PAIR)
    if threshold:
        rare_pairs = pair_counts.where(col("documents") <= threshold)
        scored = scored.unionByName(
            links.join(frequent_pairs, ID_PAIR, "left_anti").join(rare_pairs, ID_PAIR)
        )
    row_scores = scored.groupBy(row_id_col).agg(
        F.sum(when(col("is_best"), col("links"))).alias("n_best"),
        F.sum(col("links") * col("documents")).alias("count_sum"),
    )
    zero_filled = {name: zeroifnull(name) for name in LINK_SCORE_COLUMNS}
    return (
        alignments.join(row_scores, row_id_col, "left")
        .withColumns(zero_filled)
        .drop(row_id_col)
    )


def _broadcast_count_threshold(pair_counts: DataFrame) -> int:
    """Return the document count above which pairs fit in a broadcast, or 0 if all pairs fit."""
    row_budget = max_broadcast_rows(pair_counts.sparkSession)
    log2_histogram = pair_counts.groupBy(length(F.bin("documents"))).count()
    for bit_length, n_pairs in sorted(log2_histogram.collect(), reverse=True):
        if (row_budget := row_budget - n_pairs) < 0:
            return (1 << bit_length) - 1
    return 0
