"""Near-duplicate detection using single-hash bottom-k sketches, verified on full shingle sets.

1. Sketch each document by its smallest shingle hashes. Identical sets collapse into one node.
2. Build an inverted index of the sketch values. Matching documents must share a known minimum
   number of values, so any that share fewer with the whole corpus are pruned, as nearly all are.
3. Nodes in the same posting list are candidates. Filter them by the sketch of their union, then
   verify exact Jaccard similarity on the full sets; `clustering` compares them in tiles.

Long posting lists mostly come from boilerplate and would produce many false positives, so they are
skipped. This does not reduce recall: two documents that depend on long lists to reach the minimum
overlap are both flagged ``is_crowded``, and flagged documents are also paired by exact prefix
filtering on their full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, row_number

from gridhaul.llm.clustering import cluster_candidates
from gridhaul.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    broadcast_if_small,
    join_documents,
    join_selective,
    join_documents_selective,
    filter_kept_documents,
    select_keyed_texts,
    map_slices,
    select_texts,
)
from gridhaul.llm.kernels.arrays import rows_to_ragged, slices, binary_to_ragged
from gridhaul.llm.kernels.meetings import Test
from gridhaul.llm.kernels.shingles import Resemblance
from gridhaul.llm.postings import shared_postings
from gridhaul.llm.set_classes import (
    SET_SCHEMA,
    summarise_sets,
    select_representatives,
    build_tile_entries,
    stage_equivalence_classes,
)
from gridhaul.operators.groups import lookup
from gridhaul.workspace import stage

LONG_POSTING_LIST_THRESHOLD = 32
SHINGLE_BYTES = 8


def mark_near_duplicates(
    docs: DataFrame,
    resemblance: Resemblance | None = None,
    long_list: int = LONG_POSTING_LIST_THRESHOLD,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Near duplicates form connected components, each identified by its smallest ``doc_id``. A null id
    is kept only if its component has no other id. A text that is null or has no words has no
    shingles and matches nothing. Duplicate rows get the same result. Existing columns with these
    names are overwritten. `long_list` is the posting list length threshold and affects performance
    only.
    """
    dedup_results = _resolve_duplicates(docs, resemblance or Resemblance(), long_list)
    return join_documents(docs, dedup_results.drop("repeats", "node"))


def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance | None = None
) -> DataFrame:
    """Return exactly one row, with all its columns, per component of `mark_near_duplicates`."""
    return filter_kept_documents(
        docs,
        _resolve_duplicates(
            docs, resemblance or Resemblance(), LONG_POSTING_LIST_THRESHOLD
        ),
    )


def _resolve_duplicates(
    docs: DataFrame, resemblance: Resemblance, long_list: int
) -> DataFrame:
    sketched_docs, members = stage_equivalence_classes(
        _compute_sketches(docs, resemblance)
    )
    duplicate_rows = members.where("row <> node").select("row")
    sketches = join_selective(
        sketched_docs, duplicate_rows, ["row"], "left_anti"
    ).selectExpr("row AS node", "sketch")

    postings = _build_inverted_index(
        sketches, members.count() * resemblance.sketch_size, long_list
    )
    candidates = stage(_suspects(postings, members.where("row = node"), resemblance))
    texts = (
        join_documents_selective(select_texts(docs), candidates)
        .drop("doc_id")
        .dropDuplicates(["node"])
    )
    shingle_sets = stage(_compute_shingle_sets(texts, resemblance))

    def build_match_test(tile: pa.RecordBatch) -> Test:
        return resemblance.test(binary_to_ragged(tile["shingles"], "u8"))

    short_lists = postings.where("NOT is_long").join(
        broadcast_if_small(candidates), "node"
    )
    entries = _build_weighted_entries(
        short_lists, col("n_shingles"), resemblance
    ).union(_prefix_entries(shingle_sets.where("is_crowded"), resemblance))
    return select_representatives(
        members,
        cluster_candidates(
            stage(entries), shingle_sets["node", "shingles"], build_match_test
        ),
    )


def _compute_sketches(docs: DataFrame, resemblance: Resemblance) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = resemblance.sets(batch["text"])
        sketches = rows_to_ragged(
            [hashes[: resemblance.sketch_size] for hashes in shingle_sets], np.uint64
        )
        return summarise_sets(batch, shingle_sets) | {"sketch": sketches.to_binary()}

    return map_slices(
        select_keyed_texts(docs), sketch_batch, f"{SET_SCHEMA}, sketch binary"
    )


def _compute_shingle_sets(texts: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Replace the ``text`` column with its ``shingles``."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = rows_to_ragged(resemblance.sets(batch["text"]), np.uint64)
        return {name: batch[name] for name in passthrough_schema.names} | {
            "shingles": shingle_sets.to_binary()
        }

    passthrough_schema = texts.drop("text").schema
    return map_slices(
        texts, shingle_batch, f"{passthrough_schema.toDDL()}, shingles binary"
    )


def _build_inverted_index(
    sketches: DataFrame, expected_postings: int, long_list: int
) -> DataFrame:
    """Return ``list``, ``node`` and ``is_long`` for sketch values shared by multiple nodes."""

    def generate_postings(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, ["sketch"]):
            hashes = binary_to_ragged(batch["sketch"], "u8")
            yield hashes.values, np.repeat(batch["node"].to_numpy(), hashes.lengths)

    postings = stage(
        shared_postings(sketches, generate_postings, expected_postings).toDF(
            "list", "node"
        )
    )
    long_lists = stage(postings.groupBy("list").count().where(col("count") > long_list))
    joined = postings.join(broadcast_if_small(long_lists), "list", "left")
    return joined.select("list", "node", isnotnull("count").alias("is_long"))


def _suspects(
    postings: DataFrame, nodes: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Return the candidate nodes that share enough sketch values to possibly have a match.

    Matching sets differ in a bounded number of shingles, so a small set needs more shared values
    than the similarity estimate alone requires.
    """
    threshold_pct = resemblance.percent
    sketch_size = resemblance.sketch_size
    full_sketch_overlap_sql = (
        f"{sketch_size} - n_shingles * {100 - threshold_pct} div {threshold_pct}"
    )
    min_overlap_sql = (
        f"least((n_shingles * {threshold_pct} + 99) div 100,"
        f" greatest({resemblance.least_agreement}, {full_sketch_overlap_sql}))"
    )
    counts = postings.groupBy("node").agg(
        count("*").alias("shared"), count_if("is_long").alias("common")
    )
    return (
        nodes.join(counts, "node")
        .where(f"shared >= {min_overlap_sql}")
        .selectExpr(
            *DOCUMENT_KEY,
            "node",
            "n_shingles",
            f"common >= {min_overlap_sql} AS is_crowded",
        )
    )


def _prefix_entries(candidates: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Build prefix filter entries that index each node by its rarest shingles.

    The prefix ends once too few shingles remain to reach the similarity threshold.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = binary_to_ragged(batch["shingles"], "u8")
        row_indices = shingle_sets.owners
        # Invert the bits to keep these posting list keys separate from the sketch keys.
        key_column = {"list": (~shingle_sets.values).view(np.int64)}
        return key_column | {
            name: batch[name].take(row_indices) for name in ("node", "n_shingles")
        }

    schema = "list long, node long, n_shingles long"
    shingles = map_slices(candidates, explode_shingles, schema, ["shingles"])
    shared_shingles = shingles.groupBy("list").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "list")
    prefixes = (
        lookup(shingles, shared_shingles, ["list"], "inner")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where(f"rest * 100 >= n_shingles * {resemblance.percent}")
    )
    return _build_weighted_entries(prefixes, col("rest"), resemblance)


def _build_weighted_entries(
    postings: DataFrame, overlap: Column, resemblance: Resemblance
) -> DataFrame:
    return build_tile_entries(
        postings, overlap, col("n_shingles") * SHINGLE_BYTES, resemblance.percent
    )
