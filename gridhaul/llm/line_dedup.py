"""Exact and fuzzy line deduplication using a partition-based edit-distance join.

A line that allows ``t`` edits is split into ``t + 1`` segments, at least one of which must appear
in any matching line. Segments are indexed by line length and segment number. Each line probes the
indexes for its own and slightly shorter lengths, at the few positions where a segment can occur.
A 64-bit signature prunes most non-matching pairs, and banded bit-parallel edit distance verifies
the rest.

Lines generated from the same template all share a segment, producing a long posting list. Instead
of expanding it into pairs, its lines are split into ``t + 1`` segments again, this time where they
differ, which finds the same matches. Lists that remain long are compared in tiles; see `clustering`.

Exact duplicates are identified by a 128-bit digest, so line text is shuffled only for candidates.
The documents are shuffled once, to join them with the line numbers to remove.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    make_valid_utf8,
    octet_length,
    split,
    struct,
    when,
)

from gridhaul.llm.clustering import cluster_candidates
from gridhaul.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    broadcast_if_small,
    unique_column_name,
    join_documents,
    join_selective,
    select_keyed_texts,
    map_slices,
    stage_with_row_ids,
)
from gridhaul.llm.kernels.arrays import (
    SLICE_BYTES,
    Ragged,
    code_points,
    mix64,
    lengths_to_offsets,
    slices,
)
from gridhaul.llm.kernels.edits import EditTolerance
from gridhaul.llm.kernels.meetings import Test
from gridhaul.llm.postings import shared_postings
from gridhaul.operators.groups import lookup, union_all
from gridhaul.workspace import stage

LONG_LIST, SAMPLE_LINES = 256, 64
# A pass only splits posting lists up to this fraction of the longest one split in the previous pass.
MAX_REMAINING_FRACTION = 0.8
ENTRY_COLUMNS = ["list", "node", "is_own"]
SPLIT_POINTS_TYPE = pa.list_(pa.int64())
DIGEST_COLUMNS = ["digest_high", "digest_low"]
DIGEST_SCHEMA = "digest_high long, digest_low long"
REMOVED_LINES_TYPE = "array<struct<line_no: int, keep_id: bigint, keep_line_no: int>>"


def drop_duplicate_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    long_list: int = LONG_LIST,
) -> DataFrame:
    """Return every row with duplicate lines dropped from ``text`` and recorded in ``removed``.

    Lines are split on line feeds and numbered from 0. Lines connected by matches within `tolerance`
    form a cluster, and only the first line in the smallest ``doc_id`` is kept; null ids sort last.
    Each entry in ``removed`` holds the dropped ``line_no`` and identifies the retained line by
    ``keep_id`` and ``keep_line_no``.

    Blank lines are always kept, and null or empty texts are unchanged. Duplicate rows count as one
    document and get the same result. An existing ``removed`` column is overwritten. `long_list` is
    the posting list length threshold and affects performance only.
    """
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    occurrences = stage(_line_occurrences(texts))
    postings = stage(_shared_segments(texts, occurrences.count(), tolerance))
    nodes = stage_with_row_ids(_candidates(texts, postings), "node")
    clusters = _classes(postings, nodes, tolerance, long_list)
    removed_lines = array_sort(
        collect_set(struct("line_no", "keep_id", "keep_line_no"))
    )
    removals = (
        _find_duplicate_lines(occurrences, clusters)
        .groupBy(*DOCUMENT_KEY)
        .agg(removed_lines.alias("removed"))
    )
    # Most documents have a line removed, so this table is too large to broadcast.
    # A shuffle hash join avoids sorting the texts.
    joined = join_documents(docs, removals.hint("shuffle_hash"), "left")

    lines_col = unique_column_name(joined, "lines")
    kept_indices_sql = (
        f"array_except(sequence(0, size({lines_col}) - 1), removed.line_no)"
    )
    deduplicated_text = array_join(
        expr(f"transform({kept_indices_sql}, n -> {lines_col}[n])"), "\n"
    )
    return (
        joined.withColumn(lines_col, when(isnotnull("removed"), split("text", "\n")))
        .withColumn(
            "text", when(isnull("removed"), col("text")).otherwise(deduplicated_text)
        )
        .withColumn("removed", coalesce("removed", array().cast(REMOVED_LINES_TYPE)))
        .drop(lines_col)
    )


def _lines(texts: pa.Array) -> pa.RecordBatch:
    """Extract and hash non-blank lines. The lowest bit of ``digest_high`` is reserved for a flag."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = line_lists.value_parent_indices().to_numpy()
    line_numbers = (
        np.arange(len(lines))
        - lengths_to_offsets(line_lists.value_lengths().to_numpy())[text_indices]
    )
    line_bytes = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, line_bytes)), np.int64)
    columns = {
        "owner": text_indices,
        "line_no": line_numbers.astype(np.int32),
        "line": lines,
    }
    columns |= {"digest_high": digests[0::2] & -2, "digest_low": digests[1::2]}
    is_blank = pc.or_(pc.equal(lines, ""), pc.ascii_is_space(lines))
    return pa.record_batch(columns).filter(pc.invert(is_blank))


def _line_occurrences(texts: DataFrame) -> DataFrame:
    def extract_occurrences(batch: pa.RecordBatch) -> dict:
        lines = _lines(batch["text"])
        keys = {name: batch[name].take(lines["owner"]) for name in DOCUMENT_KEY}
        return keys | {name: lines[name] for name in ("line_no", *DIGEST_COLUMNS)}

    return map_slices(
        texts,
        extract_occurrences,
        f"doc_id long, text_hash long, line_no int, {DIGEST_SCHEMA}",
    )


def _shared_segments(
    texts: DataFrame, count: int, tolerance: EditTolerance
) -> DataFrame:
    """Return postings for segments that multiple lines index or probe.

    `count` is an estimate of the number of distinct lines.
    """

    def generate_postings(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen = set()
        for lines in (_lines(batch["text"]) for batch in slices(batches)):
            digests = lines["digest_high"].to_numpy().tolist()
            unseen_rows = {
                digest: row for row, digest in enumerate(digests) if digest not in seen
            }
            seen.update(unseen_rows)
            lines = lines.take(pa.array(unseen_rows.values(), pa.int64()))
            keys, rows, is_indexed = tolerance.segment_keys(lines["line"])
            yield keys, lines["digest_high"].to_numpy()[rows] | is_indexed

    postings = shared_postings(
        texts.select("text"), generate_postings, count * len(tolerance.probes())
    )
    unpack_exprs = ("key AS list", "owner & -2 AS digest_high", "owner & 1 AS is_own")
    return postings.distinct().selectExpr(*unpack_exprs)


def _candidates(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the digest and text of each distinct line that appears in `postings`."""

    def extract_lines(batch: pa.RecordBatch) -> dict:
        lines = _lines(batch["text"])
        return {name: lines[name] for name in (*DIGEST_COLUMNS, "line")}

    candidate_digests = stage(postings.select("digest_high").distinct())
    lines = map_slices(
        texts.select("text"), extract_lines, f"{DIGEST_SCHEMA}, line string"
    )
    return join_selective(
        lines, candidate_digests, ["digest_high"], "left_semi"
    ).distinct()


def _split_long_posting_lists(
    entries: DataFrame, lines: DataFrame, tolerance: EditTolerance, long_list: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``list``, ``node`` and ``is_own`` covering the same matches as `entries`.

    Lines in a long posting list are re-segmented into new lists for as long as that helps. That
    decision is based on a sample and can be wrong, so the lists must also shrink on every pass.
    """

    def generate_postings(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, ["line"], SLICE_BYTES // 4):
            split_points = batch["cuts"]
            split_points = Ragged(
                split_points.flatten().to_numpy(),
                lengths_to_offsets(split_points.value_lengths().to_numpy()),
            )
            keys, rows, is_indexed = tolerance.segment_keys(batch["line"], split_points)
            parent_keys, nodes, was_indexed = (
                batch[name].to_numpy()[rows] for name in ENTRY_COLUMNS
            )
            yield mix64(keys ^ mix64(parent_keys.view(np.uint64))), 2 * nodes + (
                was_indexed & is_indexed
            )

    min_indexed_node = F.min(when(col("is_own") == 1, col("node"))).alias("owner")
    is_splittable = isnotnull("owner")
    while True:
        list_sizes = entries.groupBy("list").agg(
            F.count("*").alias("members"), min_indexed_node
        )
        long_lists = stage(list_sizes.where(col("members") > long_list))
        split_points = _new_cuts(
            entries, long_lists.where(is_splittable), lines, tolerance
        )
        excluded_lists = (
            long_lists.where("owner IS NULL")
            .select("list")
            .union(split_points.select("list"))
        )
        yield lookup(entries, broadcast_if_small(excluded_lists), ["list"], "left_anti")
        if split_points.isEmpty():
            return
        entries_to_split = lookup(
            entries, broadcast_if_small(split_points), ["list"], "inner"
        )
        lists_to_split = long_lists.join(split_points, "list")
        num_entries, max_list_size = lists_to_split.select(
            F.sum("members"), F.max("members")
        ).first()
        is_splittable = isnotnull("owner") & (
            col("members") <= MAX_REMAINING_FRACTION * max_list_size
        )
        expected_postings = num_entries * len(tolerance.probes())
        postings = shared_postings(
            entries_to_split.join(lines, "node"), generate_postings, expected_postings
        ).distinct()
        entries = stage(
            postings.selectExpr("key", "owner div 2", "owner & 1").toDF(*ENTRY_COLUMNS)
        )


def _new_cuts(
    entries: DataFrame,
    long_lists: DataFrame,
    lines: DataFrame,
    tolerance: EditTolerance,
) -> DataFrame:
    """Return ``list`` and ``cuts`` for long posting lists whose sample gives selective split points.

    Each sample includes an indexed line (``owner``). All indexed lines in a list have the same
    length, and no probing line is shorter.
    """

    def choose_split_points(sample: pa.Table) -> pa.Table:
        split_points = tolerance.telling_cuts(sample["line"].unique())
        return sample.select(["list"])[:1].append_column(
            "cuts", pa.array([split_points], SPLIT_POINTS_TYPE)
        )

    if long_lists.isEmpty():
        return long_lists
    sampled_entries = lookup(
        entries, broadcast_if_small(long_lists), ["list"], "inner"
    ).where(f"node = owner OR pmod(xxhash64(list, node), members) < {SAMPLE_LINES}")
    samples = sampled_entries.join(lines, "node").groupBy("list")
    return stage(
        samples.applyInArrow(
            choose_split_points, "list long, cuts array<long>"
        ).dropna()
    )


def _classes(
    postings: DataFrame, nodes: DataFrame, tolerance: EditTolerance, long_list: int
) -> DataFrame:
    """Return the digest and ``component`` of each candidate line that matches another."""

    def build_match_test(tile: pa.RecordBatch) -> Test:
        return tolerance.test(code_points(tile["line"]))

    lines = nodes["node", "line"]
    node_postings = stage(postings.join(nodes, "digest_high")[ENTRY_COLUMNS])
    weights = nodes.select("node", octet_length("line").alias("weight"))
    # Set size and reach so that two probe entries never form a candidate pair.
    entries = (
        union_all(_split_long_posting_lists(node_postings, lines, tolerance, long_list))
        .join(weights, "node")
        .selectExpr("list", "node", "1 - is_own AS size", "is_own AS reach", "weight")
    )
    components = cluster_candidates(stage(entries), lines, build_match_test)
    members = components.selectExpr(
        "explode(array(node, component)) AS node", "component"
    )
    return stage(
        nodes.join(members.distinct(), "node").select(*DIGEST_COLUMNS, "component")
    )


def _find_duplicate_lines(occurrences: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each duplicate line along with the first occurrence in its cluster.

    Occurrences are aggregated to one row per digest before joining the clusters, to avoid hot keys.
    """
    position = struct(isnull("doc_id").alias("is_nameless"), *DOCUMENT_KEY, "line_no")
    lines = occurrences.groupBy(*DIGEST_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    has_match = isnotnull("component")
    duplicates = stage(
        lines.join(clusters, DIGEST_COLUMNS, "left").where(
            has_match | (col("copies") > 1)
        )
    )
    near_duplicates = duplicates.where(has_match)
    exact_duplicates = duplicates.where(~has_match)
    representatives = near_duplicates.groupBy("component").agg(
        F.min("first").alias("first")
    )
    with_representatives = lookup(
        near_duplicates.drop("first"), representatives, ["component"], "inner"
    )
    first_occurrences = stage(
        with_representatives.unionByName(exact_duplicates).select(
            *DIGEST_COLUMNS, "first"
        )
    )
    return (
        join_selective(occurrences, first_occurrences, DIGEST_COLUMNS)
        .where(position != col("first"))
        .selectExpr(
            *DOCUMENT_KEY,
            "line_no",
            "first.doc_id AS keep_id",
            "first.line_no AS keep_line_no",
        )
    )
