"""Map documents to graph nodes and back for operators that compare shingle sets.

Documents with identical sets share one node, so duplicates need no pairwise comparisons.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, isnull, struct

from gridhaul.llm.frames import DOCUMENT_KEY, broadcast_if_small, stage_with_row_ids
from gridhaul.operators.groups import lookup
from gridhaul.workspace import stage

SET_DIGEST_COLUMNS = ["digest_high", "digest_low"]
SET_SCHEMA = ", ".join(
    f"{name} long" for name in [*DOCUMENT_KEY, "n_shingles", *SET_DIGEST_COLUMNS]
)


def summarise_sets(texts: pa.RecordBatch | pa.Table, sets: list[np.ndarray]) -> dict:
    """Build the `SET_SCHEMA` columns: document key, set size and 128-bit digest of the sorted set."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    return {name: texts[name] for name in DOCUMENT_KEY} | {
        "n_shingles": np.array([len(shingles) for shingles in sets], np.int64),
        "digest_high": digests[0::2],
        "digest_low": digests[1::2],
    }


def stage_equivalence_classes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage `SET_SCHEMA` rows with a ``row`` id, plus a table mapping each row to its ``node``.

    The node is the smallest row id among identical sets. Empty sets never match across documents.
    """
    digests = {
        digest_col: expr(f"IF(n_shingles = 0, {key_col}, {digest_col})")
        for digest_col, key_col in zip(SET_DIGEST_COLUMNS, DOCUMENT_KEY, strict=True)
    }
    sets = stage_with_row_ids(sets.withColumns(digests), "row")
    nodes = sets.groupBy(*SET_DIGEST_COLUMNS).agg(F.min("row").alias("node"))
    members = lookup(sets, nodes, SET_DIGEST_COLUMNS, "inner")
    return sets, stage(members.select(*DOCUMENT_KEY, "n_shingles", "row", "node"))


def build_tile_entries(
    postings: DataFrame, max_overlap: Column, weight: Column, threshold_percent: int
) -> DataFrame:
    """Build `tiles` entries for sets sharing at most `max_overlap` (``rest``) shingles with a match.

    ``reach`` is the largest set size that can meet the similarity threshold with that overlap.
    """
    size = col("n_shingles")
    max_candidate_size = (
        floor(max_overlap * (100 + threshold_percent) / threshold_percent) - size
    )
    columns = {
        "size": size,
        "reach": max_candidate_size,
        "rest": max_overlap,
        "weight": weight,
    }
    return postings.select(
        "list", "node", *(value.alias(name) for name, value in columns.items())
    )


def select_representatives(members: DataFrame, components: DataFrame) -> DataFrame:
    """Select one representative per connected component and flag it as ``kept``.

    Returns each document's ``node``, ``repeats``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    doc_components = stage(
        members.groupBy(*DOCUMENT_KEY, "n_shingles", "node")
        .agg(count("*").alias("repeats"))
        .join(broadcast_if_small(components), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(isnull("doc_id").alias("is_nameless"), *DOCUMENT_KEY)
    representatives = doc_components.groupBy("component").agg(
        F.min(sort_key).alias("winner")
    )
    return lookup(doc_components, representatives, ["component"], "inner").select(
        *DOCUMENT_KEY,
        "node",
        "repeats",
        "n_shingles",
        col("winner.doc_id").alias("component_id"),
        (sort_key == col("winner")).alias("kept"),
    )
