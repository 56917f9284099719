"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Compute each n-gram's document frequency and sort each set rarest first. Similar sets must share
   an n-gram in their prefixes, so documents whose prefix n-grams are all unique are pruned.
2. Deduplicate identical sets into a single node, regardless of the number of copies.
3. Join nodes on their prefix n-grams using `tiles`. The length, positional and suffix filters of
   Xiao et al. prune the candidate pairs, and each remaining pair is verified once.

There is no sampling or capping; n-grams are compared by their 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from gridhaul.llm import tiles
from gridhaul.llm.clustering import connected_components
from gridhaul.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    select_keyed_texts,
    shuffle_partitions,
    text_or_empty,
)
from gridhaul.llm.kernels.arrays import (
    Ragged,
    run_starts,
    thrifty_memory,
    binary_to_ragged,
)
from gridhaul.llm.kernels.meetings import merge_components
from gridhaul.llm.kernels.prefixes import (
    RANKED_NGRAM_DTYPE,
    NgramSimilarity,
    quantise_document_frequency,
)
from gridhaul.llm.set_classes import (
    SET_SCHEMA,
    summarise_sets,
    select_representatives,
    build_tile_entries,
    stage_equivalence_classes,
)
from gridhaul.operators.groups import lookup
from gridhaul.workspace import stage

BATCH_BYTES = 6 << 20
# Per-row overhead in a batch, excluding the text.
ROW_BYTES = 64


class NgramJoin:
    """Similarity self-join of `docs`. The constructor counts and sorts n-grams; the methods join.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text with fewer than n words forms
    one n-gram. Null or blank texts have no n-grams and match nothing; long texts are not truncated.
    Rows with the same id and text count as one document, null ids sort last, and empty input
    produces no rows.
    """

    def __init__(
        self, docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
    ):
        self._docs, self._similarity = docs, similarity
        sets, self._members = stage_equivalence_classes(
            _build_frequency_ordered_sets(docs, similarity)
        )
        self._classes = stage(
            self._members.groupBy("node").agg(
                count("*").alias("copies"), F.min("doc_id").alias("class_id")
            )
        )
        candidates = sets.where("n_shared > 0").withColumnRenamed("row", "node")
        self._suspects = candidates.join(self._classes, "node")

    def marked(self) -> DataFrame:
        """Return every input row with ``n_shingles``, ``component_id`` and ``n_links`` added.

        ``component_id`` is the smallest ``doc_id`` in the connected component. ``n_links`` is the
        number of other similar documents, including duplicates; pairs are counted within each tile
        without being emitted. Existing columns with these names are replaced.
        """
        link_counts = stage(
            self._joined(_link_counts, "node long, other long, links long")
        )
        components = connected_components(link_counts.select("node", "other"))
        duplicate_links = self._classes.where("copies > 1").selectExpr(
            "node", "copies - 1 AS links"
        )
        total_links = (
            link_counts.drop("other")
            .union(duplicate_links)
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        annotations = lookup(
            select_representatives(self._members, components), total_links, ["node"]
        ).select(
            *DOCUMENT_KEY,
            "n_shingles",
            "component_id",
            zeroifnull("links").alias("n_links"),
        )
        return join_documents(self._docs, annotations)

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``class_id``, the smallest id with the same n-gram set."""
        return lookup(self._members, self._classes, ["node"], "inner").select(
            "doc_id", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return similar class pairs (``class_id`` < ``other_id``) with ``n_common`` and ``n_union``."""
        matches = self._joined(
            _pair_rows, "a long, b long, n_common long, n_union long"
        )
        other_id_expr = "IF(a IS NULL OR b IS NULL, NULL, greatest(a, b)) AS other_id"
        return matches.selectExpr(
            "least(a, b) AS class_id", other_id_expr, "n_common", "n_union"
        )

    def _joined(self, kernel, schema: str) -> DataFrame:
        postings = self._suspects.selectExpr(
            "*", "posexplode(prefix) AS (position, list)"
        )
        max_overlap = col("n_shared") - col("position")
        weight = col("n_shared") * RANKED_NGRAM_DTYPE.itemsize
        nodes = tiles.assign_blocks(
            build_tile_entries(postings, max_overlap, weight, self._similarity.percent)
        )
        probes = tiles.plan_block_probes(
            tiles.explode_entries(nodes).withColumn("travels", lit(True))
        )
        payloads = self._suspects.select(
            "node", "n_shingles", "ranked", "copies", "class_id"
        )
        compare = partial(kernel, self._similarity)
        return tiles.compare_in_tiles(nodes, payloads, probes, compare, schema)


def _build_frequency_ordered_sets(
    docs: DataFrame, similarity: NgramSimilarity
) -> DataFrame:
    """Return each document's `SET_SCHEMA` columns, ``n_shared`` n-grams (``ranked``) and ``prefix``.

    Texts are a third the size of their n-gram postings, so the texts are shuffled into batches.
    The partition key includes the id to spread duplicates. Each batch sends its distinct n-grams to
    their buckets and receives one frequency byte per n-gram, in the same order. Even a hot n-gram
    is therefore shuffled only once per batch.
    """
    total_bytes = (
        docs.select(F.sum(octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        shuffle_partitions(docs.sparkSession), -(-total_bytes // BATCH_BYTES)
    )

    def repartition_by(df: DataFrame, key: str):
        return df.repartitionById(num_partitions, key)

    def group_into_batches():
        batch_id = pmod(xxhash64(*DOCUMENT_KEY), lit(num_partitions)).cast("int")
        texts = repartition_by(
            select_keyed_texts(docs).withColumn("lot", batch_id), "lot"
        )
        return texts.dropDuplicates(["lot", *DOCUMENT_KEY]).groupBy("lot")

    def build_requests(batch: pa.Table) -> pa.Table:
        with thrifty_memory():
            return _build_frequency_requests(
                batch["lot"][0], similarity.sets(batch), num_partitions
            )

    def sort_ngrams(batch: pa.Table, responses: pa.Table) -> pa.Table:
        with thrifty_memory():
            return _order_by_frequency(similarity, batch, responses)

    requests = group_into_batches().applyInArrow(
        build_requests, "lot int, bucket int, grams binary, counts binary"
    )
    by_bucket = repartition_by(requests, "bucket").groupBy("bucket")
    responses = by_bucket.applyInArrow(
        _count_document_frequencies, "lot int, bucket int, commonness binary"
    )
    schema = f"{SET_SCHEMA}, n_shared long, ranked binary, prefix array<long>"
    return (
        group_into_batches()
        .cogroup(repartition_by(responses, "lot").groupBy("lot"))
        .applyInArrow(sort_ngrams, schema)
    )


def _build_frequency_requests(
    batch_id: pa.Scalar, sets: Ragged, num_buckets: int
) -> pa.Table:
    """Bucket a batch's n-gram counts by the high 32 hash bits, keyed by the low 32 bits.

    N-grams that collide on both bucket and key are counted together, which can only overestimate
    their frequency.
    """
    ngrams, counts = np.unique(sets.values, return_counts=True)
    bucket_ids = ((ngrams >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(ngrams))
    return pa.table(
        {
            "lot": pa.repeat(batch_id, len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "grams": Ragged(ngrams.astype(np.uint32), offsets).to_binary(),
            "counts": Ragged(
                np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
            ).to_binary(),
        }
    )


def _count_document_frequencies(questions: pa.Table) -> pa.Table:
    with thrifty_memory():
        ngrams = binary_to_ragged(questions["grams"].combine_chunks(), "u4")
        _, codes = np.unique(ngrams.values, return_inverse=True)
        frequencies = np.bincount(
            codes, binary_to_ragged(questions["counts"].combine_chunks(), "u2").values
        )
        responses = Ragged(
            quantise_document_frequency(frequencies)[codes], ngrams.offsets
        ).to_binary()
        return questions.select(["lot", "bucket"]).append_column(
            "commonness", responses
        )


def _order_by_frequency(
    similarity: NgramSimilarity, batch: pa.Table, responses: pa.Table
) -> pa.Table:
    sets = similarity.sets(batch)
    frequencies = binary_to_ragged(
        responses.sort_by("bucket")["commonness"].combine_chunks()
    ).values
    ranked = similarity.rare_first(
        sets, frequencies[np.unique(sets.values, return_inverse=True)[1]]
    )
    return pa.table(
        summarise_sets(batch, list(sets.rows()))
        | {
            "n_shared": ranked.lengths,
            "ranked": ranked.to_binary(),
            "prefix": similarity.prefixes(ranked, sets.lengths).to_lists(),
        }
    )


def _link_counts(similarity: NgramSimilarity, tile: pa.RecordBatch) -> pa.Table:
    """Return each linked node, its similar-document count and a node in its component (``other``)."""
    labels = np.arange(len(tile))
    counts = np.zeros(len(tile), np.int64)
    copies = tile["copies"]
    for links in similarity.links(tile):
        labels = merge_components(labels, links[:2])
        np.add.at(counts, links[:2].ravel(), copies.to_numpy()[links[1::-1].ravel()])
    columns = {
        "node": tile["node"],
        "other": tile["node"].take(labels),
        "links": counts,
    }
    return pa.table(columns).filter(counts > 0)


def _pair_rows(similarity: NgramSimilarity, tile: pa.RecordBatch) -> pa.Table:
    left, right, overlap = np.hstack(
        [np.empty((3, 0), np.int64), *similarity.links(tile)]
    )
    class_ids = tile["class_id"]
    sizes = tile["n_shingles"].to_numpy()
    counts = {"n_common": overlap, "n_union": sizes[left] + sizes[right] - overlap}
    return pa.table({"a": class_ids.take(left), "b": class_ids.take(right)} | counts)
