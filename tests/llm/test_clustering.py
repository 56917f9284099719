"""Test that clustering finds complete components without comparing every candidate pair."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from gridhaul.llm import clustering
from gridhaul.llm.postings import shared_postings
from gridhaul.workspace import stage
from tests.llm.support import brute_force_components
from tests.support import to_sorted_tuples


def test_chain_star_and_random_components_are_labeled_by_min_node(either_spark):
    rng = random.Random(6)
    nodes = rng.sample(range(300), 300)
    edges = list(zip(nodes[:40], nodes[1:41])) + [
        (nodes[50], node) for node in nodes[50:150]
    ]
    edges += [tuple(rng.sample(nodes[150:], 2)) for _ in range(90)]
    edge_set = set(map(frozenset, edges))
    labels = brute_force_components(
        range(300), lambda a, b: frozenset((a, b)) in edge_set
    )
    result_df = clustering.connected_components(
        either_spark.createDataFrame(edges, "a long, b long")
    )
    assert to_sorted_tuples(result_df) == [
        (node, label) for node, label in enumerate(labels) if node != label
    ]


def run_clustering(spark, count: int, has_edge) -> tuple[list[tuple], int, set]:
    """Cluster one posting list of `count` nodes.

    Return the components, the number of comparisons, and the IDs of the partitions that ran them.
    """
    nodes_df = spark.range(count).selectExpr("id AS node")
    postings_df = nodes_df.selectExpr(
        "0L AS list", "node", "1L AS size", "1L AS reach", "0 AS weight"
    )
    comparisons = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def build_matcher(tile):
        def match_pairs(left, right):
            comparisons.add(Counter({TaskContext.get().partitionId(): len(left)}))
            return has_edge(
                tile["node"].to_numpy()[left], tile["node"].to_numpy()[right]
            )

        return match_pairs

    components = to_sorted_tuples(
        clustering.cluster_candidates(stage(postings_df), nodes_df, build_matcher)
    )
    return components, comparisons.value.total(), set(comparisons.value)


@pytest.mark.parametrize(("count", "trials_each"), [(2000, 5), (20_000, 8)])
def test_duplicates_need_linear_comparisons_and_small_cluster_is_found(
    spark, count, trials_each
):
    components, comparisons, _ = run_clustering(
        spark, count, lambda a, b: (a < 3) == (b < 3)
    )
    assert components == [(1, 0), (2, 0), *((node, 3) for node in range(4, count))]
    assert comparisons < trials_each * count


def test_finds_isolated_edges_in_multi_block_list_across_partitions(spark):
    components, comparisons, partition_ids = run_clustering(
        spark, 6000, lambda a, b: a // 2 == b // 2
    )
    assert components == [(node, node - 1) for node in range(1, 6000, 2)]
    assert len(partition_ids) > 4 and comparisons < 6000**2 * 0.6


def test_shared_postings_keeps_only_keys_with_multiple_owners(shuffling_spark):
    rng = random.Random(7)
    rows = [(rng.randrange(-600, 600), rng.randrange(3)) for _ in range(900)]
    rows += [(7, owner) for owner in range(400)] + [(9999, 1)] * 200

    def extract_postings(batches):
        return ((np.array(batch["key"]), np.array(batch["owner"])) for batch in batches)

    df = shuffling_spark.createDataFrame(rows, "key long, owner long")
    expected = {
        row
        for row in rows
        if any(key == row[0] and owner != row[1] for key, owner in set(rows))
    }
    assert (
        set(to_sorted_tuples(shared_postings(df, extract_postings, len(rows))))
        == expected
    )
