"""Tests that MaxScore top-k search matches brute-force scoring of all pairs."""

import random

import numpy as np
import pytest

from gridhaul.llm import search
from gridhaul.llm.kernels.maxscore import search_shard
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<bigint>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


@pytest.mark.parametrize(
    "low, high", [(-1, 2), (0, 2), (-90, 90), (-(10**6), 10**6), (-(10**9), 10**9)]
)
@pytest.mark.parametrize("k", [1, 5, 50])
def test_search_shard_returns_exact_top_k_across_value_ranges(low, high, k):
    vectors = np.random.default_rng(k).integers(low, high, (300, 8))
    queries = np.vstack([vectors[:130], -np.abs(vectors[:5]), np.zeros((1, 8), int)])
    hits = search_shard(np.arange(len(queries)), queries, np.arange(300), vectors, k)
    inputs_by_id = (dict(enumerate(matrix.tolist())) for matrix in (queries, vectors))
    expected = brute_force_top_k(*inputs_by_id, k)
    assert list(zip(*hits)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_top_k_is_exact_across_shards_and_blocks_with_edge_case_rows(shuffling_spark):
    rng = random.Random(11)
    valid_vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(6)] for vec_id in range(-5, 120)
    }
    valid_vectors |= {
        200: [],
        201: [9],
        202: [0] * 6,
        203: [1] * 9,
        204: [2_000_000_000, 1],
    }
    valid_vectors |= {205: [4_000_000_000]}
    invalid_rows = [(300, None), (301, [1, None]), (None, [9] * 6)]
    rows = [*valid_vectors.items(), *invalid_rows, (0, valid_vectors[0]), (201, [10])]
    vectors_df = with_conflicting_columns(
        shuffling_spark.createDataFrame(rows, VECTOR_SCHEMA)
    )
    result_df = search.top_k(vectors_df, vectors_df, 5, shard_rows=40, block_rows=70)
    assert to_sorted_tuples(result_df) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )


@pytest.mark.parametrize(
    "low, high, narrowest",
    [
        (-128, 127, "tinyint"),
        (-128, 128, "smallint"),
        (-32_769, 0, "int"),
        (-1, 1 << 31, "bigint"),
    ],
)
def test_vectors_are_downcast_to_narrowest_type_without_changing_scores(
    spark, low, high, narrowest
):
    vectors = {0: [low, 1], 1: [high, -1], 2: [low, 0], 3: [1, high], 4: [-1]}
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    assert (
        dict(search._stage_vectors(vectors_df).rows.dtypes)["vector"]
        == f"array<{narrowest}>"
    )
    assert to_sorted_tuples(search.top_k(vectors_df, vectors_df)) == brute_force_top_k(
        vectors, vectors, 5
    )


def test_each_input_is_shuffled_once_into_one_partition_per_cell(spark, capsys):
    vectors_df = spark.range(100).selectExpr(
        "id AS vec_id", "array(id % 7, id % 5) AS vector"
    )
    search.top_k(vectors_df, vectors_df, shard_rows=20, block_rows=50).explain()
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert [", 10)" in line for line in exchanges if "cell" in line] == [True, True]


def test_high_dimensional_vectors_use_smaller_shards():
    assert search._StagedVectors(None, 65_536, 64).parts(search.SHARD_ROWS) == 2
    assert search._StagedVectors(None, 65_536, 4096).parts(search.SHARD_ROWS) == 64


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = spark.createDataFrame([(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    assert to_sorted_tuples(search.top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert search.top_k(vectors_df, vectors_df.limit(0)).count() == 0
    assert search.top_k(vectors_df.limit(0), vectors_df).count() == 0


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, float("nan"), float("inf"), None, 2.0**100]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    (actual,) = embeddings_df.select(search.quantise("embedding")).first()
    assert actual == [128, -1, *[None] * 3, 2**108]


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    embeddings = [
        [1.0, 0.0],
        [2e7, 0.0],
        [0.5, 0.0],
        [0.25, 2.0**100],
        [-(2.0**100), 0.0],
    ]
    embeddings_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    vectors_df = embeddings_df.select(
        "vec_id", search.quantise("embedding").alias("vector")
    )
    result_df = search.top_k(
        vectors_df.where("vec_id = 0"), vectors_df, k=3, shard_rows=2
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 1_310_720_000_000),
        (0, 2, 2, 32_768),
        (0, 3, 3, 16_384),
    ]
    with pytest.raises(Exception, match="score of 4 for query 0 exceeds 64 bits"):
        search.top_k(vectors_df.where("vec_id = 0"), vectors_df, k=4).collect()
