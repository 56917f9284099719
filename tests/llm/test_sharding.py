"""Tests that sharding balances sizes, co-locates duplicates and assigns contiguous row numbers."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridhaul.llm import sharding
from gridhaul.llm.kernels.differencing import partition_weights
from tests.llm.support import create_documents_df, with_conflicting_columns


def compute_shard_loads(weights: list[int], initial_loads: list[int]) -> list[int]:
    return (
        initial_loads
        + np.bincount(
            partition_weights(weights, initial_loads), weights, len(initial_loads)
        )
    ).tolist()


def test_differencing_matches_known_results():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_shard_loads([3, 7, 3], [10, 0, 7]) == [10, 10, 10]
    assert compute_shard_loads([], [1, 2]) == [1, 2]


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_differencing_matches_naive_implementation_and_meets_approximation_bound(parts):
    rng = random.Random(parts)
    assignments = np.array(list(product(range(parts), repeat=7)))
    for _ in range(40):
        weights = rng.sample(range(1, 10**9), 7)
        partitions = [np.array([weight, *[0] * (parts - 1)]) for weight in weights]
        while len(partitions) > 1:
            *partitions, second_widest, widest = sorted(partitions, key=np.ptp)
            partitions.append(np.sort(widest) + np.sort(second_widest)[::-1])
        optimal_max_load = np.max(
            [(assignments == part) @ weights for part in range(parts)], axis=0
        ).min()
        loads = sorted(compute_shard_loads(weights, [0] * parts))
        assert loads == sorted(partitions[0])
        assert optimal_max_load <= loads[-1] <= optimal_max_load * (4 - 1 / parts) / 3


def test_oversized_duplicate_group_gets_dedicated_shard(spark):
    rows = [(doc_id, "copy" if doc_id < 300 else f"{doc_id}") for doc_id in range(390)]
    shard_loads_df = (
        sharding.shard_documents(create_documents_df(spark, rows), 4)
        .groupBy("shard")
        .sum("size")
    )
    assert sorted(load for _, load in shard_loads_df.collect()) == [120, 120, 120, 1500]


def test_differencing_balances_better_than_greedy_assignment():
    weights = random.Random(12).choices(range(1, 10**6), k=1000)
    greedy_loads = [0] * 8
    for weight in sorted(weights, reverse=True):
        greedy_loads[np.argmin(greedy_loads)] += weight
    assert np.ptp(compute_shard_loads(weights, [0] * 8)) < np.ptp(greedy_loads) / 10


@pytest.mark.parametrize(
    ("session", "chunk_groups"), [("spark", 10_000), ("splitting_spark", 150)]
)
def test_shards_stay_balanced_with_skewed_duplicate_group(
    request, session, chunk_groups
):
    rng = random.Random(13)
    rows = [(doc_id, f"{doc_id}" + "é" * rng.randint(0, 150)) for doc_id in range(600)]
    rows += [(doc_id, "a hot copy " * 6) for doc_id in range(600, 900)]
    rows += [(900, None), (901, ""), (None, "no id"), rows[0], (902, "long " * 4000)]
    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    )
    sharded_rows = sharding.shard_documents(
        docs_df, 4, chunk_groups=chunk_groups
    ).collect()

    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        assert row.size == len((row.text or "").encode()) + 1 and row.group == "extra"
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert sorted(loads) == [0, 1, 2, 3] and np.ptp(list(loads.values())) <= 10
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_written_shards_are_in_slot_order(shuffling_spark, tmp_path):
    rows = [(doc_id, "x" * doc_id) for doc_id in range(50)]
    sharding.write_shards(
        create_documents_df(shuffling_spark, rows), str(tmp_path / "shards"), 2
    )
    actual = []
    for shard_dir in sorted((tmp_path / "shards").glob("shard=*")):
        files = sorted(shard_dir.glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        actual += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(actual) == rows


def test_empty_input_returns_no_rows(spark):
    sharded_df = sharding.shard_documents(
        create_documents_df(spark, []), with_text=False
    )
    assert (sharded_df.columns, sharded_df.count()) == (
        ["doc_id", "size", "shard", "slot"],
        0,
    )
