"""Tests for overlap counts and concurrency against a pairwise reference using exact fractions."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridhaul.operators import sweep
from gridhaul.operators.groups import MAX_GROUP_ROWS_SETTING
from gridhaul.operators.overlap import measure_overlap
from tests.support import create_df

SCHEMA = (
    "id long, run string, se string, site string, begin long, end long, slices long"
)
SCOPES = {"se": ["se"], "link": ["se", "site"]}


def brute_force_overlap(interval: tuple, peers: list[tuple]) -> tuple[int, float]:
    begin, end, slices = interval

    def count_overlaps(low, high) -> int:
        return sum(peer[0] < high and peer[1] >= low for peer in peers)

    if slices == 1:
        return count_overlaps(begin, end), max(1, count_overlaps(begin, end))
    bounds = [begin + Fraction(i * (end - begin), slices) for i in range(slices + 1)]
    reciprocal_sum = sum(
        Fraction(1, count_overlaps(low, high)) for low, high in zip(bounds, bounds[1:])
    )
    return count_overlaps(begin, end), float(slices / reciprocal_sum)


def make_sliced_interval(begin: int, length: int) -> tuple[int, int, int]:
    return begin, begin + length, max(1, min(50, -(-length // 10)))


points = st.integers(-12, 12)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(points, points, st.integers(1, 5)), min_size=1, max_size=70))
def test_endpoint_index_counts_weighted_overlaps_for_every_range(intervals):
    index = sweep.EndPoints(*map(np.array, zip(*intervals)))
    low, high = (axis.ravel() for axis in np.mgrid[-13:14, -13:14])
    expected = sum(
        weight * ((begin < high) & (end >= low)) for begin, end, weight in intervals
    )
    assert (index.overlaps(index.locate(low), index.locate(high)) == expected).all()


@settings(deadline=None, database=None, max_examples=60)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from("abc"), st.integers(-50, 300), st.integers(-120, 700)
        ),
        max_size=40,
    ),
    batch_rows=st.integers(1, 9),
)
def test_metrics_are_independent_of_batch_size(rows, batch_rows):
    rows = sorted(
        (run, *make_sliced_interval(begin, length)) for run, begin, length in rows
    )
    table = pa.Table.from_pylist(
        [dict(zip(("run", "begin", "end", "slices"), r)) for r in rows]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sweep, "BATCH_ROWS", 3)
        patch.setattr(sweep, "SLICED_AT_ONCE", 2)
        batches = list(
            sweep.measure_groups(table.to_batches(batch_rows), ["run"], {"all": []})
        )
    actual = [row for batch in batches for row in batch.to_pylist()]
    assert len(actual) == len(rows)
    for row, (run, *interval) in zip(actual, rows):
        expected = brute_force_overlap(
            interval, [other[1:] for other in rows if other[0] == run]
        )
        assert (row["overlaps_all"], row["concurrency_all"]) == pytest.approx(expected)


@pytest.mark.parametrize("limit", [10_000, 200, 30, 2], ids="limit-{}".format)
def test_metrics_match_brute_force_for_every_group_size_limit(spark, limit):
    rng = random.Random(limit)
    lengths = [
        -(10**15),
        -900,
        -100,
        -37,
        -1,
        0,
        1,
        10,
        11,
        25,
        60,
        499,
        503,
        2500,
        10**15,
    ]
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 5 + ["cold"]),
            rng.choice(["s1"] * 3 + ["s2", None]),
            rng.choice(["A", "B", None]),
            *make_sliced_interval(
                rng.choice([0, 0, 100, rng.randrange(-200, 900)]), rng.choice(lengths)
            ),
        )
        for row_id in range(300)
    ]
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, limit)
    actual = measure_overlap(
        create_df(session, rows, SCHEMA), ["run"], SCOPES, ["id"]
    ).collect()

    assert sorted(row.id for row in actual) == list(range(len(rows)))
    for row in actual:
        for scope, columns in SCOPES.items():
            metrics = row[f"overlaps_{scope}"], row[f"concurrency_{scope}"]
            key = row[1 : 2 + len(columns)]
            if None in key:
                assert metrics == (None, None)
            else:
                peers = [
                    other[4:] for other in rows if other[1 : 2 + len(columns)] == key
                ]
                assert metrics == pytest.approx(
                    brute_force_overlap(row[4:7], peers), rel=1e-12
                )


def test_counts_many_simultaneous_intervals_without_pairwise_comparison(spark):
    num_intervals = 300_000
    intervals_df = spark.range(num_intervals).selectExpr(
        "id",
        "'hot' AS run",
        "'s1' AS se",
        "0L AS begin",
        "1000 + id % 2 AS end",
        "50L AS slices",
    )
    result_df = measure_overlap(intervals_df, ["run"], {"se": ["se"]}, ["id"])
    metrics = (
        result_df.groupBy("overlaps_se", F.round("concurrency_se", 3)).count().collect()
    )
    assert [tuple(row) for row in metrics] == [
        (num_intervals, num_intervals, num_intervals)
    ]


def test_large_group_with_few_rows_per_resource_uses_single_shuffle(
    splitting_spark, capsys
):
    rows = [(n, "run", f"se{n // 2}", "site", 0, 10, 1) for n in range(20)]
    result_df = measure_overlap(
        create_df(splitting_spark, rows, SCHEMA), ["run"], SCOPES, ["id"]
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [(row.overlaps_se, row.overlaps_link) for row in result_df.collect()] == [
        (2, 2)
    ] * len(rows)
