"""Tests for the skew-handling operators that spread heavy groups across tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit

from gridhaul.operators import groups
from tests.support import create_df, to_sorted_tuples

SCHEMA = "key string, position string, value long"


@pytest.fixture
def rows() -> list[tuple]:
    """Return skewed rows: a hot key, a hot null key and two light keys, with many tied values."""
    rng = random.Random(7)
    keys = ["hot"] * 60 + [None] * 20 + ["pair"] * 2 + ["single"]
    return [
        (key, f"p{rng.random()}", rng.choice([-9, 0, 0, 1, 2, 3, 1000])) for key in keys
    ]


def members(rows: list[tuple], key: str | None) -> list[tuple]:
    return sorted({row[1:] for row in rows if row[0] == key})


def test_routes_groups_by_size(splitting_spark, rows):
    def tag_path(name):
        return lambda df: df.withColumn("path", lit(name))

    input_df = create_df(splitting_spark, rows, SCHEMA)
    routed_df = groups.apply_by_group_size(
        input_df, ["key"], tag_path("light"), tag_path("heavy")
    )
    assert routed_df.count() == len(rows)
    assert to_sorted_tuples(routed_df.select("key", "path").distinct()) == [
        (None, "heavy"),
        ("hot", "heavy"),
        ("pair", "light"),
        ("single", "light"),
    ]


def test_expensive_input_is_computed_once_for_both_paths(splitting_spark, rows):
    input_df = create_df(splitting_spark, rows, SCHEMA)
    row_counter = splitting_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    expensive_df = input_df.mapInArrow(count_rows, SCHEMA)
    result_df = groups.with_row_number(
        expensive_df, ["key"], ["position"], "n", sizing=input_df, costly=True
    )
    assert result_df.count() == len(rows)
    assert row_counter.value == len(rows)


def test_cheap_input_is_not_staged(splitting_spark, rows, monkeypatch):
    monkeypatch.setattr(
        groups, "stage", lambda _: pytest.fail("cheap rows were staged")
    )
    input_df = create_df(splitting_spark, rows, SCHEMA)
    routed_df = groups.apply_by_group_size(
        input_df, ["key"], lambda df: df, lambda df: df
    )
    assert routed_df.count() == len(rows)


def test_routes_all_rows_to_heavy_path_when_heavy_group_count_exceeds_limit(
    splitting_spark, rows, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", 1)
    input_df = create_df(splitting_spark, rows, SCHEMA)
    routed_df = groups.apply_by_group_size(
        input_df, ["key"], light=None, heavy=lambda df: df
    )
    assert routed_df.count() == len(rows)


def test_running_totals_count_duplicates_once(either_spark, rows):
    input_df = create_df(either_spark, rows + rows[-3:] + rows[:1] * 40, SCHEMA)
    sum_exprs = {"total": col("value"), "number": lit(1)}
    actual = groups.with_running_totals(
        input_df, ["key"], ["position"], sum_exprs, drop_copies=True
    ).collect()
    assert len(actual) == len(rows)
    for key in {row[0] for row in rows}:
        totals = accumulate(value for _, value in members(rows, key))
        sorted_rows = sorted(
            (row for row in actual if row.key == key), key=lambda row: row.position
        )
        assert [(row.number, row.total) for row in sorted_rows] == list(
            enumerate(totals, start=1)
        )


def test_dense_ranks_have_no_gaps(either_spark, rows):
    ranked_df = groups.with_dense_rank(
        create_df(either_spark, rows, SCHEMA), ["key"], ["value"], "rank"
    )
    actual = ranked_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        values = sorted({value for _, value in members(rows, row.key)})
        assert row.rank == values.index(row.value) + 1


def test_explode_range_is_complete_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(groups, "RANGE_CHUNK", 3)
    ranges = [(-20, 70), (0, 20), (10, 10), (10, 0), (None, 10)]
    input_df = create_df(spark, ranges, "first long, last long")
    result_df = groups.explode_range(input_df, "at", col("first"), col("last"), step=10)
    assert to_sorted_tuples(result_df) == [
        (a, b, value) for a, b in ranges[:3] for value in range(a, b + 1, 10)
    ]


def test_lookup_allows_aqe_skew_join_optimization(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(name, value)
    facts_df = session.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = groups.lookup(
        facts_df, facts_df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_stage_distinct_colocates_rows_by_workflow(splitting_spark):
    input_df = splitting_spark.range(400).selectExpr(
        "string(id % 4) AS workflow", "id % 200 AS seq"
    )
    staged_df = groups.stage_distinct(input_df, "seq")
    assert sorted(row.seq for row in staged_df.collect()) == list(range(200))
    assert staged_df.select("workflow", input_file_name()).distinct().count() == 4
