"""Tests that the job log Bloom filter has no false negatives and does not saturate."""

import pytest

from gridhaul.operators import membership
from gridhaul.operators.logs import LOG_KEY
from gridhaul.plans import extraction, plain_sql
from tests.support import assert_same_rows, create_df, run_sql, to_sorted_tuples

OTHER_LOG_COUNT = 200_000


def generate_log_names(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id",
        "'w' || id % 1000 AS workflow",
        "'gate.sh-' || id || '.sh.out' AS file_name",
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def frugal_spark(spark):
    """Return a session with Bloom filter broadcasts and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(membership.MAX_FILTER_BYTES_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("lost_jobs", [10_000, 300_000, 10_000_000])
def test_false_positive_rate_is_stable_as_key_count_grows(spark, lost_jobs):
    logs_df = generate_log_names(spark, -OTHER_LOG_COUNT, 10_000)
    keys_df = generate_log_names(spark, 0, lost_jobs)
    filtered_df = membership.prefilter_by_keys(logs_df, keys_df, LOG_KEY)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert true_positives == 10_000
    assert 0.0005 < false_positives / OTHER_LOG_COUNT < 0.0015


def test_prefilter_does_not_shuffle_logs(spark, capsys):
    filtered_df = membership.prefilter_by_keys(
        generate_log_names(spark, 0, 99), generate_log_names(spark, 0, 9), LOG_KEY
    )
    plan = get_query_plan(filtered_df, capsys)
    assert plan.count("hashpartitioning") == plan.count("hashpartitioning(_block") == 1


def test_falls_back_to_exact_join_when_filter_is_too_large_to_broadcast(
    frugal_spark, capsys
):
    logs_df = generate_log_names(frugal_spark, -5000, 5000)
    keys_df = generate_log_names(frugal_spark, 0, 20_000)
    filtered_df = membership.prefilter_by_keys(logs_df, keys_df, LOG_KEY)
    assert "Broadcast" not in get_query_plan(filtered_df, capsys)
    assert to_sorted_tuples(filtered_df, "id") == [(log_id,) for log_id in range(5000)]


@pytest.mark.parametrize("session", ["spark", "frugal_spark"])
def test_prefilter_matches_null_keys_duplicates_and_narrower_types(request, session):
    spark = request.getfixturevalue(session)
    input_df = create_df(
        spark, [(1, "a"), (1, "a"), (None, "b"), (2, "c")], "key long, payload string"
    )
    keys_df = create_df(spark, [(1,), (1,), (None,), (3,)], "key int")
    filtered_df = membership.prefilter_by_keys(input_df, keys_df, ["key"])
    assert to_sorted_tuples(filtered_df) == [(None, "b"), (1, "a"), (1, "a")]
    assert membership.prefilter_by_keys(input_df, keys_df.limit(0), ["key"]).isEmpty()


def test_bloom_filter_split_outputs_each_row_once_without_false_negatives(spark):
    logs_df = generate_log_names(spark, -20_000, 5000)
    keys_df = generate_log_names(spark, 0, 10_000)
    candidates, rejected = (
        to_sorted_tuples(df, "id")
        for df in membership.split_by_bloom_filter(logs_df, keys_df, LOG_KEY)
    )
    assert sorted(candidates + rejected) == [
        (log_id,) for log_id in range(-20_000, 5000)
    ]
    assert max(rejected) < (0,) and len(rejected) > 19_950


def test_bloom_filter_split_preserves_columns_that_collide_with_internal_names(spark):
    schema = "key long, _block string, _BITS string, _word_0 string, __filled string"
    input_df = create_df(spark, [(None, *"abcd"), (2, *"efgh")], schema)
    candidates_df, rejected_df = membership.split_by_bloom_filter(
        input_df, create_df(spark, [(None,)], "key long"), ["key"]
    )
    assert (to_sorted_tuples(candidates_df), to_sorted_tuples(rejected_df)) == (
        [(None, *"abcd")],
        [(2, *"efgh")],
    )


def test_job_repair_gives_same_result_without_bloom_filter(frugal_spark, awkward_dir):
    expected = run_sql(plain_sql.build_statement("extract_job_dump"), awkward_dir)
    assert_same_rows(extraction.extract_job_dump(frugal_spark, awkward_dir), expected)
