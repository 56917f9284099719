"""Tests for the jobs' physical plans when no table is small enough to broadcast."""

import re

import pytest

from gridhaul.operators import jobs
from gridhaul.plans import all_jobs
from gridhaul.sources.tables import Tables

# Maximum number of shuffles per job, including shuffles of small lookup tables.
EXPECTED_SHUFFLES = {
    "individual_bandwidth": 1,
    "transfer_timeline": 3,
    "concurrent_phase_bins": 2,
    "approx_se_reach": 2,
    "bandwidth_by_link": 6,
    "site_routes": 7,
    "corrected_bandwidth": 12,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def explain(job: str) -> str:
        all_jobs()[job](session, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_plan_has_no_broadcast_cartesian_product_or_single_partition(plan_of, job):
    plan = plan_of(job)
    assert not re.search("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)
    assert plan.count("Exchange") <= EXPECTED_SHUFFLES[job]


def test_route_capacities_uses_single_shuffle(plan_of):
    assert plan_of("route_capacities").count("Exchange") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("transfer_timeline")
    assert "In(up_down, [0,1,2])" in plan
    assert (
        "struct<workflow:string,job_id:bigint,download_start:bigint,upload_start:bigint>"
        in plan
    )


def test_transfer_cluster_lookup_and_deduplication_share_one_shuffle(plan_of):
    plan = plan_of("transfer_links")
    assert "hostname" not in plan
    assert plan.count("Exchange") <= 5


def test_logs_are_split_into_lines_once_and_not_hash_partitioned(plan_of):
    plan = plan_of("log_transfer_records")
    assert plan.count("split(content") == 1
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job, table",
    [("workflow_report", "file_transfers"), ("process_workflows", "job_logs")],
)
def test_multi_output_job_scans_largest_table_twice(
    spark, sample_dir, monkeypatch, job, table
):
    df_class, scanned_paths = type(spark.range(0)), []

    def record_scans(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scanned_paths.append(leaf.relation().location().rootPaths().toString())
        return df

    original_write = df_class.write.fget
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_scans(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(record_scans(df))
    )
    all_jobs()[job](spark, sample_dir).collect()
    assert sum(f"{table}.parquet" in path for path in scanned_paths) == 2


def test_job_dump_prefilters_logs_to_jobs_with_missing_workers(
    spark, larger_sample_dir
):
    tables = Tables(spark, larger_sample_dir)
    lost_job_count = tables.jobs_raw.where(jobs.has_lost_worker()).count()
    assert (
        0
        < jobs.prefilter_logs_for_repair(tables.job_logs, tables.jobs_raw).count()
        <= lost_job_count + 1
    )
    assert lost_job_count < tables.job_logs.count() / 10
