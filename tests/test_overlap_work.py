"""Tests that light workflows get timings, clusters and overlaps in one shuffle, matching the joins."""

import pytest

from gridhaul.operators import timeline, workers
from gridhaul.operators.groups import MAX_GROUP_ROWS_SETTING
from gridhaul.plans import network
from gridhaul.sources.tables import Tables
from tests.support import assert_same_rows, to_sorted_tuples

EXPECTED_SHUFFLES = {
    "corrected_bandwidth": 1,
    "transfer_overlap_counts": 1,
    # The second shuffle moves only the per-cluster sums.
    "bandwidth_by_cluster": 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_light_workflows_are_shuffled_once(spark, awkward_dir, capsys, job):
    getattr(network, job)(spark, awkward_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == EXPECTED_SHUFFLES[job]


def test_window_results_match_join_results_including_jobs_with_two_start_times(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    transfers_df = tables.file_transfers
    nodes_df = tables.worker_nodes
    even_jobs_df = tables.job_dumps.where("job_id % 2 = 0")
    dumps_df = tables.job_dumps.union(
        even_jobs_df.withColumn("upload_start", even_jobs_df.upload_start + 7)
    )
    joined_df = workers.with_cluster(
        timeline.compute_timings(transfers_df, dumps_df), nodes_df
    )
    assert_same_rows(
        timeline.compute_timings_colocated(transfers_df, dumps_df, nodes_df)[
            joined_df.columns
        ],
        joined_df,
    )


def test_mixing_heavy_and_light_workflows_does_not_change_metrics(spark, awkward_dir):
    sizes = to_sorted_tuples(
        Tables(spark, awkward_dir).file_transfers.groupBy("workflow").count(), "count"
    )
    mixed_session = spark.newSession()
    mixed_session.conf.set(MAX_GROUP_ROWS_SETTING, sizes[-1][0])
    assert_same_rows(
        network.corrected_bandwidth(mixed_session, awkward_dir),
        network.corrected_bandwidth(spark, awkward_dir),
    )
