"""Tests that job results are unchanged when shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from gridhaul.plans import all_jobs, plain_sql
from tests.support import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output every few stages while the context is active."""
    sc = spark.sparkContext
    map_output_tracker = sc._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event, loss_stage_ids = threading.Event(), []

    def drop_outputs_periodically() -> None:
        while not stop_event.wait(0.02):
            stage_id = max(sc.statusTracker().getActiveStageIds(), default=None)
            if stage_id is not None and (
                not loss_stage_ids or stage_id >= loss_stage_ids[-1] + 5
            ):
                loss_stage_ids.append(stage_id)
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )

    thread = threading.Thread(target=drop_outputs_periodically)
    thread.start()
    try:
        yield loss_stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job", ["extract_file_transfers", "corrected_bandwidth", "se_peak_load"]
)
def test_recomputing_lost_shuffle_output_gives_same_result(
    splitting_spark, awkward_dir, job
):
    with losing_shuffle_output(splitting_spark) as loss_stage_ids:
        actual = all_jobs()[job](splitting_spark, awkward_dir).toArrow()
    assert len(loss_stage_ids) > 2
    assert_same_rows(actual, run_sql(plain_sql.build_statement(job), awkward_dir))
