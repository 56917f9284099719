"""Incremental jobs produce the same table regardless of interruptions or reruns."""

import pytest

from gridhaul.plans import plain_sql, updates
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    inject_publish_failure,
    run_sql,
    to_sorted_tuples,
    write_data_folder,
)


@pytest.mark.parametrize(
    "job, releases",
    [
        (updates.append_new_workers, 2),
        (updates.upsert_input_catalog, 2),
        (updates.resume_transfer_extraction, 3),
    ],
)
def test_job_recovers_from_publish_failure_at_each_release(
    spark, sample_dir, tmp_path, monkeypatch, job, releases
):
    for release_number in range(1, releases + 1):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            inject_publish_failure(patch, release_number)
            job(spark, sample_dir, str(tmp_path))

    expected = run_sql(plain_sql.build_statement(job.__name__), sample_dir)
    for _ in range(2):
        assert_same_rows(job(spark, sample_dir, str(tmp_path)), expected)
        assert len(list(tmp_path.glob("_tables/published/*.json"))) == releases


def test_late_logs_continue_workflow_sequence_numbers(spark, tmp_path):
    tables = generate_edge_case_tables()
    out_dir = str(tmp_path / "store")
    partial_dir = write_data_folder(
        tmp_path / "early", **{**tables, "job_logs": tables["job_logs"][::2]}
    )
    full_dir = write_data_folder(tmp_path / "late", **tables)

    initial_df = updates.resume_transfer_extraction(spark, partial_dir, out_dir)
    resumed_df = updates.resume_transfer_extraction(
        spark, full_dir, out_dir, instalments=3
    )

    assert set(to_sorted_tuples(initial_df)) < set(to_sorted_tuples(resumed_df))
    expected = run_sql(
        plain_sql.build_statement("resume_transfer_extraction"), full_dir
    )
    assert_same_rows(
        resumed_df.select("workflow", "seq"), expected.select(["workflow", "seq"])
    )
