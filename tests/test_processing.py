"""Tests for the main entry points: stored outputs, overwrite scope and input validation."""

from pathlib import Path
from xml.etree import ElementTree

import pytest

from gridhaul.plans import models, plain_sql, processing, report
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import UnknownWorkflowError
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    read_result_files,
    to_sorted_tuples,
    write_data_folder,
)

EXTRACTION_QUERIES = {
    "job_dumps": "extract_job_dump",
    "worker_nodes": "extract_worker_nodes",
    "file_transfers": "extract_file_transfers",
    "input_catalog": "extract_input_catalog",
    "real_times": "extract_real_times",
}
MODELS = ["deployments", "platforms", "run_parameters"]
CHARTS = [
    "job_gantt",
    "gate_download_lanes",
    "concurrent_phase_bins",
    "worker_census",
    "queuing_boxplot",
    "declared_vs_used_se",
    "upload_test_frequency",
    "download_time_boxplot",
    "size_time_points",
    "bandwidth_boxplot",
    "bandwidth_histogram",
    "se_bandwidth_summary",
]


def collect_tables(store: ResultStore, tables) -> dict[str, list[str]]:
    return {table: sorted(map(repr, store.read(table).collect())) for table in tables}


def read_store_files(store: ResultStore) -> dict[tuple[str, str], str]:
    return read_result_files(Path(store.root.removeprefix("file:")))


@pytest.fixture(scope="module")
def processed(spark, awkward_dir, tmp_path_factory) -> ResultStore:
    store = ResultStore(spark, str(tmp_path_factory.mktemp("processed")))
    processing.process_workflows(spark, awkward_dir, store.root)
    return store


def test_extracted_tables_are_stored_and_written_as_text(processed, awkward_dir):
    workflow_count = processing.count_rows_by_workflow(processed).count()
    for table, job in EXTRACTION_QUERIES.items():
        assert_same_rows(
            processed.read(table), run_sql(plain_sql.build_statement(job), awkward_dir)
        )
    assert len(read_store_files(processed)) == len(EXTRACTION_QUERIES) * workflow_count


def test_incomplete_logs_and_lost_jobs_are_reported(processed, awkward_dir):
    incomplete_logs_sql = """SELECT workflow, file_name FROM job_logs
        WHERE file_name LIKE '%.sh.out' AND content NOT LIKE '%] Total running time:%'"""
    assert_same_rows(
        processed.read("incomplete_logs"), run_sql(incomplete_logs_sql, awkward_dir)
    )

    job_repairs_sql = f"""SELECT workflow, job_id, log_file,
            if(r.name IS NULL, 'discarded', 'repaired') AS outcome
        FROM ({plain_sql.build_statement("job_timeline")}) j
        LEFT JOIN ({plain_sql.build_statement("stream_job_repair")}) r USING (workflow, job_id)
        WHERE j.name IS NULL"""
    assert_same_rows(
        processed.read("job_repairs"), run_sql(job_repairs_sql, awkward_dir)
    )


def test_interrupted_run_and_single_workflow_rerun_leave_results_unchanged(
    spark, processed, tmp_path, monkeypatch
):
    tables_before = collect_tables(processed, [*EXTRACTION_QUERIES, *MODELS])
    files_before = read_store_files(processed)
    reversed_tables = {
        table: rows[::-1] for table, rows in generate_edge_case_tables().items()
    }
    data_dir = write_data_folder(tmp_path, **reversed_tables)

    def simulate_failure(*_, **__):
        raise ConnectionError("stopped after the extracted tables")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(processing, "write_models", simulate_failure)
        processing.process_workflows(spark, data_dir, processed.root)
    assert (collect_tables(processed, tables_before), read_store_files(processed)) == (
        tables_before,
        files_before,
    )

    counts_df = processing.process_workflows(
        spark, data_dir, processed.root, workflow="busy"
    )
    assert to_sorted_tuples(counts_df, "workflow") == [("busy",)]
    assert (collect_tables(processed, tables_before), read_store_files(processed)) == (
        tables_before,
        files_before,
    )


def test_exports_models_of_processed_workflow(processed):
    files_before = read_store_files(processed)
    exported_files = to_sorted_tuples(
        models.export_stored_models(processed, "calm"), "workflow", "file_name"
    )
    new_files = {
        file_key: text
        for file_key, text in read_store_files(processed).items()
        if file_key not in files_before
    }
    manifest = new_files.pop(("calm", "manifest.csv"))
    assert sorted(new_files) == exported_files and len(exported_files) == 4
    assert [
        ("calm", line.split(",")[0]) for line in manifest.splitlines()[1:]
    ] == exported_files
    deployment = ElementTree.fromstring(
        new_files["calm", "simgrid_files/deployment_calm.xml"]
    )
    assert len(deployment) == processed.read("deployments", "calm").count() // 2
    assert all(
        ElementTree.fromstring(text).tag == "platform" for text in new_files.values()
    )


def test_simulation_runs_raises_for_unknown_workflow(spark, awkward_dir):
    with pytest.raises(UnknownWorkflowError, match="BUSY"):
        models.simulation_runs(spark, awkward_dir, workflow="BUSY")


@pytest.mark.parametrize(
    "job",
    [
        processing.process_workflows,
        processing.build_result_folders,
        processing.audit_result_folders,
        processing.regenerate_from_csv,
        models.generate_platform,
        models.generate_deployment,
        models.generate_run_parameters,
        models.export_model_xml,
        report.workflow_report,
    ],
)
def test_unknown_workflow_raises_and_writes_nothing(spark, awkward_dir, tmp_path, job):
    with pytest.raises(UnknownWorkflowError, match="BUSY"):
        job(spark, awkward_dir, str(tmp_path), workflow="BUSY")
    assert not list(tmp_path.iterdir())


def test_regenerate_replaces_models_only_for_complete_folders(
    spark, awkward_dir, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    original_df = models.generate_deployment(spark, awkward_dir, store.root)
    regenerated_df = processing.regenerate_from_csv(spark, awkward_dir, store.root)

    assert to_sorted_tuples(regenerated_df.select("workflow").distinct()) == [
        ("busy",),
        ("calm",),
    ]
    unchanged_df = original_df.where("workflow NOT IN ('busy', 'calm')")
    assert_same_rows(store.read("deployments"), regenerated_df.union(unchanged_df))
    for table in ("platforms", "run_parameters"):
        assert to_sorted_tuples(store.read(table).select("workflow").distinct()) == [
            ("busy",),
            ("calm",),
        ]
    assert dict(store.read("incomplete_folders").collect()) == {
        "Busy": ["catalog.csv"],
        "calm.2": ["worker_nodes.csv", "catalog.csv"],
        "only-catalog": ["db_dump.csv", "worker_nodes.csv", "file_transfer.csv"],
        "only-workers": ["db_dump.csv", "file_transfer.csv", "catalog.csv"],
    }


def test_all_charts_are_stored_and_preserved_after_single_workflow_report(
    spark, awkward_dir, tmp_path
):
    summaries_df = report.workflow_report(spark, awkward_dir, str(tmp_path))
    rerun_df = report.workflow_report(
        spark, awkward_dir, str(tmp_path), workflow="calm"
    )
    assert_same_rows(rerun_df, summaries_df.where("workflow = 'calm'"))
    store = ResultStore(spark, str(tmp_path))
    for chart in CHARTS:
        expected = run_sql(plain_sql.build_statement(chart), awkward_dir)
        assert_same_rows(store.read(chart).select(expected.column_names), expected)
    for metric in ("queuing", "download_time", "bandwidth"):
        outlier_count = sum(
            row.outliers for row in store.read(f"{metric}_boxplot").collect()
        )
        assert store.read(f"{metric}_outliers").count() == outlier_count
