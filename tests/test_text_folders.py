"""Round-trip tests for the text files in log folders and result folders."""

from collections import defaultdict

import pytest

from gridhaul.plans import extraction, models
from gridhaul.sources import log_folders, result_folders
from gridhaul.sources.tables import Tables, read_table
from tests.support import assert_same_rows, read_result_files, to_sorted_tuples

EXTRACTIONS = [
    (extraction.extract_job_dump, "job_dumps", "csv_files/db_dump.csv"),
    (extraction.extract_worker_nodes, "worker_nodes", "csv_files/worker_nodes.csv"),
    (
        extraction.extract_file_transfers,
        "file_transfers",
        "csv_files/file_transfer.csv",
    ),
    (
        extraction.extract_input_catalog,
        "input_catalog",
        "simgrid_files/LfcCatalog_{}.csv",
    ),
    (extraction.extract_real_times, "real_times", "timings/real_times.csv"),
]


def write_files(root, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_log_folders_round_trip(spark, awkward_dir, tmp_path):
    root = tmp_path / "with space"
    job_logs_df = Tables(spark, awkward_dir).job_logs
    assert log_folders.write_log_folders(job_logs_df, str(root)) == job_logs_df.count()
    for row in job_logs_df.collect():
        assert (
            root / row.workflow / "out" / row.file_name
        ).read_bytes() == row.content.encode()

    expected_df = job_logs_df.drop("modified_at")
    assert_same_rows(
        log_folders.read_log_folders(spark, str(root)).drop("modified_at"), expected_df
    )
    workflow_df = log_folders.read_log_folders(spark, str(root / "calm")).drop(
        "modified_at"
    )
    assert_same_rows(workflow_df, expected_df.where("workflow = 'calm'"))


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, split_bytes):
    lines = [f"{n}é\r" * (n % 5) if n % 3 else "" for n in range(300)]
    root = write_files(tmp_path, {"w/catalog.csv": "\n".join(lines)})
    result_df = result_folders.read_result_folders(spark, root, split_bytes)
    assert to_sorted_tuples(result_df, "line_no", "line") == list(
        enumerate(lines, start=1)
    )


def test_nested_results_use_top_level_folder_as_workflow_name(spark, tmp_path):
    files = {
        "wa/csv_files/file_transfer.csv": "a\n",
        "wb/csv_files/file_transfer.csv": "b\n",
        "wb/file_transfer.csv": "left over\n",
        "wb/simgrid_files/LfcCatalog_wb.csv": "",
        "wb/csv_files/notes.csv": "not a table\n",
    }
    assert to_sorted_tuples(
        result_folders.read_result_folders(spark, write_files(tmp_path, files))
    ) == [
        ("wa", "file_transfer.csv", 1, "a"),
        ("wb", "catalog.csv", 1, ""),
        ("wb", "file_transfer.csv", 1, "b"),
    ]


@pytest.mark.parametrize("job, table, path", EXTRACTIONS)
def test_extraction_writes_sorted_rows_per_workflow_and_is_idempotent(
    spark, splitting_spark, sample_dir, tmp_path, job, table, path
):
    layout = result_folders.TABLE_LAYOUTS[table]
    result_df = job(spark, sample_dir, str(tmp_path))
    written_files = read_result_files(tmp_path)

    expected = defaultdict(list)
    for row in result_df.collect():
        values = (row[name] for name in layout.columns)
        fields = (layout.null_texts[0] if value is None else value for value in values)
        sort_key = row[layout.order] is not None, row[layout.order]
        expected[row.workflow].append(
            (sort_key, layout.separator.join(map(str, fields)))
        )
    assert set(expected) <= {workflow for workflow, _ in written_files}
    for (workflow, file_name), text in written_files.items():
        header = [layout.header] if layout.header else []
        assert file_name == path.format(workflow)
        assert text.split("\n") == [
            *header,
            *(line for _, line in sorted(expected[workflow])),
            "",
        ]

    assert_same_rows(job(splitting_spark, sample_dir, str(tmp_path)), result_df)
    assert read_result_files(tmp_path) == written_files


@pytest.mark.parametrize("job", [models.export_model_xml])
def test_export_writes_identical_files_regardless_of_partitioning(
    spark, splitting_spark, sample_dir, tmp_path, job
):
    job(spark, sample_dir, str(tmp_path / "light"))
    job(splitting_spark, sample_dir, str(tmp_path / "heavy"))
    assert (
        read_result_files(tmp_path / "heavy")
        == read_result_files(tmp_path / "light")
        != {}
    )
