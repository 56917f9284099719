"""End-to-end CLI tests, from importing raw files to printing results."""

import pytest

from gridhaul.cli import main
from gridhaul.plans import all_jobs
from gridhaul.sources.tables import upsert_table, read_table
from tests.support import create_df, to_sorted_tuples, write_data_folder


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in all_jobs())


def test_log_import_is_idempotent_and_keeps_latest_version(spark, tmp_path):
    log_dir = tmp_path / "logs" / "w" / "out"
    data_dir = str(tmp_path / "data")
    log_dir.mkdir(parents=True)
    # Synthetic test files; the second log is still being written.
    complete_log = "[t] Total running time: 9 seconds\n"
    files = {
        "1.sh.out": complete_log,
        "2.sh.out": "[t] Tot",
        "3.sh.out": "",
        "1.sh.err": "oops",
    }
    for name, text in files.items():
        (log_dir / f"gate.sh-{name}").write_text(text)

    def import_and_get_inventory(output_name: str) -> list[tuple]:
        assert main(["import", "logs", str(tmp_path / "logs"), data_dir], spark) == 0
        assert (
            main(
                [
                    "run",
                    "log_inventory",
                    data_dir,
                    "--save",
                    f"{tmp_path}/{output_name}",
                ],
                spark,
            )
            == 0
        )
        return to_sorted_tuples(spark.read.parquet(f"{tmp_path}/{output_name}"))

    assert (
        import_and_get_inventory("first")
        == import_and_get_inventory("second")
        == [("w", 3, 1, 2, 1, 1, 41)]
    )
    (log_dir / "gate.sh-2.sh.out").write_text(complete_log)
    assert import_and_get_inventory("grown") == [("w", 3, 2, 1, 1, 1, 68)]


def test_upsert_replaces_job_with_changed_status(spark, tmp_path):
    def make_job(job_id: int, status: str) -> tuple:
        return "w", job_id, "gate.sh", *[None] * 7, status, "log"

    data_dir = write_data_folder(
        tmp_path, jobs_raw=[make_job(1, "RUNNING"), make_job(2, "ERROR")]
    )
    updates_df = create_df(
        spark, [make_job(1, "COMPLETED"), make_job(3, "QUEUED")], "jobs_raw"
    )
    upsert_table(updates_df, data_dir, "jobs_raw")
    actual = to_sorted_tuples(
        read_table(spark, data_dir, "jobs_raw"), "job_id", "status"
    )
    assert actual == [(1, "COMPLETED"), (2, "ERROR"), (3, "QUEUED")]


def test_suffix_import_trims_and_deduplicates(spark, tmp_path):
    (tmp_path / "suffixes.txt").write_text("xa \nxb\n\nxa\n")
    assert (
        main(
            ["import", "suffixes", f"{tmp_path}/suffixes.txt", f"{tmp_path}/data"],
            spark,
        )
        == 0
    )
    assert to_sorted_tuples(read_table(spark, f"{tmp_path}/data", "host_suffixes")) == [
        ("xa",),
        ("xb",),
    ]


def test_show_filters_stored_table_by_workflow(spark, awkward_dir, tmp_path, capsys):
    main(
        ["run", "generate_run_parameters", awkward_dir, "--out-dir", str(tmp_path)],
        spark,
    )
    assert "busy" in capsys.readouterr().out
    assert (
        main(["show", str(tmp_path), "run_parameters", "--workflow", "calm"], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.count("calm") == 2 and "busy" not in stdout


def test_unknown_workflow_or_table_exits_with_error_message(
    spark, awkward_dir, tmp_path, capsys
):
    assert (
        main(["run", "process_workflows", awkward_dir, "--workflow", "absent"], spark)
        == 1
    )
    assert main(["show", str(tmp_path), "absent"], spark) == 1
    assert capsys.readouterr().err.count("'absent'") == 2
