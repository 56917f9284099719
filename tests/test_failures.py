"""Test failed-job diagnosis and job record repair on synthetic, deliberately truncated logs."""

from datetime import UTC, datetime, timedelta

from gridhaul.plans import extraction
from tests.support import to_sorted_tuples, write_data_folder

START = datetime(2024, 1, 1, tzinfo=UTC)
LINES = [
    "HOSTNAME=wn1.a.xa\nSITE_NAME=a\n",
    "[t] UploadCommand=lcg-cr Source=wn1 Destination=close.xa:8446 Size=12 Time=900ms\n",
    "[t] DownloadCommand=lcg-cp Source=x.xa far.xa:2811 Destination=wn1 Size=5000 Time=1500ms\n",
    "[t] Input download time: 3 seconds\n",
    "[t] Execution time: 60 seconds\n",
    "[t] UploadCommand=lcg-rep Source=close.xa:1 Destination=copy.xa:2 Size=700 Time=20ms\n",
    "[t] Results upload time: 2 seconds\n[t] Total running time: 65 seconds\n",
]


def job(
    job_id: int, status: str, *offsets_s: float | None, node: str | None = "n"
) -> tuple:
    """Build a job row; `offsets_s` are the known phase starts, from download onward, in seconds after START."""
    phase_starts = [
        None if s is None else START + timedelta(seconds=s)
        for s in (*offsets_s, *[None] * 4)
    ]
    return (
        "w",
        job_id,
        "gate.sh",
        node,
        "a",
        START,
        *phase_starts[:4],
        status,
        f"gate.sh-{job_id}",
    )


def make_logs(**texts: str) -> list[tuple]:
    return [
        ("w", f"gate.sh-{name[3:]}.sh.out", START, text) for name, text in texts.items()
    ]


def test_failure_phase_is_inferred_from_last_completed_phase_in_log(spark, tmp_path):
    texts = {f"job{n}": "".join(LINES[:n]) for n in (0, 2, 4, 5, 7)}
    jobs = [
        job(0, "CANCELLED"),
        job(2, "ERROR", 10.9),
        job(4, "STALLED", 10.9, 14.1),
        job(5, "ERROR", 10, 13, 73, 40),
        job(7, "ERROR", None, 13, 73, 75),
        job(9, "STALLED", 10, 5),
        *(
            job(10 + n, status)
            for n, status in enumerate(["COMPLETED", "RUNNING", "error"])
        ),
    ]
    data_dir = write_data_folder(tmp_path, jobs_raw=jobs, job_logs=make_logs(**texts))
    failures_df = extraction.diagnose_failed_jobs(spark, data_dir)
    assert to_sorted_tuples(failures_df.drop("workflow", "status", "site")) == [
        (0, "empty_log", 0, 0, None, None),
        (2, "download", 1, 12, "close.xa", 0),
        (4, "compute", 2, 5012, "far.xa:2811", 4),
        (5, "upload", 2, 5012, "far.xa:2811", 63),
        (7, "finished", 3, 5712, "copy.xa", None),
        (9, "no_log", 0, 0, None, 0),
    ]


def test_ignores_truncated_transfer_lines(spark, tmp_path):
    line = LINES[1].rstrip()
    texts = {f"job{length}": line[:length] for length in range(len(line) + 1)}
    jobs = [job(length, "ERROR") for length in range(len(line) + 1)]
    data_dir = write_data_folder(tmp_path, jobs_raw=jobs, job_logs=make_logs(**texts))
    failures_df = extraction.diagnose_failed_jobs(spark, data_dir).where(
        "transfers > 0"
    )
    assert to_sorted_tuples(failures_df, "job_id", "wasted_bytes") == [(len(line), 12)]


def test_repair_report_lists_missing_fields_and_discard_reasons(spark, tmp_path):
    texts = {
        "job1": "".join(LINES),
        "job2": "".join(LINES[:4]),
        "job3": "".join(LINES[1:]),
    }
    nodes = {1: None, 2: "null", 3: "NULL", 4: None, 5: "wn5.a.xa"}
    jobs = [
        job(job_id, "COMPLETED", 10, 13, 73, 77, node=node)
        for job_id, node in nodes.items()
    ]
    jobs.append(job(6, "ERROR", node=None))
    data_dir = write_data_folder(tmp_path, jobs_raw=jobs, job_logs=make_logs(**texts))
    missing_fields = ["compute_duration", "upload_duration", "total_duration"]
    assert to_sorted_tuples(
        extraction.explain_job_repairs(spark, data_dir).drop("workflow")
    ) == [
        (1, "repaired", "wn1.a.xa", [], -2),
        (2, "repaired", "wn1.a.xa", missing_fields, None),
        (3, "no_host", None, None, None),
        (4, "no_log", None, None, None),
    ]
    assert to_sorted_tuples(extraction.extract_job_dump(spark, data_dir), "job_id") == [
        (1,),
        (2,),
        (5,),
    ]
