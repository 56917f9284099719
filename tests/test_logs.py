"""Tests for log parsing and job repair, using a single log with known values."""

from datetime import UTC, datetime, timedelta

import pytest

from gridhaul.operators import logs
from gridhaul.plans.extraction import Extraction, build_input_catalog
from gridhaul.sources.job_database import COLUMNS, to_jobs_raw
from tests.support import create_df, to_sorted_tuples

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

# Synthetic test data.
LOG = """START date is 1704110400
PARENT_JOBID=1
JOBID=7
HOSTNAME=wn-03.site.xa
SITE_NAME=North-T2
DPM_HOST=near.site.xa
VO_BIOMED_DEFAULT_SE=DPM_HOST
--- uname ---
Linux wn-03 4.4.4-generic
  NetSpeed = unknown
processor\t: 0
bogomips\t: 4805.18
processor\t: 1
bogomips\t: 4805.17
[t] UploadCommand=lcg-cr Source=alias Destination=near.site.xa:8446 Size=12 Time=800ms
[t] lcg-cp -v --connect-timeout 10 lfn:/store/x file:/scratch/owner_beam.zip
[t] copy finished
[t] DownloadCommand=lcg-cp Source=down.xb far.xb:8446 Destination=alias Size=5000 Time=1500ms
[t] lcg-cp -v --connect-timeout 10 lfn:/store/x file:/scratch/beam.zip
[t] copy finished
[t] CacheCommand=cp Source=cache Destination=alias Size=5001 Time=3ms
[t] lcg-cp -v --connect-timeout 10 lfn:/store/y file:/scratch/lost.zip
[t] copy failed with status 1
[t] trying again
[t] Input download time: 4 seconds
[t] Execution time: 100 seconds
[t] UploadCommand=lcg-cr Source=alias Destination=near.site.xa Size=900 Time=2250ms
[t] UploadCommand=lcg-rep Source=near.site.xa:1 Destination=far.xb:2 Size=900 Time=70ms
[t] Results upload time: n/a seconds
[t] Total running time: 107 seconds
"""


def job(
    job_id: int, node: str | None, status: str = "COMPLETED", queued: float = 10.9
) -> tuple:
    phase_times = [
        NOON + timedelta(seconds=offset) for offset in (queued, 31.1, 40, 50, 60)
    ]
    return (
        "w",
        job_id,
        "gate.sh",
        node,
        "south",
        *phase_times,
        status,
        f"gate.sh-{job_id}",
    )


@pytest.fixture(scope="module")
def steps(spark) -> Extraction:
    log_rows = [
        ("w", "gate.sh-7.sh.out", NOON, LOG),
        ("w", "gate.sh-7.sh.err", NOON, LOG),
        ("w", "gate.sh-8.sh.out", NOON, LOG[: LOG.index("HOSTNAME")]),
    ]
    job_rows = [
        job(6, "a.xa", "ERROR", queued=0),
        job(7, "NULL"),
        job(8, None),
        job(9, "wn-030.xa"),
    ]
    return Extraction(
        create_df(spark, log_rows, "job_logs"),
        create_df(spark, job_rows, "jobs_raw"),
        create_df(spark, [("xa",), ("xb",)], "host_suffixes"),
        logs.phase_section,
        logs.transfer_section,
        logs.sighting_section,
    )


def test_extracts_machine_facts_from_complete_logs_only(steps):
    expected_facts = (
        "wn-03",
        2,
        "4805.18Mf",
        "1000Mbps",
        "NORTH-T2",
        "wn-03",
        "near.site.xa",
    )
    assert to_sorted_tuples(logs.extract_machine_facts(steps.parsed)) == [
        ("w", "gate.sh-7.sh.out", 7, "gate", 1704110400, *expected_facts)
    ]


def test_backfills_missing_workers_from_logs_and_offsets_times_from_first_job_of_any_status(
    steps,
):
    assert to_sorted_tuples(
        steps.repaired_jobs.drop("workflow", "command", "log_file")
    ) == [
        (
            7,
            "wn-03.site.xa",
            "NORTH-T2",
            10,
            21,
            31,
            4,
            35,
            100,
            135,
            None,
            107,
            "repaired",
        ),
        (8, None, None, 10, 21, 31, None, None, None, None, None, None, "discarded"),
        (9, "wn-030.xa", "SOUTH", 10, 21, 31, 9, 40, 10, 50, 10, 29, "intact"),
    ]


def test_resolves_short_hostname_only_at_dot_boundary(steps):
    assert to_sorted_tuples(steps.completions) == [
        ("w", "wn-03", 1, "wn-03.site.xa", "xa")
    ]
    assert to_sorted_tuples(steps.workers(), "name", "country") == [
        ("wn-03.site.xa", "xa")
    ]


def test_transfers_use_worker_hostname_and_order_uploads_first(steps):
    assert to_sorted_tuples(
        steps.transfers(), "seq", "source", "destination", "file_size", "up_down"
    ) == [
        (1, "wn-03.site.xa", "near.site.xa", 12, 0),
        (2, "wn-03.site.xa", "near.site.xa", 900, 1),
        (3, "far.xb:8446", "wn-03.site.xa", 5000, 2),
    ]


def test_input_catalog_attributes_cache_hits_to_close_se_and_skips_failed_copies(steps):
    expected = [("w", "inputs/gate/beam.zip", 5000, "far.xb:near.site.xa")]
    assert to_sorted_tuples(build_input_catalog(steps.parsed)) == expected


def test_real_times_exclude_upload_tests_and_replications(steps):
    assert to_sorted_tuples(logs.real_times(steps.parsed)) == [
        ("w", "gate.sh-7.sh.out", 7, 1.5, 2.25)
    ]


def test_converts_scheduler_table_to_declared_schema(spark):
    expected_df = create_df(spark, [job(7, None)], "jobs_raw")
    source_df = expected_df.selectExpr(
        *(f"string({target}) AS {source}" for target, source in COLUMNS.items())
    )
    converted_df = to_jobs_raw(source_df, "w")
    assert converted_df.dtypes == expected_df.dtypes
    assert converted_df.collect() == expected_df.collect()
