"""Tests for deriving a platform from transfers, on a workflow small enough to verify by hand."""

import pytest

from gridhaul.operators import connectivity, timeline
from gridhaul.plans.network import corrected_transfers, compute_measurements
from tests.support import create_df, to_sorted_tuples

CLUSTER = "wn-8cores-at-4800MIPS.a.xa"


def make_gate_transfers(job_id: int, host: str, release_ms: int) -> list[tuple]:
    transfers = [
        (host, "se.xa", 12, 500, 0),
        (host, "se.xa", 970_000, 2000, 1),
        ("se.xa", host, 1000, 500, 2),
        ("se.xa", host, 9_700_000, release_ms, 2),
        ("se.xa", host, 1000, 500, 2),
    ]
    return [
        ("w", 10 * job_id + i, 0, job_id, *transfer[:4], "gate", "A", transfer[4])
        for i, transfer in enumerate(transfers)
    ]


@pytest.fixture(scope="module")
def archive(spark):
    """Two jobs whose release downloads start together, with net durations of 10s and under 5s."""
    transfers = make_gate_transfers(1, "wn1.a.xa", 11_000) + make_gate_transfers(
        2, "wn2.a.xa", 5850
    )
    dumps = [
        (
            "w",
            job_id,
            "gate.sh",
            "n",
            "A",
            0,
            5,
            5,
            20,
            25,
            75,
            100 * job_id,
            3,
            98,
            "log",
        )
        for job_id in (1, 2)
    ]
    workers = [
        ("w", 0, f"wn{n}.a.xa", 8, "4801Mf", "1Gbps", "A", "xa", "se.xa")
        for n in (2, 1)
    ]
    return (
        create_df(spark, transfers, "file_transfers"),
        create_df(spark, dumps, "job_dumps"),
        create_df(spark, workers, "worker_nodes"),
    )


@pytest.fixture(scope="module")
def measured(archive):
    return compute_measurements(*archive)


def test_downloads_start_after_upload_test_and_upload_starts_at_upload_phase(archive):
    first_job_df = timeline.compute_timings(*archive[:2]).where("job_id = 1")
    assert to_sorted_tuples(first_job_df, "start_cs", "end_cs", "file_type") == [
        (500, 550, "Upload Test"),
        (550, 600, "Wrapper"),
        (600, 1700, "Release"),
        (1700, 1750, "Input"),
        (10_000, 10_200, "Partial Upload"),
    ]


def test_overlap_for_half_the_duration_gives_concurrency_of_four_thirds(archive):
    releases_df = corrected_transfers(*archive).where("file_type = 'Release'")
    assert to_sorted_tuples(
        releases_df, "bandwidth", "concurrency_se", "corrected_cluster_link"
    ) == [
        pytest.approx((7_760_000, 4 / 3, 7_760_000 * 4 / 3)),
        pytest.approx((16_000_000, 2, 32_000_000)),
    ]


def test_long_upload_chain_forms_single_storage_domain(either_spark):
    sites = [f"S{(7 * i + 3) % 40:02d}" for i in range(40)]
    edges = [
        (site, f"se{n + offset}") for n, site in enumerate(sites) for offset in (0, 1)
    ]
    rows = [
        ("w", seq, 0, 1, "host", se, 5, 5, "gate", site, 1)
        for seq, (site, se) in enumerate([*edges, ("se0", "S00")])
    ]
    domains_df = connectivity.storage_domains(
        create_df(either_spark, rows, "file_transfers")
    )
    sizes_df = domains_df.groupBy("domain", "sites", "ses").count()
    assert to_sorted_tuples(sizes_df) == [("S00", 40, 41, 81), ("se0", 1, 1, 2)]


def test_multi_hop_path_can_exceed_direct_link_bandwidth(spark):
    links = [
        ("w", "far", "A", "from", 1.0),
        ("w", "far", "B", "from", 9.0),
        ("w", "near", "B", "to", 7.0),
        ("w", "near", "A", "from", 8.0),
        ("w", "near", "C", "from", 2.0),
    ]
    schema = (
        "workflow string, se string, site_name string, direction string, max_bps double"
    )
    paths_df = connectivity.widest_paths(create_df(spark, links, schema)).where(
        "se = 'far'"
    )
    assert to_sorted_tuples(
        paths_df, "site_name", "width_bps", "min_hops", "direct_bps"
    ) == [
        ("A", 7.0, 1, 1.0),
        ("B", 9.0, 1, 9.0),
        ("C", 2.0, 3, None),
    ]
