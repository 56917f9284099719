"""Check result lineage and replica placement against hand-computed cases and naive reference loops."""

import random
from collections import defaultdict
from itertools import count

from gridhaul.operators import lineage, replicas
from tests.support import create_df, to_sorted_tuples

LARGE_FILE_SIZE = 100_000_000


def upload(seq: int, ts: int, se: str = "a.xa", size: int = 5) -> tuple:
    return "w", seq, ts, seq, "wn.xa", se, size, 2000, "gate", "A", 1


def fetch(seq: int, ts: int, se: str = "a.xa", size: int = 5) -> tuple:
    return "w", seq, ts, 999, se, "wn.xa", size, 2000, "merge", "A", 2


def make_download(
    seq: int, se: str, site: str, size: int, time_ms: int, workflow: str = "w"
) -> tuple:
    return workflow, seq, 0, seq, se, "wn.xa", size, time_ms, "gate", site, 2


def trace_dataflow(spark, rows: list[tuple]) -> list[tuple]:
    """Match results to fetches, prepending the merge job's two input fetches, which look like result fetches."""
    transfers = create_df(
        spark, [fetch(-2, 99), fetch(-1, 99), *rows], "file_transfers"
    )
    return to_sorted_tuples(
        lineage.match_results_to_fetches(transfers), "result_seq", "fetch_seq", "status"
    )


def test_fetch_matches_oldest_available_result(spark):
    rows = [
        fetch(1, ts=5),
        upload(2, ts=20),
        upload(3, ts=10),
        upload(4, ts=10, se="b.xa"),
        fetch(5, ts=10, se="a.xa:8446"),
        fetch(6, ts=19),
        fetch(7, ts=30),
        fetch(8, ts=30, size=0),
    ]
    assert trace_dataflow(spark, rows * 2 + [upload(9, ts=None)]) == [
        (None, 1, "no_producer"),
        (None, 6, "no_producer"),
        (None, 8, "no_producer"),
        (2, 7, "merged"),
        (3, 5, "merged"),
        (4, None, "not_merged"),
    ]


def test_lineage_matches_fifo_reference_on_long_queues(either_spark):
    rng = random.Random(3)
    rows = [
        rng.choice([upload, fetch])(
            seq, rng.randrange(40), size=rng.choice([0, 5, 5, 5, seq])
        )
        for seq in range(300)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[1]))
    pending_results = [row for row in sorted_rows if row[8] == "gate"]
    expected = set()
    for row in (row for row in sorted_rows if row[8] == "merge"):
        if matched := next(
            (r for r in pending_results if r[6] == row[6] and r[2] <= row[2]), None
        ):
            pending_results.remove(matched)
        expected.add(
            (matched[1], row[1], "merged") if matched else (None, row[1], "no_producer")
        )
    expected |= {(row[1], None, "not_merged") for row in pending_results}

    actual = trace_dataflow(either_spark, rows + rows[:30])
    assert len(actual) == len(expected) and set(actual) == expected


def compute_placements(
    spark, downloads: list[tuple], catalog: list[tuple]
) -> list[tuple]:
    tables = create_df(spark, downloads, "file_transfers"), create_df(
        spark, catalog, "input_catalog"
    )
    return to_sorted_tuples(replicas.rank_placements(*tables))


def test_each_additional_replica_reports_only_marginal_savings(spark):
    """Downloads take 3 s from ``mid`` to either site, 2 s from ``near-a`` or ``twin-a`` to A, and 11 s from ``slow``."""
    link_durations = [
        ("mid", "A", 3),
        ("mid", "B", 3),
        ("near-a", "A", 2),
        ("twin-a", "A", 2),
    ]
    rate_samples = [
        make_download(n, *link, LARGE_FILE_SIZE, 1000 * s, "other")
        for n, (*link, s) in enumerate(link_durations)
    ]
    file_downloads = [
        make_download(n, "slow", site, LARGE_FILE_SIZE, 11_000)
        for n, site in enumerate("AAB")
    ]
    catalog = [
        ("w", "inputs/gate/release", LARGE_FILE_SIZE, "slow:"),
        ("w", "inputs/gate/same-size", LARGE_FILE_SIZE, None),
        ("w", "inputs/merge/another", LARGE_FILE_SIZE, None),
    ]
    assert compute_placements(spark, rate_samples + file_downloads * 2, catalog) == [
        ("w", "inputs/gate/release", 1, "mid", 24_000, 9000),
        ("w", "inputs/gate/release", 2, "near-a", 2000, 7000),
    ]


def test_placements_match_naive_greedy_reference(spark):
    rng = random.Random(5)
    storage_elements = "abcdeÉ"
    sizes = [7, 60_000_000, LARGE_FILE_SIZE]
    downloads = [
        make_download(
            seq,
            rng.choice(storage_elements),
            rng.choice("ABCDE"),
            rng.choice(sizes),
            rng.choice([900, 1001, 3000, 3000, 9000, 200_000_000]),
            rng.choice("vw"),
        )
        for seq in range(120)
    ]
    catalog = [
        (workflow, f"inputs/gate/{size}", size, rng.choice([None, "a", "b:c"]))
        for workflow in "vwx"
        for size in sizes
    ]

    valid_downloads = [row for row in downloads if row[7] > 1000]
    totals = defaultdict(lambda: (0, 0))
    for _, _, _, _, se, _, size, time_ms, _, site, _ in valid_downloads:
        if size >= 50_000_000:
            totals[se, site] = (
                totals[se, site][0] + size,
                totals[se, site][1] + time_ms - 1000,
            )
    rates = {
        link: max(total_bytes // total_ms, 1)
        for link, (total_bytes, total_ms) in totals.items()
    }

    def compute_cost(file_downloads: list[tuple], replica_locations: list[str]) -> int:
        rates_per_download = (
            [rates[se, row[9]] for se in replica_locations if (se, row[9]) in rates]
            for row in file_downloads
        )
        return sum(
            min([row[7], *(1000 + row[6] // rate for rate in available_rates)])
            for row, available_rates in zip(
                file_downloads, rates_per_download, strict=True
            )
        )

    expected = []
    for workflow, path, size, locations in catalog:
        file_downloads = [
            row for row in valid_downloads if (row[0], row[6]) == (workflow, size)
        ]
        replica_locations = locations.split(":") if locations else []
        for rank in count(1):
            remaining_ms, se = min(
                (compute_cost(file_downloads, [*replica_locations, se]), se)
                for se in storage_elements
            )
            if remaining_ms == compute_cost(file_downloads, replica_locations):
                break
            expected.append(
                (
                    workflow,
                    path,
                    rank,
                    se,
                    compute_cost(file_downloads, replica_locations) - remaining_ms,
                    remaining_ms,
                )
            )
            replica_locations.append(se)
    assert max(row[2] for row in expected) > 2
    assert compute_placements(spark, downloads + downloads[:9], catalog) == sorted(
        expected
    )


def test_placement_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(replicas, "PAIRS_PER_TASK", 1, raising=False)
    num_downloads = spark.sparkContext.defaultParallelism + 1
    rows = [
        make_download(n, "slow.xa", "A", LARGE_FILE_SIZE, 101_000)
        for n in range(num_downloads)
    ]
    rows += [
        make_download(num_downloads, "fast.xa", "A", LARGE_FILE_SIZE, 2000, "other")
    ]
    catalog_df = create_df(
        spark, [("w", "inputs/gate/a", LARGE_FILE_SIZE, "slow.xa")], "input_catalog"
    )
    placements_df = replicas.rank_placements(
        create_df(spark, rows, "file_transfers"), catalog_df
    )
    assert placements_df.rdd.getNumPartitions() == 2 * num_downloads
    assert to_sorted_tuples(placements_df, "se", "saved_ms") == [
        ("fast.xa", 99_000 * num_downloads)
    ]
