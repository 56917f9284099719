"""Streaming tests with manually supplied batches: late data, duplicates, restarts and retries."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from gridhaul import workspace
from gridhaul.filesystem import Folder
from gridhaul.plans import plain_sql
from gridhaul.sources.store import ResultStore
from gridhaul.streaming import feeds, streams
from gridhaul.streaming.backfill import DEFAULT_DELIVERIES, replay
from tests.support import assert_same_rows, create_df, run_sql, to_sorted_tuples

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def make_log(job_id: int, start: int = 0, se: str = "se.xa", size: int = 1) -> tuple:
    # Synthetic log content.
    text = f"""START date is {start}
HOSTNAME=wn{job_id}.xa
SITE_NAME=site{job_id}
uname
Linux wn.xa
[t] lcg-cp -v --connect-timeout 1 file:/in.zip

[t] DownloadCommand=lcg-cp Source={se} Destination=wn.xa Size={size} Time=5ms
[t] Total running time: 9 seconds
"""
    return "w", f"gate.sh-{job_id}.sh.out", NOON, text


class StreamHarness:
    """Appends rows to a stream's input directory and restarts the stream after each delivery."""

    def __init__(self, spark, stream: feeds.Stream, folder):
        self.spark = spark
        self.stream = stream
        self.folder = folder

    def deliver(self, **tables: list[tuple]):
        input_dir = f"{self.folder}/inbox"
        out_dir = f"{self.folder}/out"
        for table, rows in tables.items():
            create_df(self.spark, rows, table).write.mode("append").parquet(
                f"{input_dir}/{table}"
            )
        self.stream.start(self.spark, input_dir, out_dir).awaitTermination()
        return self.stream.read(self.spark, out_dir)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit so the batch reruns, simulating a post-write crash."""
        commits_dir = (
            Path(self.stream.home(f"{self.folder}/out")) / "progress" / "commits"
        )
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return lambda stream: StreamHarness(session, stream, tmp_path)


def test_retried_batch_is_appended_exactly_once(feed):
    transfers = feed(streams.LOG_TRANSFERS)
    transfers.deliver(job_logs=[make_log(1)])
    transfers.forget_last_commit()
    result_df = transfers.deliver(job_logs=[make_log(2)])
    assert to_sorted_tuples(result_df, "site_name") == [("SITE1",), ("SITE2",)]


def test_late_log_is_counted_without_overwriting_worker_attributes(feed):
    registry = feed(streams.WORKER_REGISTRY)
    columns = ("logs", "first_ts", "last_ts", "site_name")
    assert to_sorted_tuples(
        registry.deliver(job_logs=[make_log(1, start=20)]), *columns
    ) == [(1, 20, 20, "SITE1")]
    assert to_sorted_tuples(
        registry.deliver(job_logs=[make_log(2, start=10)]), *columns
    ) == [(2, 10, 20, "SITE1")]
    registry.forget_last_commit()
    assert to_sorted_tuples(
        registry.deliver(job_logs=[make_log(3, start=20)]), *columns
    ) == [(3, 10, 20, "SITE3")]


def test_late_log_with_lowest_file_name_moves_its_storage_element_first(
    feed, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_RELEASES", 1)
    catalog = feed(streams.LIVE_CATALOG)
    columns = ("file_size", "locations")
    initial_logs = [make_log(5, se="a.xa", size=5), make_log(7, se="b.xa", size=7)]
    assert to_sorted_tuples(catalog.deliver(job_logs=initial_logs), *columns) == [
        (5, "a.xa:b.xa")
    ]
    catalog.forget_last_commit()
    assert to_sorted_tuples(
        catalog.deliver(job_logs=[make_log(1, se="b.xa")]), *columns
    ) == [(1, "b.xa:a.xa")]


def test_catalog_batch_does_not_read_store_or_stage_data(feed, monkeypatch):
    catalog = feed(streams.LIVE_CATALOG)
    catalog.deliver(job_logs=[make_log(5, se="a.xa")])
    with monkeypatch.context() as patch:
        patch.setattr(ResultStore, "_load", None)
        patch.setattr(workspace, "scratch_folder", None)
        patch.setattr(feeds.Stream, "read", lambda *_: None)
        catalog.deliver(job_logs=[make_log(1, se="b.xa")])
    assert to_sorted_tuples(catalog.deliver(), "locations") == [("b.xa:a.xa",)]


def test_incomplete_jobs_sharing_a_log_are_joined_across_partitions(feed):
    job_fields = "gate.sh", None, None, *[NOON] * 5, "COMPLETED", "gate.sh-1"
    incomplete_jobs = [("w", job_id, *job_fields) for job_id in range(64)]
    result_df = feed(streams.REPAIRED_JOBS).deliver(
        jobs_raw=incomplete_jobs, job_logs=[make_log(1)]
    )
    assert to_sorted_tuples(result_df, "job_id", "name") == [
        (n, "wn1.xa") for n in range(64)
    ]
    assert result_df.selectExpr("input_file_name()").distinct().count() == 2


def test_link_bandwidth_deduplicates_across_batches_and_counts_late_rows(feed):
    def make_transfer(seq: int, ts: int) -> tuple:
        return "w", seq, ts, 1, "se.xa", "wn.xa", 100, 2000, "gate", "A", 2

    links = feed(streams.LINK_BANDWIDTH)
    links.deliver(
        file_transfers=[
            make_transfer(1, 0),
            make_transfer(1, 0),
            make_transfer(2, 10**9),
        ]
    )
    result_df = links.deliver(
        file_transfers=[make_transfer(1, 0), make_transfer(3, 3599)]
    )
    assert to_sorted_tuples(result_df, "transfers", "bytes", "avg_bps") == [
        (1, 100, 800.0),
        (2, 200, 800.0),
    ]


def test_job_log_join_state_survives_restart(feed):
    def make_incomplete_job(job_id: int) -> tuple:
        return (
            "w",
            job_id,
            "gate.sh",
            "null",
            None,
            *[NOON] * 5,
            "COMPLETED",
            f"gate.sh-{job_id}",
        )

    repairs = feed(streams.REPAIRED_JOBS)
    assert repairs.deliver(
        jobs_raw=[make_incomplete_job(1), make_incomplete_job(3)],
        job_logs=[make_log(2)],
    ).isEmpty()
    result_df = repairs.deliver(
        jobs_raw=[make_incomplete_job(2)], job_logs=[make_log(1)]
    )
    assert to_sorted_tuples(result_df, "job_id", "name") == [
        (1, "wn1.xa"),
        (2, "wn2.xa"),
    ]


def test_interrupted_replay_resumes_and_preserves_session_config(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    stream = streams.PHASE_BINS
    original_hand_over = Folder.hand_over
    original_settings = dict(session.conf.getAll)

    def fail_on_second_delivery(
        source_folder: Folder, name: str, target_folder: Folder
    ) -> None:
        if target_folder.names():
            raise ConnectionError("stopped")
        original_hand_over(source_folder, name, target_folder)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "hand_over", fail_on_second_delivery)
        replay(stream, session, awkward_dir, str(tmp_path))

    expected = run_sql(plain_sql.build_statement("stream_phase_bins"), awkward_dir)
    for _ in range(2):
        assert_same_rows(replay(stream, session, awkward_dir, str(tmp_path)), expected)
    assert (
        len(list(tmp_path.glob("streams/*/progress/commits/[0-9]*")))
        == DEFAULT_DELIVERIES
    )
    assert session.conf.getAll == original_settings
