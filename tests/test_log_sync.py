"""Tests that the log table syncs incrementally and is read without shuffling log content."""

import os
import re
from pathlib import Path

import pytest

from gridhaul import cli
from gridhaul.operators.membership import MAX_FILTER_BYTES_SETTING
from gridhaul.sources import store as store_module
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import read_table, sync_logs
from tests.support import to_sorted_tuples

LOG_COLUMNS = "workflow", "file_name", "content"


def write_log_file(
    root: Path, workflow: str, name: str, text: str, mtime: float
) -> None:
    path = root / workflow / "out" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (mtime, mtime))


def test_only_new_and_modified_files_are_read(spark, tmp_path, capsys):
    root = tmp_path / "logs"
    data_dir = str(tmp_path / "data")
    write_log_file(root, "a", "1.sh.out", "begun", 1000.123456)
    write_log_file(root, "a", "2.sh.out", "", 1000)
    write_log_file(root, "b", "1.sh.out", "kept", 1000.5)
    assert sync_logs(spark, str(root), data_dir) == 3
    stored_paths = set(Path(data_dir).rglob("*"))
    assert sync_logs(spark, str(root), data_dir) == 0
    assert set(Path(data_dir).rglob("*")) == stored_paths

    write_log_file(root, "a", "1.sh.out", "begun and ended", 2000)
    write_log_file(root, "a", "2.sh.out", "restored", 500)
    write_log_file(root, "b", "1.sh.out", "changed without a trace", 1000.5)
    write_log_file(root, "c", "1.sh.out", "new", 10)
    assert cli.main(["sync-logs", str(root), data_dir], spark) == 0
    assert "3 files" in capsys.readouterr().out
    assert to_sorted_tuples(read_table(spark, data_dir, "job_logs"), *LOG_COLUMNS) == [
        ("a", "1.sh.out", "begun and ended"),
        ("a", "2.sh.out", "restored"),
        ("b", "1.sh.out", "kept"),
        ("c", "1.sh.out", "new"),
    ]

    assert sync_logs(spark, str(root / "c"), data_dir) == 0
    assert cli.main(["import", "logs", str(root), data_dir], spark) == 0
    current_rows = to_sorted_tuples(
        read_table(spark, data_dir, "job_logs"), *LOG_COLUMNS
    )
    assert len(current_rows) == 4 and current_rows[2] == (
        "b",
        "1.sh.out",
        "changed without a trace",
    )


@pytest.mark.parametrize(
    "limit, joins",
    [
        (1 << 20, ["BroadcastHashJoin"]),
        (1 << 14, ["SortMergeJoin", "BroadcastHashJoin", "BroadcastHashJoin"]),
        (0, ["SortMergeJoin"]),
    ],
    ids=["broadcast", "filter", "shuffle"],
)
def test_large_upserts_give_same_result_for_every_join_strategy(
    spark, tmp_path, monkeypatch, capsys, limit, joins
):
    monkeypatch.setattr(store_module, "SMALL_RELEASES_BYTES", 0)
    session = spark.newSession()
    session.conf.set(MAX_FILTER_BYTES_SETTING, limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = ResultStore(session, str(tmp_path))
    expected = {}
    for version, (start, end) in enumerate(
        [(0, 5000), (0, 400), (300, 600), (4900, 5100)]
    ):
        updates_df = session.range(start, end).selectExpr(
            "nullif(id, 0) AS item", f"{version} AS value"
        )
        with store.release() as release:
            release.upsert("results", updates_df, ["item"])
        expected |= {item or None: version for item in range(start, end)}

    current_df = store.read("results")
    current_df.explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == joins
    actual = current_df.collect()
    assert len(actual) == len(expected) and dict(actual) == expected
