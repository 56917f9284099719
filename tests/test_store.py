"""Tests for the result store and the shared staging folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gridhaul import workspace
from gridhaul.sources import store as store_module
from gridhaul.sources.store import ResultStore, UnknownTableError, by_workflow
from tests.support import create_df, to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, list(values), "workflow string, item string, value long"
    )


def test_replace_affects_only_given_workflows_including_those_without_new_rows(
    store, rows
):
    initial_df = rows(("a", "x", 1), ("a", "y", 2), ("b", "x", 3), ("c", "x", 4))
    store.replace(initial_df, results=initial_df, others=initial_df)
    store.replace(rows(("a", "", 0), ("c", "", 0)), results=rows(("a", "z", 5)))
    assert to_sorted_tuples(store.read("results")) == [("a", "z", 5), ("b", "x", 3)]
    assert to_sorted_tuples(store.read("results", workflow="b")) == [("b", "x", 3)]
    assert to_sorted_tuples(store.read("others")) == to_sorted_tuples(initial_df)


def test_upsert_keeps_latest_row_per_key_and_is_null_safe(store, rows):
    batches = [
        [("a", "x", 1), ("a", None, 2)],
        [("a", None, 3), ("b", "x", 4)],
        [("b", "x", 5)],
    ]
    for batch in batches:
        with store.release() as release:
            release.upsert("results", rows(*batch), ["workflow", "item"])
    assert to_sorted_tuples(store.read("results")) == [
        ("a", None, 3),
        ("a", "x", 1),
        ("b", "x", 5),
    ]


def test_failed_release_publishes_no_tables(store, rows):
    store.overwrite(results=rows(("a", "x", 1)))
    failing_df = rows(("a", "x", 0)).selectExpr(
        "workflow", "raise_error('disk full') IS NULL AS lost"
    )
    with pytest.raises(Exception, match="disk full"):
        store.overwrite(results=rows(("a", "x", 2)), others=rows(), broken=failing_df)
    assert to_sorted_tuples(store.read("results")) == [("a", "x", 1)]
    with pytest.raises(UnknownTableError):
        store.read("others")


def test_overwrite_and_compaction_preserve_reader_snapshot_and_existing_files(
    store, rows, tmp_path
):
    snapshot_df = store.overwrite(results=rows(("a", "x", 1))).read("results")
    files = set(tmp_path.rglob("*"))
    store.overwrite(results=rows(("b", "x", 2))).compact("results")
    assert to_sorted_tuples(snapshot_df) == [("a", "x", 1)]
    assert to_sorted_tuples(store.read("results")) == [("b", "x", 2)]
    assert files <= set(tmp_path.rglob("*"))


def test_table_exceeding_max_releases_is_compacted(store, rows):
    for value in range(5):
        with store.release() as release:
            release.append("results", rows(("a", "x", value)))
        store.compact("results", max_releases=2)
    compacted_df = store.read("results")
    assert to_sorted_tuples(compacted_df, "value") == [(value,) for value in range(5)]
    assert len({Path(path).parent for path in compacted_df.inputFiles()}) <= 2


def test_table_can_be_partitioned_by_workflow(spark, rows, tmp_path):
    session = spark.newSession()
    df = rows(("a", "x", 1), ("b", "y", 2))
    session.conf.set(store_module.FOLDER_PER_WORKFLOW_SETTING, True)
    store = ResultStore(session, str(tmp_path))
    stored_df = store.replace(df, results=df).read("results")
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(df)
    assert {Path(path).parent.name for path in stored_df.inputFiles()} == {
        "workflow=a",
        "workflow=b",
    }
    store.replace(rows(("a", "", 0)), results=rows())
    assert to_sorted_tuples(store.read("results")) == [("b", "y", 2)]


def test_only_large_workflows_are_split_across_files(splitting_spark, tmp_path):
    records = [("large", seq) for seq in range(200)] + [
        ("small", seq) for seq in range(5)
    ]
    df = create_df(splitting_spark, records, "workflow string, seq long")
    stored_df = (
        ResultStore(splitting_spark, str(tmp_path))
        .overwrite(results=df)
        .read("results")
    )
    assert to_sorted_tuples(stored_df) == records
    files_df = stored_df.selectExpr("workflow", "input_file_name()").distinct()
    file_counts = dict(files_df.groupBy("workflow").count().collect())
    assert file_counts["small"] == 1 and file_counts["large"] > 1


def test_parquet_statistics_allow_file_skipping_by_workflow(splitting_spark, tmp_path):
    df = splitting_spark.range(600).selectExpr(
        "'w' || string(id % 200) AS workflow", "id"
    )
    ResultStore(splitting_spark, str(tmp_path)).replace(df, results=df)
    files = list(tmp_path.glob("_tables/results/*/*.parquet"))
    file_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics for file in files
    ]
    assert len(files) == 3
    assert (
        sum(
            stats.min <= f"w{n}" <= stats.max
            for stats in file_stats
            for n in range(200)
        )
        <= 202
    )


def test_changing_table_keys_is_rejected(store, rows):
    store.replace(rows(("a", "x", 1)), results=rows(("a", "x", 1)))
    with pytest.raises(ValueError, match="other keys"), store.release() as release:
        release.upsert("results", rows(("b", "x", 2)), ["item"])


def test_stage_writes_to_configured_shared_folder(spark, rows):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    files = workspace.stage(rows(("a", "x", 1))).inputFiles()
    assert files and all(shared_folder in path for path in files)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_deduplication_and_repartitioning_share_one_shuffle(spark, capsys):
    df = spark.range(40).selectExpr("string(id % 2) AS workflow", "id % 10 AS seq")
    partitioned_df = by_workflow(df, drop_copies=True)
    partitioned_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(row.seq for row in partitioned_df.collect()) == list(range(10))
