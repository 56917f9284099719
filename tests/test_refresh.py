"""Archive refreshes use a single clock and are atomic and idempotent."""

from datetime import UTC, datetime

import pytest

from gridhaul.operators import jobs
from gridhaul.sources.store import ResultStore, build_workflow_filter
from tests.support import create_df, to_sorted_tuples

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
REFRESH_QUERIES = {
    "archived_job_dumps": "refreshed_jobs",
    "archived_worker_nodes": "refreshed_workers",
    "archived_file_transfers": "refreshed_transfers",
    "archived_input_catalog": "refreshed_catalog",
}


def test_small_workflow_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    df = create_df(spark, [(name,) for name in "abbc"], "workflow string")
    store = (
        ResultStore(spark, str(tmp_path)).replace(df, table=df).replace(df, table=df)
    )
    filtered_df = build_workflow_filter(
        create_df(spark, [("b",), ("c",)], "workflow string")
    )(store.read("table"))
    filtered_df.explain("formatted")
    assert "Or(EqualTo(workflow,b),EqualTo(workflow,c))" in capsys.readouterr().out
    assert to_sorted_tuples(filtered_df) == [("b",), ("b",), ("c",)]
