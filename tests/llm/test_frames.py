"""Test that selective joins return the same rows with broadcast, prefilter and shuffle plans."""

from collections import Counter

import pytest

from gridhaul.llm import frames
from gridhaul.operators.membership import MAX_FILTER_BYTES_SETTING
from gridhaul.workspace import stage
from tests.llm.support import create_documents_df, with_conflicting_columns

NO_BROADCAST = {
    frames.MAX_BROADCAST_ROWS_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
PLAN_SETTINGS = {
    "broadcast": {},
    "filter": NO_BROADCAST,
    "shuffle": NO_BROADCAST | {MAX_FILTER_BYTES_SETTING: 0},
}
LOOKUP_ROWS = [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "")]
UNMATCHED_ROWS = [
    (1, "b"),
    (None, "a"),
    (None, None),
    (4, "long " * 50_000),
    (5, "c"),
    (5, "c"),
]


def create_session(spark, plan: str):
    session = spark.newSession()
    for key, value in PLAN_SETTINGS[plan].items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("plan", PLAN_SETTINGS)
def test_joins_documents_on_id_and_text_and_preserves_columns(spark, plan):
    session = create_session(spark, plan)
    docs_df = with_conflicting_columns(
        create_documents_df(session, LOOKUP_ROWS + UNMATCHED_ROWS)
    )
    lookup_df = stage(
        frames.select_keyed_texts(create_documents_df(session, LOOKUP_ROWS))[
            frames.DOCUMENT_KEY
        ].distinct()
    )
    for how, expected in {
        "inner": LOOKUP_ROWS,
        "left_semi": LOOKUP_ROWS,
        "left_anti": UNMATCHED_ROWS,
    }.items():
        result_df = frames.join_documents_selective(docs_df, lookup_df, how)
        assert result_df.columns == docs_df.columns
        assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)
    assert (
        frames.join_documents_selective(
            docs_df, lookup_df.limit(0), "left_anti"
        ).count()
        == docs_df.count()
    )


@pytest.mark.parametrize("plan", PLAN_SETTINGS)
def test_filter_false_positives_do_not_affect_join_result(spark, plan):
    session = create_session(spark, plan)
    df = session.range(100_000)
    lookup_df = session.range(10_000)
    for how, expected in {
        "left_semi": (0, 9999),
        "left_anti": (10_000, 99_999),
    }.items():
        result_df = frames.join_selective(df, lookup_df, ["id"], how)
        min_id, max_id, count = result_df.selectExpr(
            "min(id)", "max(id)", "count(*)"
        ).first()
        assert (min_id, max_id) == expected and count == max_id - min_id + 1


def test_filter_is_applied_before_shuffle(spark, capsys):
    session = create_session(spark, "filter")
    frames.join_selective(
        session.range(1000), session.range(10), ["id"], "left_semi"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
