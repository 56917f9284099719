"""Scenario ranking does not repeat lookups for each scenario."""

from gridhaul.operators import validation
from gridhaul.plans import models


def test_each_path_link_is_looked_up_once_across_scenarios(
    spark, awkward_dir, monkeypatch
):
    original_lookup = validation.lookup
    lookup_calls = []

    def spy_lookup(df, lookup_df, keys, *args):
        if "id" in keys:
            lookup_calls.append((df, lookup_df))
        return original_lookup(df, lookup_df, keys, *args)

    monkeypatch.setattr(validation, "lookup", spy_lookup)
    models.rank_scenarios(spark, awkward_dir)
    ((hops_df, definitions_df),) = lookup_calls
    assert {
        row["count"] for row in hops_df.groupBy(validation.PATH_KEY).count().collect()
    } == {6}
    assert {
        row["count"]
        for row in definitions_df.groupBy("workflow", "id").count().collect()
    } == {1}
