"""The replica catalog of a workflow: each input file, its size and the SEs that served it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    size,
    sort_array,
    struct,
    when,
)

from gridhaul.functions.text import null_if_empty, split_non_empty

LOCATION_SEPARATOR = ":"
FILE = ["workflow", "file_path"]
REPLICA_KEY = [*FILE, "se"]


def first_observations(observations: DataFrame) -> DataFrame:
    """Return the first observation of each file on each SE, by log name and line number.

    To merge in new observations, apply the operator again to them together with the result.
    """
    first = F.min(struct("file_name", "line_no", "file_size")).alias("first")
    return observations.groupBy(*REPLICA_KEY).agg(first).select(*REPLICA_KEY, "first.*")


def build(replicas: DataFrame) -> DataFrame:
    """Build the catalog from `first_observations`, with the first size and SEs in first-seen order."""
    return _aggregate_entries(replicas, collect_list, col("seen.se"))


def build_from_revisions(revisions: DataFrame) -> DataFrame:
    """Like `build`, but from the accumulated incremental outputs of `first_observations`.

    Duplicates are dropped, so a file keeps multiple rows per SE only if a late-arriving log sorts first.
    """
    return _aggregate_entries(revisions, collect_set, array_distinct("seen.se"))


def changes(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the entries to upsert when merging an extracted catalog, with their ``action``.

    An existing file keeps its size and locations, and new SEs are appended.
    """
    existing = stored.select(*FILE, struct("file_size", "locations").alias("stored"))
    is_new = col("stored").isNull()
    old_ses = split_non_empty("stored.locations", LOCATION_SEPARATOR)
    new_ses = array_except(split_non_empty("locations", LOCATION_SEPARATOR), old_ses)
    all_ses = null_if_empty(array_join(concat(old_ses, new_ses), LOCATION_SEPARATOR))
    return (
        extracted.join(existing, FILE, "left")
        .where(is_new | (size(new_ses) > 0))
        .select(
            *FILE,
            coalesce("stored.file_size", "file_size").alias("file_size"),
            all_ses.alias("locations"),
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )


def _aggregate_entries(
    observations: DataFrame, collect_func: Callable[[Column], Column], ses: Column
) -> DataFrame:
    sorted_observations = sort_array(
        collect_func(struct("file_name", "line_no", "file_size", "se"))
    )
    return (
        observations.groupBy(*FILE)
        .agg(sorted_observations.alias("seen"))
        .select(
            *FILE,
            get("seen.file_size", 0).alias("file_size"),
            null_if_empty(array_join(ses, LOCATION_SEPARATOR)).alias("locations"),
        )
    )
