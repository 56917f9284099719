"""Store job results as Parquet tables with atomic multi-table commits.

Overwriting in place is not atomic: a job that fails midway leaves some tables updated, some stale
and one partially written. Instead, each run writes a new partition of each table, called a
*release*, and commits it by adding one small manifest file::

    <root>/_tables/<table>/release=<id>/part-*.parquet
    <root>/_tables/published/00000001.json

Readers only see published releases. Files are never modified or deleted, so a failure cannot lose
data and a restart cannot duplicate it. A store supports only one writer at a time.

Results are written, replaced and read per workflow. Each file holds a range of workflows, so
reading one workflow can skip other files using Parquet statistics. Partitioning by workflow would
create millions of files of a few kilobytes; if workflows are few and large, enable it with
``spark.gridhaul.folderPerWorkflow``.

Workflow names never start with an underscore, so result folders can share a root with the tables.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from gridhaul.filesystem import Folder
from gridhaul.operators.groups import Transformation, lookup, get_max_group_rows
from gridhaul.operators.membership import sparse_lookup
from gridhaul.schemas import Columns, to_ddl
from gridhaul.workspace import background_jobs, new_result_path, stage

FOLDER_PER_WORKFLOW_SETTING = "spark.gridhaul.folderPerWorkflow"
COVERED_WORKFLOWS = "covered_workflows"
TABLES_FOLDER = "_tables"
# Maximum number of workflows to push down as literal predicates, which enables data skipping.
MAX_NAMED_WORKFLOWS = 100
# Spark estimates the size of later releases' keys from their file size, text columns included.
# Above this threshold it would shuffle the whole table for the join, so the keys are materialized
# and measured instead.
SMALL_RELEASES_BYTES = 8 << 20


class UnknownTableError(LookupError):
    """Raised when no release has published the requested table."""


@dataclass(frozen=True)
class TableChange:
    """Manifest entry describing how one release changed one table.

    Earlier rows are superseded if their `keys` appear in the release's partition of `keys_table`.
    If `is_whole` is set, the change is a full overwrite and supersedes all earlier rows.
    """

    release: str
    columns: Columns
    keys: Sequence[str] = ()
    keys_table: str | None = None
    is_whole: bool = False


def by_workflow(
    rows: DataFrame, in_ranges: bool = True, drop_copies: bool = False
) -> DataFrame:
    """Cluster rows by workflow into evenly sized output partitions.

    Large workflows are split into buckets of consecutive transfers, jobs or lines, falling back to
    a row hash. Range partitioning samples the input, which evaluates its last stage twice; set
    `in_ranges` to False to hash partition instead. Duplicates land in the same partition, so
    `drop_copies` removes them without an extra shuffle.
    """
    if "workflow" not in rows.columns:
        return rows.distinct() if drop_copies else rows
    seq_col = next(
        (name for name in ("seq", "line_no", "job_id") if name in rows.columns), None
    )
    bucket = (
        f"{seq_col} div {get_max_group_rows(rows.sparkSession)}"
        if seq_col
        else "xxhash64(*)"
    )
    bucketed = rows.withColumn("_run", expr(bucket if seq_col or in_ranges else "0"))
    keys = ("workflow", "_run")
    clustered = (
        bucketed.repartitionByRange(*keys)
        if in_ranges
        else bucketed.hint("rebalance", *keys)
    )
    clustered = clustered.distinct() if drop_copies else clustered
    return clustered.drop("_run").sortWithinPartitions("workflow")


def build_workflow_filter(workflows: DataFrame) -> Transformation:
    """Return a transformation that filters stored tables to `workflows`.

    `workflows` must be staged and distinct. For a small set of workflows, predicate pushdown limits
    the scan to their files, regardless of table size.
    """
    names = [row.workflow for row in workflows.take(MAX_NAMED_WORKFLOWS + 1)]
    if len(names) > MAX_NAMED_WORKFLOWS:
        return lambda rows: lookup(rows, workflows, ["workflow"], "left_semi")
    matches_workflow = reduce(
        or_, (col("workflow") == name for name in names), lit(False)
    )
    return lambda rows: rows.where(matches_workflow)


class ResultStore:
    """Versioned tables under `root`, by default a new path in the session's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_result_path(spark)).path
        self.tables_folder = f"{self.root}/{TABLES_FOLDER}"
        self._published = Folder(spark, f"{self.tables_folder}/published")
        # Published manifests are immutable, so they are safe to cache.
        self._manifest = cache(
            lambda n: json.loads(self._published.read_text(_file_name(n)))
        )

    def __contains__(self, table: str) -> bool:
        return bool(self._changes(table))

    def read(self, table: str, workflow: str | None = None) -> DataFrame:
        """Read the current snapshot of a table, optionally filtered to one workflow.

        Later releases do not affect the returned DataFrame.
        """
        changes = self._changes(table)
        if not changes:
            raise UnknownTableError(f"no table {table!r} is published in {self.root}")
        matches_workflow = (
            lit(True) if workflow is None else col("workflow") == workflow
        )
        rows = self._load(table, changes).where(matches_workflow)
        if superseding := [change for change in changes[:-1] if change.keys]:
            keys = superseding[0].keys
            keys_table = superseding[0].keys_table
            rank = array_position(
                lit([change.release for change in changes]), col("release")
            )
            key_rows = self._load(keys_table, superseding)
            key_rows = (
                key_rows.where(matches_workflow) if "workflow" in keys else key_rows
            )
            latest_per_key = key_rows.groupBy(*keys).agg(F.min(rank).alias("_newest"))
            if self._size(keys_table, superseding) <= SMALL_RELEASES_BYTES:
                rows = lookup(rows, latest_per_key, keys)
            else:
                rows = sparse_lookup(rows, stage(latest_per_key), keys, "left")
            rows = rows.where(rank <= coalesce("_newest", rank))
        return rows.select(*changes[0].columns)

    def workflows(self, table: str) -> DataFrame:
        """Return a table's workflows, including those whose rows were replaced by an empty result.

        The output is not deduplicated.
        """
        current = self.read(table).select("workflow")
        if changes := [
            change for change in self._changes(table) if change.keys == ["workflow"]
        ]:
            return current.union(
                self._load(changes[0].keys_table, changes).select("workflow")
            )
        return current

    @contextmanager
    def release(self, workflows: DataFrame | None = None) -> Iterator["Release"]:
        """Open a release and publish its writes atomically if the block exits without an error.

        `workflows` is any DataFrame listing the workflows whose results `Release.replace` replaces.
        """
        release = Release(self, covers_workflows=workflows is not None)
        with background_jobs(self.spark) as submit:
            if workflows is not None:
                names = workflows.select("workflow").distinct()
                submit(names.write.parquet, release.folder(COVERED_WORKFLOWS))
            yield release
        self._publish(release.changes)

    def replace(self, workflows: DataFrame, **tables: DataFrame) -> "ResultStore":
        """Write tables concurrently and atomically replace the existing rows of `workflows`."""
        with self.release(workflows) as release, background_jobs(self.spark) as submit:
            for table, rows in tables.items():
                submit(release.replace, table, rows)
        return self

    def overwrite(self, **tables: DataFrame) -> "ResultStore":
        """Write tables concurrently and atomically replace their entire contents."""
        with self.release() as release, background_jobs(self.spark) as submit:
            for table, rows in tables.items():
                submit(release.overwrite, table, rows)
        return self

    def compact(self, table: str, max_releases: int = 1) -> None:
        """Compact a table into a single release if it spans more than `max_releases`."""
        if len(self._changes(table)) > max_releases:
            self.overwrite(**{table: self.read(table)})

    def _load(self, table: str, changes: Sequence[TableChange]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**changes[0].columns, "release": "string"})
        )
        folders = self._folders(table, changes)
        return reader.option("basePath", f"{self.tables_folder}/{table}").parquet(
            *folders
        )

    def _size(self, table: str, changes: Sequence[TableChange]) -> int:
        return sum(
            Folder(self.spark, folder).size()
            for folder in self._folders(table, changes)
        )

    def _folders(self, table: str, changes: Sequence[TableChange]) -> list[str]:
        return [
            f"{self.tables_folder}/{table}/release={change.release}"
            for change in changes
        ]

    def _publish(self, changes: dict[str, TableChange]) -> None:
        for table, new in changes.items():
            for old in self._changes(table) if new.keys else ():
                if old.keys and (old.keys, old.keys_table) != (
                    list(new.keys),
                    new.keys_table,
                ):
                    raise ValueError(f"table {table!r} is already kept by other keys")
        entries = {table: asdict(change) for table, change in changes.items()}
        self._published.write_text(_file_name(self._count() + 1), json.dumps(entries))

    def _changes(self, table: str) -> list[TableChange]:
        """Return a table's changes, newest first, back to and including its last full overwrite."""
        changes: list[TableChange] = []
        for number in range(self._count(), 0, -1):
            if entry := self._manifest(number).get(table):
                changes.append(TableChange(**entry))
                if changes[-1].is_whole:
                    break
        return changes

    def _count(self) -> int:
        """Count published releases by exponential search, as streams create too many to list."""

        def is_unpublished(number: int) -> bool:
            return _file_name(number) not in self._published

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)


class Release:
    """The unpublished output of one run. Each write method returns the rows it wrote."""

    def __init__(self, store: ResultStore, covers_workflows: bool):
        self.changes: dict[str, TableChange] = {}
        self._spark = store.spark
        self._root = store.tables_folder
        self._covers_workflows = covers_workflows
        self._id = uuid.uuid4().hex

    def folder(self, name: str) -> str:
        """Return this release's partition path for a table or a set of files."""
        return f"{self._root}/{name}/release={self._id}"

    def replace(self, table: str, rows: DataFrame, arranged: bool = False) -> DataFrame:
        """Replace all rows of the release's workflows, including workflows with no new rows.

        Set `arranged` if `rows` has already been clustered with `by_workflow`.
        """
        if not self._covers_workflows:
            raise ValueError("this release was opened without the workflows to replace")
        rows = rows if arranged else by_workflow(rows)
        return self._write(table, rows, keys=["workflow"], keys_table=COVERED_WORKFLOWS)

    def replace_in(
        self, table: str, rows: DataFrame, workflows: DataFrame
    ) -> DataFrame:
        """Like `replace`, but for a table-specific set of `workflows`."""
        keys_table = f"{table}_workflows"
        workflows.select("workflow").distinct().write.parquet(self.folder(keys_table))
        return self._write(
            table, by_workflow(rows), keys=["workflow"], keys_table=keys_table
        )

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `rows` on `keys`, evaluating the input only once."""
        return self._write(
            table, by_workflow(rows, in_ranges=False), keys=keys, keys_table=table
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table."""
        return self._write(table, by_workflow(rows))

    def overwrite(
        self, table: str, rows: DataFrame, drop_copies: bool = False
    ) -> DataFrame:
        """Overwrite the entire table, dropping exact duplicates if `drop_copies` is set."""
        return self._write(
            table, by_workflow(rows, drop_copies=drop_copies), is_whole=True
        )

    def written(self, table: str) -> DataFrame:
        """Read back the rows that this release wrote to a table."""
        columns = self.changes[table].columns
        return (
            self._spark.read.schema(to_ddl(columns))
            .parquet(self.folder(table))
            .select(*columns)
        )

    def _write(self, table: str, rows: DataFrame, **change_fields) -> DataFrame:
        per_workflow = (
            self._spark.conf.get(FOLDER_PER_WORKFLOW_SETTING, "false") == "true"
        )
        partition_columns = (
            ["workflow"] if per_workflow and "workflow" in rows.columns else None
        )
        rows.write.parquet(self.folder(table), partitionBy=partition_columns)
        self.changes[table] = TableChange(self._id, dict(rows.dtypes), **change_fields)
        return self.written(table)


def _file_name(number: int) -> str:
    return f"{number:08d}.json"
