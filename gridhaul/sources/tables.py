"""Input tables, stored as Parquet files or folders named ``<table>.parquet`` in one data folder.

Once raw input has been imported into a table, the table is managed by the folder's `ResultStore`,
which supports upserts.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, xxhash64

from gridhaul.filesystem import Folder
from gridhaul.operators.groups import lookup
from gridhaul.operators.membership import sparse_lookup
from gridhaul.schemas import TABLES, to_ddl
from gridhaul.sources import log_folders
from gridhaul.sources.store import TABLES_FOLDER, ResultStore
from gridhaul.workspace import stage

# The smallest file split size that Spark uses.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Compact a table into a single release after this many imports have changed it.
MAX_IMPORTS = 16

# Upsert keys for each raw input table, identifying a file, a job or a suffix.
IMPORT_KEYS = {
    "job_logs": ["workflow", "file_name"],
    "csv_lines": ["workflow", "file_name"],
    "jobs_raw": ["workflow", "job_id"],
    "host_suffixes": ["suffix"],
}


class UnknownWorkflowError(LookupError):
    """Raised when the requested workflow is not in a job's input."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if _is_imported(spark, data_dir, name):
        return ResultStore(spark, data_dir).read(name)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def filter_by_workflow(
    workflow: str | None, *tables: DataFrame
) -> tuple[DataFrame, ...]:
    """Filter the tables to `workflow`, if given. At least one table must contain it."""
    if workflow is None:
        return tables
    filtered = tuple(df.where(F.col("workflow") == workflow) for df in tables)
    if all(df.isEmpty() for df in filtered):
        raise UnknownWorkflowError(f"there is no workflow {workflow!r}")
    return filtered


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of known hostname suffixes, one per line, as ``host_suffixes``."""
    suffixes = spark.read.text(path).selectExpr("trim(value) AS suffix")
    return suffixes.where("suffix <> ''").distinct()


def upsert_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Upsert raw input into its table. A changed file or job replaces its previous version."""
    store = _get_store_for_table(df.sparkSession, data_dir, name)
    keys = IMPORT_KEYS[name]
    df = df.select(*TABLES[name])
    if name in store:
        df = stage(df)
        changed_keys = stage(
            _compute_digests(df, keys).subtract(
                _compute_digests(store.read(name), keys)
            )[keys]
        )
        if changed_keys.isEmpty():
            return
        df = sparse_lookup(df, changed_keys, keys, "left_semi")
    _publish_import(store, name, df)


def sync_logs(spark: SparkSession, root: str, data_dir: str) -> int:
    """Incrementally load the logs under `root` into ``job_logs``; return the number of files read.

    Only new files and files with a changed modification time are read, and detecting them does not
    scan the stored text. Files deleted from the source remain in the table. To also detect changes
    that preserve the modification time, pass all files to `upsert_table`.
    """
    store = _get_store_for_table(spark, data_dir, "job_logs")
    files = log_folders.list_files(spark, root)
    if "job_logs" in store:
        version_keys = [*IMPORT_KEYS["job_logs"], "modified_at"]
        files = stage(
            lookup(
                files, store.read("job_logs")[version_keys], version_keys, "left_anti"
            )
        )
    if file_count := files.count():
        _publish_import(store, "job_logs", log_folders.read_listed_files(files, root))
    return file_count


class Tables:
    """Lazily loaded tables of a data folder. Only those that a job uses need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    @cached_property
    def job_logs(self) -> DataFrame:
        """One row per file in a workflow's output folder, with its full text.

        Logs compress tenfold and are expensive to parse, so the table is repartitioned across all
        cores if it is too small to give most of them a split. Larger tables are not shuffled.
        """
        logs = self._read("job_logs")
        cores = self.spark.sparkContext.defaultParallelism
        is_imported = _is_imported(self.spark, self._data_dir, "job_logs")
        relative_path = (
            f"{TABLES_FOLDER}/job_logs" if is_imported else "job_logs.parquet"
        )
        size_bytes = Folder(self.spark, f"{self._data_dir}/{relative_path}").size()
        return (
            logs.repartition(cores)
            if size_bytes < cores * MIN_SPLIT_BYTES // 2
            else logs
        )

    @cached_property
    def jobs_raw(self) -> DataFrame:
        """The scheduler's job table."""
        return self._read("jobs_raw")

    @cached_property
    def job_dumps(self) -> DataFrame:
        """The archive of completed jobs."""
        return self._read("job_dumps")

    @cached_property
    def worker_nodes(self) -> DataFrame:
        """The archive of worker node metadata."""
        return self._read("worker_nodes")

    @cached_property
    def file_transfers(self) -> DataFrame:
        """The archive of transfers."""
        return self._read("file_transfers")

    @cached_property
    def input_catalog(self) -> DataFrame:
        """The archive of input files and their locations."""
        return self._read("input_catalog")

    @cached_property
    def csv_lines(self) -> DataFrame:
        """The raw CSV lines imported from result folders."""
        return self._read("csv_lines")

    @cached_property
    def host_suffixes(self) -> DataFrame:
        """The known hostname suffixes (final DNS labels)."""
        return self._read("host_suffixes")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)


def _is_imported(spark: SparkSession, data_dir: str, name: str) -> bool:
    return TABLES_FOLDER in Folder(spark, data_dir) and name in ResultStore(
        spark, data_dir
    )


def _get_store_for_table(spark: SparkSession, data_dir: str, name: str) -> ResultStore:
    """Return the data folder's store, first migrating the table from plain Parquet if needed."""
    store = ResultStore(spark, data_dir)
    if name not in store and f"{name}.parquet" in Folder(spark, data_dir):
        store.overwrite(**{name: read_table(spark, data_dir, name)})
    return store


def _publish_import(store: ResultStore, name: str, df: DataFrame) -> None:
    with store.release() as release:
        release.upsert(name, df, IMPORT_KEYS[name])
    store.compact(name, MAX_IMPORTS)


def _compute_digests(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute an order-independent hash and a row count per key, for change detection."""
    hash_inputs = (col for name in df.columns for col in (F.col(name), isnull(name)))
    return df.groupBy(*keys).agg(bit_xor(xxhash64(*hash_inputs)), count("*"))
