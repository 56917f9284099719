"""Sources and sinks for streaming queries.

Input arrives as Parquet files in a landing folder, the *inbox*, under ``<inbox>/<table>/``. Each
stream stores its output table, checkpoint and state in ``<out_dir>/streams/<name>/``, so it can
resume after a restart.

Rows can arrive days late and must not be dropped, so no stream sets a watermark. State therefore
grows with the data and is stored in RocksDB rather than on the executor heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridhaul.filesystem import Folder
from gridhaul.operators.groups import Transformation
from gridhaul.schemas import TABLES, Columns, to_ddl
from gridhaul.sources.store import ResultStore
from gridhaul.workspace import is_local

# Each micro-batch adds a release to its table; compact the table once it exceeds this many.
MAX_RELEASES = 32
MAX_FILES_PER_BATCH = 1000
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

UpdateFn = Callable[[ResultStore, str, DataFrame], None]

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A streaming query that applies `transform` to the `inputs` tables to produce table `name`.

    By default, rows are appended through Spark's file sink with exactly-once semantics. If `update`
    is set, it is called with the store, the table name and the changed rows of each micro-batch.
    It must be idempotent, because a batch can be replayed after a failure.
    `columns` declares the table's schema when it differs from the output of `transform`.
    """

    name: str
    inputs: Sequence[str]
    transform: Callable[..., DataFrame]
    update: UpdateFn | None = None
    columns: Columns | None = None

    def home(self, out_dir: str) -> str:
        return f"{out_dir}/streams/{self.name}"

    def start(
        self,
        spark: SparkSession,
        inbox: str,
        out_dir: str,
        every: str | None = None,
        max_files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Process available input and stop, or trigger at the interval `every`, e.g. "1 minute"."""
        stream_dir = self.home(out_dir)
        sources = (
            _read_parquet_stream(
                spark, f"{inbox}/{table}", to_ddl(TABLES[table]), max_files_per_batch
            )
            for table in self.inputs
        )
        writer = (
            self.transform(*sources)
            .writeStream.option("checkpointLocation", f"{stream_dir}/progress")
            .trigger(processingTime=every, availableNow=None if every else True)
        )
        with _apply_state_settings(spark):
            if self.update is None:
                return writer.format("parquet").start(f"{stream_dir}/rows")
            store = ResultStore(spark, stream_dir)
            writer = writer.foreachBatch(
                lambda batch, _: self.update(store, self.name, batch)
            )
            return writer.outputMode("update").start()

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Read the table as of the last committed micro-batch; it is empty before the first."""
        store = ResultStore(spark, self.home(out_dir))
        if self.name in store:
            return store.read(self.name)
        empty_df = self._empty_table(spark)
        if "rows" not in Folder(spark, store.root):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(f"{store.root}/rows")

    def _empty_table(self, spark: SparkSession) -> DataFrame:
        if self.columns:
            return spark.createDataFrame([], to_ddl(self.columns))
        empty_inputs = (
            spark.createDataFrame([], to_ddl(TABLES[table])) for table in self.inputs
        )
        return self.transform(*empty_inputs)


def upsert_by(*keys: str) -> UpdateFn:
    """Return an update function that upserts each micro-batch on `keys`."""

    def upsert(store: ResultStore, table: str, batch: DataFrame) -> None:
        with store.release() as release:
            release.upsert(table, batch, keys)
        store.compact(table, MAX_RELEASES)

    return upsert


def chain_stream(transform: Transformation, update: UpdateFn) -> UpdateFn:
    """Return an update function that passes micro-batches through a downstream query to `update`.

    Spark does not support chained aggregations in update mode. The downstream query therefore has
    its own checkpoint and state, and processes all available input before the upstream batch
    commits. Delivery is at-least-once, so it may receive duplicate rows.
    """

    def forward_batch(store: ResultStore, table: str, changed_rows: DataFrame) -> None:
        spark = store.spark
        relay_dir = f"{store.root}/relay"
        changed_rows.write.mode("append").parquet(f"{relay_dir}/inbox")
        source = _read_parquet_stream(
            spark,
            f"{relay_dir}/inbox",
            changed_rows.schema.toDDL(),
            MAX_FILES_PER_BATCH,
        )
        writer = (
            transform(source)
            .writeStream.option("checkpointLocation", f"{relay_dir}/progress")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, _: update(store, table, batch))
        )
        with _apply_state_settings(spark):
            downstream_query = writer.outputMode("update").start()
        downstream_query.awaitTermination()

    return forward_batch


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files: int
) -> DataFrame:
    folder = Folder(spark, path)
    folder.create()
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files)
        # By default, Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(folder.path)
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset configs; a query copies them on start."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store, and streams do not coalesce small partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = defaults.keys() - spark.conf.getAll.keys()
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
