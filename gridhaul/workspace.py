"""The session's shared folder, and intermediate tables staged there to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridhaul.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 8

_lock = threading.RLock()
_scratch_roots: dict[str, str] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which every executor must be able to access.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridhaul-"))
        return sc.getCheckpointDir()


def new_result_path(spark: SparkSession) -> str:
    """Return a unique output path for a job that does not specify one."""
    return f"{get_shared_folder(spark)}/gridhaul-results/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, retained until the application ends."""
    with _lock:
        shared = get_shared_folder(spark)
        if shared not in _scratch_roots:
            _scratch_roots[shared] = (
                Folder(spark, shared).create_temporary("gridhaul-scratch").path
            )
        return f"{_scratch_roots[shared]}/{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and allows column
    pruning for each consumer.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark job asynchronously.

    Independent jobs run concurrently, so one job's stragglers do not leave cores idle. On exit,
    the context manager waits for all jobs and raises the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:

        def submit(job: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
