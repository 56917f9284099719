"""Jobs that train models on historical grid data and store them with their error metrics."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from gridhaul.operators import learning
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import Tables

# Models are trained on data before this date (UTC) unless the caller passes another cutoff.
DEFAULT_CUTOFF = date(2024, 3, 1)


def fit_link_latency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each link's latency and throughput from its transfers and write ``link_fits``."""
    link_fits = learning.link_latency(Tables(spark, data_dir).file_transfers)
    return ResultStore(spark, out_dir).overwrite(link_fits=link_fits).read("link_fits")


def predict_transfer_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on transfers before the cutoff and predict the duration of later transfers.

    Writes ``transfer_time_model``, ``transfer_time_predictions`` and ``transfer_time_errors``.
    """
    forecast = learning.predict_transfer_times(
        Tables(spark, data_dir).file_transfers, _to_epoch_seconds(cutoff)
    )
    return _store_forecast(ResultStore(spark, out_dir), "transfer_time", forecast)


def predict_queuing_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on jobs before the cutoff and predict how long later jobs queue at their site.

    Writes ``queuing_time_model``, ``queuing_time_predictions`` and ``queuing_time_errors``.
    """
    forecast = learning.queuing_times(
        Tables(spark, data_dir).jobs_raw, _to_epoch_seconds(cutoff)
    )
    return _store_forecast(ResultStore(spark, out_dir), "queuing_time", forecast)


def estimate_unseen_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Impute download bandwidths for SE-site pairs that have no measurements.

    Writes ``link_bandwidth_model``, ``link_bandwidth_predictions`` and ``link_bandwidth_errors``.
    """
    forecast = learning.predict_link_bandwidths(
        Tables(spark, data_dir).file_transfers, _to_epoch_seconds(cutoff)
    )
    return _store_forecast(ResultStore(spark, out_dir), "link_bandwidth", forecast)


def learn_worker_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster hosts into a few hardware classes and write the centroids to ``worker_classes``."""
    members, classes = learning.worker_classes(Tables(spark, data_dir).worker_nodes)
    store = ResultStore(spark, out_dir)
    store.overwrite(worker_classes=classes, worker_class_members=members)
    return store.read("worker_class_members")


def _to_epoch_seconds(day: date) -> int:
    return int(datetime.combine(day, time(), UTC).timestamp())


def _store_forecast(
    store: ResultStore, table_prefix: str, forecast: learning.Forecast
) -> DataFrame:
    tables = {
        f"{table_prefix}_model": forecast.model.to_table(),
        f"{table_prefix}_predictions": forecast.predictions,
        f"{table_prefix}_errors": forecast.errors,
    }
    return store.overwrite(**tables).read(f"{table_prefix}_predictions")
