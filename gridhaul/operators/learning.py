"""Models trained on historical grid data to estimate values that a replay cannot measure.

Times and bandwidths vary multiplicatively, so the models work on a log scale. Each is trained on
data from before a cut-off and evaluated against a naive baseline on data from after it.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    exp,
    expr,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from gridhaul.functions import clock, hosts
from gridhaul.functions.units import LATENCY_MS
from gridhaul.operators import jobs, workers
from gridhaul.operators.effects import EffectsModel
from gridhaul.operators.grid import HARDWARE_COLUMNS
from gridhaul.operators.groups import explode_range, lookup, with_row_number
from gridhaul.operators.quantiles import quantiles
from gridhaul.operators.transfers import (
    TRANSFER_KEY,
    filter_complete,
    filter_worker_transfers,
    distinct_transfers,
)
from gridhaul.schemas import DOWNLOAD, UPLOAD
from gridhaul.workspace import background_jobs, stage

MIN_TRANSFERS_PER_FIT = 10
# Below this size, download time is dominated by latency rather than bandwidth.
LARGE_FILE_BYTES = 50_000_000
WORKER_CLASSES = 8
KMEANS_SEEDS = (1, 2, 3, 4)

TRANSFER_TIME_LEVELS = (
    ("size_class",),
    ("digits", "se", "direction"),
    ("digits", "site_name"),
    ("digits", "se", "site_name", "direction"),
)
QUEUING_TIME_LEVELS = (("site",), ("part_of_day",))
LINK_BANDWIDTH_LEVELS = (("proximity",), ("se",), ("site_name",))


@dataclass(frozen=True)
class Forecast:
    """A fitted model with its predictions and error metrics.

    `errors` has a single row: the test row count and the log-scale mean absolute errors.
    """

    model: EffectsModel
    predictions: DataFrame
    errors: DataFrame


def link_latency(transfers: DataFrame) -> DataFrame:
    """Estimate each link's latency (intercept) and seconds per megabyte (slope) by least squares."""
    link_keys = ["se", "site_name", "direction"]
    valid_transfers = filter_worker_transfers(transfers).where(
        "file_size > 0 AND time_ms > 0"
    )
    return (
        distinct_transfers(valid_transfers, *link_keys, "file_size", "time_ms")
        .withColumns({"x": col("file_size") / 1e6, "y": col("time_ms") / 1e3})
        .groupBy(*link_keys)
        .agg(
            count("*").alias("n"),
            expr("min(file_size) < max(file_size) AS has_slope"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            var_pop("y").alias("variance"),
            covar_pop("x", "y").alias("covariance"),
            try_divide(covar_pop("x", "y"), var_pop("x")).alias("seconds_per_mb"),
        )
        .where(f"n >= {MIN_TRANSFERS_PER_FIT} AND has_slope")
        .selectExpr(
            *link_keys,
            "n",
            "mean_y - seconds_per_mb * mean_x AS latency_s",
            "seconds_per_mb",
            "sqrt(greatest(0, variance - seconds_per_mb * covariance)) AS rmse_s",
        )
    )


def predict_transfer_times(transfers: DataFrame, cutoff_s: int) -> Forecast:
    """Predict upload and download times from file size, SE, site and direction.

    The baseline is the median time of files whose size has the same number of digits.
    """
    valid_transfers = filter_complete(transfers, UPLOAD, DOWNLOAD).where(
        "file_size > 0 AND time_ms > 0"
    )
    dataset = stage(
        distinct_transfers(
            valid_transfers,
            "se",
            "site_name",
            "direction",
            "time_ms",
            expr("length(string(file_size)) AS digits"),
            expr("floor(2 * log2(file_size)) AS size_class"),
            (col("ts") < cutoff_s).alias("is_past"),
        )
    ).withColumn("actual", log("time_ms"))
    train_df = dataset.where("is_past")
    model = EffectsModel.fit(train_df, "actual", TRANSFER_TIME_LEVELS)

    medians = quantiles(train_df, ["digits"], "time_ms", {"median": 0.5})
    scored = lookup(model.predict(dataset.where("NOT is_past")), medians, ["digits"])
    baseline = log(coalesce("median", _median(train_df, "time_ms")))
    predictions = scored.select(
        *TRANSFER_KEY, "time_ms", exp("prediction").alias("predicted_ms")
    )
    return Forecast(model, predictions, _errors(scored, baseline))


def queuing_times(jobs_raw: DataFrame, cutoff_s: int) -> Forecast:
    """Predict a job's queuing time from its site and the time of day. The baseline is the median.

    Only jobs that left the queue before the cut-off are used for training.
    """
    queued_s = unix_seconds("queued_at")
    dataset = (
        jobs_raw.where("download_at >= queued_at")
        .withColumns(
            {
                "site": jobs.grid_site(),
                "part_of_day": clock.int_div(
                    pmod(queued_s, clock.DAY_S), 4 * clock.HOUR_S
                ),
                "waited_s": clock.seconds_between("queued_at", "download_at"),
            }
        )
        .where("site IS NOT NULL")
        .withColumn("actual", log1p("waited_s"))
    )
    train_df = dataset.where(unix_seconds("download_at") < cutoff_s)
    model = EffectsModel.fit(train_df, "actual", QUEUING_TIME_LEVELS)

    scored = model.predict(dataset.where(queued_s >= cutoff_s))
    prediction_expr = "IF(prediction < 0, 0, expm1(prediction)) AS predicted_s"
    predictions = scored.selectExpr(
        "workflow", "job_id", "site", "waited_s", prediction_expr
    )
    return Forecast(
        model, predictions, _errors(scored, log1p(_median(train_df, "waited_s")))
    )


def predict_link_bandwidths(transfers: DataFrame, cutoff_s: int) -> Forecast:
    """Estimate the download bandwidth from every known SE to every known site.

    The features are the SE, the site, and whether they share a network domain or country. The
    test links are those first measured after the cut-off; the baseline is the mean of all links.
    """
    link_keys = ["se", "site_name"]
    large_downloads = filter_complete(transfers, DOWNLOAD).where(
        f"file_size >= {LARGE_FILE_BYTES} AND time_ms > {LATENCY_MS}"
    )
    is_before_cutoff = col("ts") < cutoff_s
    log_bps = log(col("file_size") * 8000.0 / (col("time_ms") - LATENCY_MS))
    link_stats = stage(
        distinct_transfers(large_downloads, *link_keys, "ts", "file_size", "time_ms")
        .groupBy(*link_keys)
        .agg(
            avg(when(is_before_cutoff, log_bps)).alias("observed"),
            avg(when(~is_before_cutoff, log_bps)).alias("actual"),
        )
    )
    observed_links = link_stats.where("observed IS NOT NULL")
    sites = stage(_index_sites(large_downloads.where(is_before_cutoff)))
    train_df = lookup(observed_links, sites, ["site_name"]).withColumn(
        "proximity", _proximity()
    )
    model = EffectsModel.fit(train_df, "observed", LINK_BANDWIDTH_LEVELS)

    # The output is the Cartesian product of SEs and sites. Exploding site numbers for each SE builds
    # it with an equi-join, which avoids broadcasting either side or collecting it in one task.
    storage_elements = observed_links.select("se").distinct()
    all_links = explode_range(
        storage_elements, "site_no", lit(1), lit(sites.count())
    ).join(sites, "site_no")
    scored = model.predict(all_links.withColumn("proximity", _proximity())).join(
        link_stats, link_keys, "left"
    )
    predictions = scored.select(
        *link_keys,
        exp("observed").alias("observed_bps"),
        exp("prediction").alias("estimated_bps"),
    )
    test_df = scored.where("observed IS NULL AND actual IS NOT NULL")
    return Forecast(
        model, predictions, _errors(test_df, lit(model.mean).cast("double"))
    )


def worker_classes(worker_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster hosts by hardware with k-means; return the class assignments and class summaries.

    The features are the standardised logarithms of core count, CPU speed and network speed.
    Identical points are deduplicated and weighted by their count.
    """
    hardware = workers.normalise(worker_nodes).where(
        "cores > 0 AND mips > 0 AND net_mbps > 0"
    )
    host_configs = stage(hardware.select("name", *HARDWARE_COLUMNS).distinct())
    weighted = host_configs.groupBy(*HARDWARE_COLUMNS).agg(count("*").alias("weight"))
    features = _standardised_logarithms(host_configs)
    points = weighted.withColumns(features).withColumn(
        "features", array_to_vector(array(*features))
    )
    labelled = _fit_best_kmeans(stage(points.orderBy(*HARDWARE_COLUMNS)))

    centroid_cols = [
        expr(f"sum({feature} * weight) / sum(weight) AS centre_{feature}")
        for feature in features
    ]
    geometric_means = [
        expr(f"exp(sum(ln({name}) * weight) / sum(weight)) AS typical_{name}")
        for name in HARDWARE_COLUMNS
    ]
    worker_count = F.sum("weight").alias("workers")
    classes = labelled.groupBy("worker_class").agg(
        worker_count, *centroid_cols, *geometric_means
    )
    distance = sqrt(
        sum(expr(f"pow({feature} - centre_{feature}, 2)") for feature in features)
    )
    assignments = lookup(labelled, classes, ["worker_class"])
    assignments = assignments.select(
        *HARDWARE_COLUMNS, "worker_class", distance.alias("distance")
    )
    return lookup(host_configs, assignments, HARDWARE_COLUMNS), classes


def _fit_best_kmeans(points: DataFrame) -> DataFrame:
    """Label `points` with the best of several k-means fits, as one may hit a poor local optimum."""
    if points.isEmpty():
        return points.withColumn("worker_class", lit(0))
    # The block solver fails on a single distinct point.
    kmeans = KMeans(k=WORKER_CLASSES, weightCol="weight", predictionCol="worker_class")
    kmeans.setSolver("row")
    with background_jobs(points.sparkSession) as submit:
        futures = [
            submit(kmeans.copy().setSeed(seed).fit, points) for seed in KMEANS_SEEDS
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points)


def _standardised_logarithms(host_configs: DataFrame) -> dict[str, Column]:
    moments = host_configs.selectExpr(
        *(
            f"array(avg(ln({name})), IF(min({name}) < max({name}), stddev_pop(ln({name})), NULL))"
            for name in HARDWARE_COLUMNS
        )
    ).first()
    return {
        f"z_{name}": (log(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(HARDWARE_COLUMNS, moments, strict=True)
    }


def _index_sites(downloads: DataFrame) -> DataFrame:
    """Return each site with a 1-based index and the most common network domain of its workers."""
    sites = (
        downloads.groupBy("site_name", hosts.domain("worker").alias("site_domain"))
        .agg(count_distinct("worker").alias("workers"))
        .groupBy("site_name")
        .agg(F.max(struct("workers", "site_domain")).site_domain.alias("site_domain"))
        .withColumn("everywhere", lit(True))
    )
    return with_row_number(stage(sites), ["everywhere"], ["site_name"], "site_no").drop(
        "everywhere"
    )


def _proximity() -> Column:
    se_domain = hosts.domain(hosts.strip_port("se"))
    return (
        when(se_domain == col("site_domain"), "domain")
        .when(hosts.last_label(se_domain) == hosts.last_label("site_domain"), "country")
        .otherwise("abroad")
    )


def _median(df: DataFrame, value_col: str) -> Column:
    single_group = df.select(lit(True).alias("everywhere"), value_col)
    median_row = quantiles(
        single_group, ["everywhere"], value_col, {"median": 0.5}
    ).first()
    return lit(median_row and median_row.median).cast("double")


def _errors(scored: DataFrame, baseline: Column) -> DataFrame:
    return scored.agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("prediction") - col("actual"))).alias("model_error"),
        avg(F.abs(baseline - col("actual"))).alias("baseline_error"),
    )
