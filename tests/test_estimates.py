"""Validate sketches and trained models against exact values computed from the tables with pandas."""

import numpy as np
import pandas as pd
import pytest

from gridhaul.operators import grid as grid_operators
from gridhaul.operators.effects import EffectsModel
from gridhaul.operators.learning import (
    QUEUING_TIME_LEVELS,
    predict_transfer_times,
    worker_classes,
)
from gridhaul.plans import grid, learning, plain_sql
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import Tables
from tests.support import assert_same_rows, create_df, run_sql, to_sorted_tuples

CUTOFF_S = 1709251200
HARDWARE_COLUMNS = ["cores", "mips", "net_mbps"]


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(plain_sql.build_statement(name), data_dir).to_pandas()


def mean_absolute_log_error(predicted, actual) -> float:
    return float(np.abs(np.log(predicted / actual)).mean())


def read_reported_errors(spark, out_dir, model_name: str) -> tuple:
    return tuple(ResultStore(spark, str(out_dir)).read(f"{model_name}_errors").first())


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    transfers = run_reference_sql("complete_transfers", data_dir).query(
        "file_size != 0"
    )
    groups = dict(list(transfers.groupby(["se", "up_down"]).time_ms))
    groups |= {
        (None, transfer_type): times
        for transfer_type, times in transfers.groupby("up_down").time_ms
    }
    actual = grid.approx_transfer_quantiles(spark, data_dir).collect()

    assert {(row.se, row.up_down) for row in actual} == set(groups) and len(
        actual
    ) == len(groups)
    for row in actual:
        times = groups[row.se, row.up_down]
        assert (row.n, row.min_ms, row.max_ms) == (len(times), times.min(), times.max())
        assert row.mean_ms == pytest.approx(times.mean())
        tolerance = 0.001 * row.n + 1
        for name, quantile in {
            "q1_ms": 0.25,
            "median_ms": 0.5,
            "q3_ms": 0.75,
            "p99_ms": 0.99,
        }.items():
            min_rank = (times < row[name]).sum() + 1
            max_rank = (times <= row[name]).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_approximate_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    transfers = run_reference_sql("complete_transfers", data_dir).query(
        "up_down in (0, 1, 2)"
    )
    months = (
        pd.to_datetime(transfers.ts, unit="s").dt.to_period("M").dt.start_time.dt.date
    )
    groups = dict(list(transfers.groupby(["se", months])))
    groups |= {(se, None): group for se, group in transfers.groupby("se")}
    actual = grid.approx_se_reach(spark, data_dir).collect()

    assert {(row.se, row.month) for row in actual} == set(groups) and len(
        actual
    ) == len(groups)
    for row in actual:
        group = groups[row.se, row.month]
        distinct_keys = (["worker"], ["workflow", "job_id"], ["workflow"])
        exact_counts = [
            len(group[columns].drop_duplicates()) for columns in distinct_keys
        ]
        assert [row.workers, row.jobs, row.workflows] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_approximate_reach_stays_accurate_at_high_cardinality(spark):
    transfers = spark.range(300_000).selectExpr(
        "'w' || string(id div 3) AS workflow",
        *(f"id AS {name}" for name in ("seq", "job_id", "file_size", "time_ms")),
        "0L AS ts",
        "'host' || string(id % 50000) AS source",
        *(f"'x' AS {name}" for name in ("destination", "job_type", "site_name")),
        "1 AS up_down",
    )
    actual = to_sorted_tuples(
        grid_operators.approximate_reach(transfers), "workers", "jobs", "workflows"
    )
    assert actual == [pytest.approx((50_000, 300_000, 100_000), rel=0.03)] * 2


def test_transfer_time_model_beats_file_size_baseline(
    spark, larger_sample_dir, tmp_path
):
    valid_filter = "up_down in (1, 2) and file_size > 0 and time_ms > 0"
    transfers = run_reference_sql("complete_transfers", larger_sample_dir).query(
        valid_filter
    )
    transfers["digits"] = transfers.file_size.astype(str).str.len()
    train = transfers[transfers.ts < CUTOFF_S]
    holdout = transfers[transfers.ts >= CUTOFF_S]
    medians = train.groupby("digits").time_ms.median()
    baseline_predictions = holdout.digits.map(medians).fillna(train.time_ms.median())

    predictions = learning.predict_transfer_time(
        spark, larger_sample_dir, str(tmp_path)
    ).toPandas()
    assert len(predictions) == len(holdout) == len(predictions.merge(holdout))
    model_error = mean_absolute_log_error(predictions.predicted_ms, predictions.time_ms)
    baseline_error = mean_absolute_log_error(baseline_predictions, holdout.time_ms)
    assert predictions.predicted_ms.gt(0).all() and model_error < 0.8 * baseline_error
    reported = read_reported_errors(spark, tmp_path, "transfer_time")
    assert reported == pytest.approx((len(holdout), model_error, baseline_error))


def test_holdout_targets_do_not_leak_into_predictions(spark, sample_dir):
    transfers = Tables(spark, sample_dir).file_transfers
    slowdown_expr = (
        f"IF(ts >= {CUTOFF_S}, time_ms * (2 + seq % 50), time_ms) AS time_ms"
    )
    perturbed_transfers = transfers.selectExpr("* EXCEPT (time_ms)", slowdown_expr)
    original, perturbed = (
        predict_transfer_times(df, CUTOFF_S).predictions
        for df in (transfers, perturbed_transfers)
    )
    assert_same_rows(original.drop("time_ms"), perturbed.drop("time_ms"))


def test_predictions_are_null_without_training_data(spark, sample_dir):
    forecast = predict_transfer_times(
        Tables(spark, sample_dir).file_transfers, cutoff_s=0
    )
    assert to_sorted_tuples(forecast.predictions.select("predicted_ms").distinct()) == [
        (None,)
    ]


def test_queuing_time_model_beats_median_baseline(spark, larger_sample_dir, tmp_path):
    jobs = run_reference_sql("job_seconds", larger_sample_dir).query(
        "download_at >= queued_at"
    )
    jobs = jobs[jobs.grid_site.notna()].eval("waited_s = download_s - queued_s")
    train = jobs[jobs.download_s < CUTOFF_S]
    holdout = jobs[jobs.queued_s >= CUTOFF_S]

    predictions = learning.predict_queuing_time(
        spark, larger_sample_dir, str(tmp_path)
    ).toPandas()
    assert len(predictions) == len(holdout) == len(predictions.merge(holdout))
    model_error = mean_absolute_log_error(
        1 + predictions.predicted_s, 1 + predictions.waited_s
    )
    baseline_error = mean_absolute_log_error(
        1 + train.waited_s.median(), 1 + holdout.waited_s
    )
    assert predictions.predicted_s.ge(0).all() and model_error < 0.85 * baseline_error
    reported = read_reported_errors(spark, tmp_path, "queuing_time")
    assert reported == pytest.approx((len(holdout), model_error, baseline_error))

    saved_model_df = ResultStore(spark, str(tmp_path)).read("queuing_time_model")
    job = predictions.merge(holdout).iloc[0]
    features = [(job.site, int(job.queued_s) % 86400 // 14400)]
    rescored_df = EffectsModel.from_table(saved_model_df, QUEUING_TIME_LEVELS).predict(
        create_df(spark, features, "site string, part_of_day long")
    )
    assert np.expm1(rescored_df.first().prediction) == pytest.approx(job.predicted_s)


def test_unseen_link_estimates_beat_mean_baseline(spark, larger_sample_dir, tmp_path):
    valid_filter = "up_down == 2 and file_size >= 50_000_000 and time_ms > 1000"
    downloads = run_reference_sql("complete_transfers", larger_sample_dir).query(
        valid_filter
    )
    downloads["log_bps"] = np.log(
        8000 * downloads.file_size / (downloads.time_ms - 1000)
    )
    train, holdout = (
        np.exp(split.groupby(["se", "site_name"]).log_bps.mean())
        for split in (
            downloads[downloads.ts < CUTOFF_S],
            downloads[downloads.ts >= CUTOFF_S],
        )
    )

    estimates = learning.estimate_unseen_links(
        spark, larger_sample_dir, str(tmp_path)
    ).toPandas()
    estimates = estimates.set_index(["se", "site_name"]).sort_index()
    assert list(estimates.index) == list(pd.MultiIndex.from_product(train.index.levels))
    assert estimates.observed_bps.dropna().to_dict() == pytest.approx(train.to_dict())
    unseen_links = holdout.index.intersection(estimates.index).difference(train.index)
    model_error = mean_absolute_log_error(
        estimates.estimated_bps[unseen_links], holdout[unseen_links]
    )
    baseline_error = mean_absolute_log_error(
        np.exp(np.log(train).mean()), holdout[unseen_links]
    )
    assert estimates.estimated_bps.gt(0).all() and model_error < 0.7 * baseline_error
    reported = read_reported_errors(spark, tmp_path, "link_bandwidth")
    assert reported == pytest.approx((len(unseen_links), model_error, baseline_error))


def test_unseen_category_falls_back_to_coarser_levels(spark):
    schema = "site string, se string, y double"
    rows = [("A", "x", 1.0)] * 997 + [("B", "x", 3.0)] * 997
    model = EffectsModel.fit(
        create_df(spark, rows, schema), "y", [["site"], ["site", "se"]]
    )
    unseen_df = create_df(spark, [("A", "new", None), ("new", "x", None)], schema)
    assert [
        row[1]
        for row in to_sorted_tuples(model.predict(unseen_df), "site", "prediction")
    ] == pytest.approx([1.003, 2.0])


def test_worker_classes_have_low_inertia_and_correct_centroid_distances(
    spark, data_dir, tmp_path
):
    workers = run_reference_sql("normalise_workers", data_dir)
    expected = workers[(workers[HARDWARE_COLUMNS] > 0).all(axis=1)][
        ["name", *HARDWARE_COLUMNS]
    ].drop_duplicates()
    actual = learning.learn_worker_classes(spark, data_dir, str(tmp_path)).toPandas()
    assert len(actual) == len(expected) == len(actual.merge(expected))
    assert actual.worker_class.between(0, 7).all()
    assert (actual.groupby(HARDWARE_COLUMNS).worker_class.nunique() == 1).all()

    log_features = np.log(
        actual[HARDWARE_COLUMNS].loc[:, actual[HARDWARE_COLUMNS].nunique() > 1]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroid_offsets = scaled_features - scaled_features.groupby(
        actual.worker_class
    ).transform("mean")
    assert list(actual.distance) == pytest.approx(
        list(np.linalg.norm(centroid_offsets, axis=1)), abs=1e-7
    )
    assert (actual.distance**2).sum() < 0.3 * (scaled_features**2).to_numpy().sum()

    classes_df = ResultStore(spark, str(tmp_path)).read("worker_classes")
    class_sizes = actual.worker_class.value_counts().to_dict()
    assert dict(classes_df.select("worker_class", "workers").collect()) == class_sizes


def test_identical_workers_form_one_class(spark):
    rows = [
        ("w", 0, f"wn{n}.xa", 3, "4810Mf", "1Gbps", "A", "xa", None) for n in range(30)
    ]
    assignments, _ = worker_classes(create_df(spark, rows, "worker_nodes"))
    assert set(to_sorted_tuples(assignments, "worker_class", "distance")) == {(0, 0.0)}
