"""Tests for the margins and coverage of conformal prediction intervals for prices and demand."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tablewright.ml.conformal import conformal_margins, coverage
from tablewright.ml.demand_ranges import CalibratedDemandModel
from tablewright.ml.learners import linear
from tablewright.ml.predictor import Predictor, UnusablePredictorError
from tablewright.ml.training import fit_predictor
from tablewright.plans import ranges
from tablewright.plans.demand_sql import WITH_DAYS
from tablewright.sources.stored import read_stored
from tests.support import load_prepared_sales, run, run_sql


@pytest.mark.parametrize("percent", [50, 70, 90, 99])
def test_margin_is_exact_order_statistic_for_large_enough_groups(spark, percent):
    rng = random.Random(percent)
    groups = {
        n: [rng.randint(-40, 40) / 8 for _ in range(n)] for n in (1, 8, 9, 19, 99, 1000)
    }
    errors = [
        (n, error)
        for n, group_errors in groups.items()
        for error in [*group_errors, None]
    ]
    df = spark.createDataFrame(errors, "n int, error double")
    ranks = {n: -(-percent * (n + 1) // 100) for n in groups}
    expected = {
        n: sorted(map(abs, groups[n]))[k - 1] for n, k in ranks.items() if k <= n
    }
    assert conformal_margins(df, col("error"), percent / 100, col("n")) == expected


def test_saved_predictor_achieves_nominal_coverage_with_heavy_tailed_noise(
    spark, tmp_path
):
    rng, n = np.random.default_rng(2), 9000
    x = rng.normal(size=n)
    df = spark.createDataFrame(
        pd.DataFrame(dict(id=range(n), x=x, y=x + rng.standard_t(2, n)))
    )
    train_df, calibration_df, test_df = (
        df.where(f"id % 3 = {part}") for part in range(3)
    )
    fitted = fit_predictor(train_df, "y", "id", learners={"linear": linear()})
    with pytest.raises(UnusablePredictorError, match="calibrated"):
        fitted.predict_range(test_df)
    for level in (0.6, 0.95):
        fitted.calibrated(calibration_df, level).save(spark, f"{tmp_path}/{level}")
        intervals_df = Predictor.load(spark, f"{tmp_path}/{level}").predict_range(
            test_df.drop("y")
        )
        (actual_coverage,) = (
            intervals_df.join(test_df, "id").agg(coverage(col("y"))).first()
        )
        assert actual_coverage == pytest.approx(level, abs=0.03)
    assert (
        fitted.calibrated(calibration_df.limit(8))
        .predict_range(test_df)
        .first()
        .range_low
        is None
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        fitted.calibrated(calibration_df, 90)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_price_intervals_are_calibrated_on_last_two_training_weeks(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = (
        ranges.price_prediction_intervals(spark, data_dir).sort("row_id").toPandas()
    )
    split = load_prepared_sales(data_dir, "split")
    holdout = split[split.sold_on >= date(2021, 2, 1)].replace("train", "calibration")
    assert (
        actual.iloc[:, :2].values.tolist()
        == holdout[["row_id", "split_name"]].values.tolist()
    )
    assert set(actual.n_fit) == {len(split) - len(holdout)}
    errors = sorted(
        (actual.prediction - actual.label)[actual.split_name == "calibration"].abs()
    )
    margin = errors[-(-9 * (len(errors) + 1) // 10) - 1]
    assert np.allclose(actual.prediction - actual.range_low, margin)
    assert np.allclose(actual.range_high - actual.prediction, margin)
    covered_by_split = actual.label.between(
        actual.range_low, actual.range_high
    ).groupby(actual.split_name)
    assert np.allclose(actual.coverage, covered_by_split.transform("mean"))
    assert folder == "odd_dir" or (
        margin < 0.2 and actual.coverage.between(0.85, 0.95).all()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_demand_intervals_cover_low_and_high_volume_series(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys = ["store_id", "item_id", "sale_date"]
    actual = ranges.demand_forecast_intervals(spark, data_dir).sort(keys).toPandas()
    daily = run_sql(f"{WITH_DAYS} FROM days", data_dir).to_pandas().sort_values(keys)
    is_history = daily.sale_date < date(2020, 10, 3)
    means = (
        daily.units.where(is_history)
        .groupby([daily.store_id, daily.item_id])
        .transform("mean")
    )
    assert list(actual.units) == list(daily.units[~is_history])
    assert np.allclose(actual.series_mean, means[~is_history], equal_nan=True)
    assert (actual.range_low >= 0).all() and np.isfinite(actual.range_high).all()
    assert actual.forecast.between(actual.range_low, actual.range_high).all()
    is_covered = actual.units.between(actual.range_low, actual.range_high)
    assert np.allclose(actual.coverage, is_covered.mean())
    if folder == "sample_dir":
        width = actual.range_high - actual.range_low
        low_volume = actual.series_mean < 10
        high_volume = actual.series_mean > 30
        assert is_covered.mean() == pytest.approx(0.9, abs=0.03)
        # The sample has only about 20 high-volume series, and their daily errors are correlated.
        assert [
            is_covered[low_volume].mean(),
            is_covered[high_volume].mean(),
        ] == pytest.approx([0.9, 0.9], abs=0.05)
        assert width.mean() < 1.2 * actual.units.mean()
        assert width[high_volume].mean() > 2 * width[low_volume].mean()


def test_intervals_from_one_day_of_history_match_after_save_and_load(spark, tmp_path):
    (tmp_path / "train.csv").write_text("date,store,item,sales\n2018-01-01,1,1,15\n")
    (tmp_path / "test.csv").write_text("id,date,store,item\n1,2018-01-08,1,1\n")
    files = tmp_path / "train.csv", tmp_path / "test.csv"
    assert run("forecast", *files, tmp_path, "--level=0.75") == 0
    stored_df = read_stored(spark, f"{tmp_path}/forecasts")
    loaded = CalibratedDemandModel.load(spark, str(next(tmp_path.glob("models/*"))))
    for intervals_df in (
        stored_df,
        loaded.forecast(stored_df.select("store_id", "item_id", "sale_date")),
    ):
        assert intervals_df.select("range_low", "range_high").first() == pytest.approx(
            (7, 23)
        )


@pytest.mark.parametrize(
    "query", [ranges.price_prediction_intervals, ranges.demand_forecast_intervals]
)
def test_empty_input_returns_no_intervals(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_generic_table_intervals_use_original_label_units(spark, tmp_path):
    rng = np.random.default_rng(1)
    size = 10 ** rng.uniform(1, 4, 12_000)
    cost = 50 * size * 10 ** rng.normal(0, 0.05, len(size))
    pdf = pd.DataFrame({"size": size, "cost": [f"${dollars:,.0f}" for dollars in cost]})
    train_path = tmp_path / "known.parquet"
    scoring_path = tmp_path / "new.parquet"
    pdf[:8000].to_parquet(train_path)
    pd.DataFrame({"size": size, "paid": cost, "prediction": "stale"})[8000:].to_parquet(
        scoring_path
    )

    assert (
        run(
            "fit",
            train_path,
            "cost",
            tmp_path / "runs",
            "--level=0.8",
            "--test-share=0.3",
        )
        == 0
    )
    assert (
        run("predict", next((tmp_path / "runs").iterdir()), scoring_path, tmp_path) == 0
    )
    actual = read_stored(spark, f"{tmp_path}/predictions").toPandas()
    assert (
        0.77 <= actual.paid.between(actual.range_low, actual.range_high).mean() <= 0.83
    )
    assert (
        ((actual.range_high - actual.range_low) / actual.prediction)
        .between(0.25, 0.35)
        .all()
    )
