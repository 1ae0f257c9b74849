"""Tests for the modelling code, using synthetic data with a known signal."""

import json
import math
import time
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, sin, sqrt

from tablewright.ml import learners, training
from tablewright.ml.demand import DemandModel, fit_demand_model
from tablewright.ml.effects import fit_additive_effects
from tablewright.ml.ensemble import fit_ensemble
from tablewright.ml.huber import fit_huber_lines
from tablewright.ml.inputs import cast_by_kind
from tablewright.ml.predictor import Predictor, UnusablePredictorError
from tablewright.ml.selection import out_of_fold_predictions
from tablewright.ml.training import NoTrainingRowsError, fit_predictor, training_set
from tablewright.operators.columns import MissingColumnsError, update_where
from tests.support import rows, settings

FEATURE_KINDS = {
    "floor area": "area",
    "kind": "category",
    "noise": "number",
    "sold.on": "date",
}


@pytest.fixture(scope="module")
def homes(spark):
    """Synthetic homes labelled with log area, plus an offset for houses and Gaussian noise."""
    rng, n = np.random.default_rng(0), 1500
    area = rng.integers(300, 5000, n)
    kind = rng.choice(["flat", "house", "barn"], n)
    pdf = pd.DataFrame(
        {
            "id": range(n),
            "y": np.log10(area) + 0.3 * (kind == "house") + rng.normal(0, 0.02, n),
            "floor area": [f"{value:,} sqft" for value in area],
            "kind": kind,
            "noise": rng.normal(size=n),
            "sold.on": [f"{day % 12 + 1}/{day % 28 + 1}/20" for day in range(n)],
        }
    )
    return spark.createDataFrame(pdf).checkpoint()


@pytest.fixture(scope="module")
def predictor(homes):
    return fit_predictor(
        homes.where("id < 1200"),
        "y",
        "id",
        FEATURE_KINDS,
        group_means={"by_kind": "kind"},
    )


@pytest.fixture
def unseen(homes):
    return homes.where("id >= 1200")


def test_fit_is_independent_of_row_order_and_partitioning(homes, predictor, unseen):
    refitted = fit_predictor(
        homes.where("id < 1200").repartition(5), "y", "id", FEATURE_KINDS
    )
    first, second = (
        rows(p.predict(unseen).select("id", "prediction"))
        for p in (predictor, refitted)
    )
    assert np.array(first) == pytest.approx(np.array(second), abs=1e-9)


def test_clearing_cache_does_not_change_model(spark, homes, unseen):
    with training_set(homes, "y", "id", FEATURE_KINDS) as data:
        first = data.fit({"forest": learners.forest(maxDepth=3)})
        spark.catalog.clearCache()
        second = data.fit({"forest": learners.forest(maxDepth=3)})
    assert rows(first.predict(unseen)) == rows(second.predict(unseen))


def test_feature_vectors_are_not_cached_between_fits(spark, homes):
    def get_cached_rdd_ids():
        return {info.id() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    cached_before = get_cached_rdd_ids()
    with training_set(homes, "y", "id", FEATURE_KINDS) as data:
        data.fit({"linear": learners.linear()})
        assert data.vectors.count() == 1500 and get_cached_rdd_ids() <= cached_before


@pytest.mark.parametrize(("rows_per_core", "most_at_once"), [(1, 1), (10_000, 3)])
def test_fit_concurrency_is_limited_by_rows_per_core(
    spark, monkeypatch, rows_per_core, most_at_once
):
    monkeypatch.setattr(training, "_FITTED_ROWS_PER_CORE", rows_per_core)
    df = spark.range(900).withColumn("y", sin("id"))
    active_fits = []
    concurrency_samples = []

    def fit(vectors):
        active_fits.append(None)
        time.sleep(0.5)
        concurrency_samples.append(len(active_fits))
        model = learners.linear().fit(vectors)
        active_fits.pop()
        return model

    estimators = dict.fromkeys("ab", SimpleNamespace(fit=fit))
    searches = {"c": lambda data, _: [fit(data.vectors)]}
    fitted = fit_predictor(df, "y", "id", {}, estimators, searches=searches)
    assert (
        list(fitted.models) == list("abc") and max(concurrency_samples) == most_at_once
    )


def test_predict_handles_invalid_values_and_preserves_input_columns(spark, predictor):
    invalid_rows = [
        (None,) * 4,
        ("junk", "castle", math.nan, "never"),
        ("1e300", "", math.inf, "1/1/1500"),
    ]
    df = spark.createDataFrame(
        invalid_rows, "`floor area` string, kind string, noise double, `sold.on` string"
    )
    scored_df = predictor.predict(df)
    assert scored_df.dtypes == [*df.dtypes, ("prediction", "double")]
    assert all(2 < row.prediction < 5 for row in scored_df.collect())
    with pytest.raises(MissingColumnsError, match="kind"):
        predictor.predict(df.drop("kind"))


def test_predicts_mean_without_usable_features(homes):
    constant_df = homes.select("id", "y", lit("same").alias("constant"))
    scored_pdf = fit_predictor(constant_df, "y", "id").predict(constant_df).toPandas()
    assert scored_pdf.prediction.to_numpy() == pytest.approx(
        scored_pdf.y.mean(), abs=0.03
    )


def test_extrapolates_to_extreme_values_unless_training_outliers_are_typos(spark):
    y = 5.7 + 0.4 * sin("id")
    clean_df = spark.range(900).select(
        "id", y.alias("y"), F.pow(10.0, y).alias("listed")
    )
    mistyped_df = update_where(clean_df, "listed", col("id") % 150 == 0, lit(9e7))
    high_price_df = spark.createDataFrame(
        [(2e7,), (4e7,), (6e7,), (9e7,)], "listed double"
    )

    def predict_prices(train_df):
        fitted = fit_predictor(
            train_df, "y", "id", {"listed": "money"}, {"tree": learners.tree()}
        )
        return [10**prediction for _, prediction in rows(fitted.predict(high_price_df))]

    assert predict_prices(clean_df) == pytest.approx([2e7, 4e7, 6e7, 9e7], rel=0.1)
    assert predict_prices(mistyped_df)[-1] < 2e6


def test_partition_count_is_independent_of_core_count(spark, monkeypatch):
    df = spark.range(30_000).withColumn("y", sin("id"))
    partition_counts = set()
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with training_set(df, "y", "id", {}) as data:
            partition_counts.add(data.vectors.rdd.getNumPartitions())
    assert len(partition_counts) == 1


def test_validation_metrics_never_use_training_rows(homes):
    single_group_df = homes.withColumn("home", lit("same"))
    linear = {"linear": learners.linear()}
    summary = fit_predictor(
        single_group_df, "y", "id", FEATURE_KINDS, linear, holdout_group="home"
    ).summary
    assert 200 < summary.n_val < 400
    assert (
        fit_predictor(
            homes.where("id = 0"), "y", "id", FEATURE_KINDS, linear
        ).summary.rmse_val
        == {}
    )


def test_predictor_round_trips_and_load_rejects_invalid_artifacts(
    spark, predictor, unseen, tmp_path
):
    with pytest.raises(UnusablePredictorError, match="lacks manifest.json"):
        Predictor.load(spark, str(tmp_path))
    predictor.save(spark, str(tmp_path / "whole"))
    loaded = Predictor.load(spark, str(tmp_path / "whole"))
    assert rows(loaded.predict(unseen)) == rows(predictor.predict(unseen))

    manifest = json.loads((tmp_path / "whole" / "manifest.json").read_text())
    assert (manifest["label"], manifest["features"]) == (
        "y",
        FEATURE_KINDS,
    ) and manifest["platform"]
    (tmp_path / "features.json").write_text("{}")
    for overrides, expected_error in (
        ({}, "lacks models/"),
        ({"format_version": 99}, "format 99"),
    ):
        (tmp_path / "manifest.json").write_text(json.dumps(manifest | overrides))
        with pytest.raises(UnusablePredictorError, match=expected_error):
            Predictor.load(spark, str(tmp_path))


@pytest.mark.parametrize("n_rows", [1, 3])
def test_fit_succeeds_on_tiny_training_set(homes, unseen, n_rows):
    fitted = fit_predictor(homes.where(f"id < {n_rows}"), "y", "id", FEATURE_KINDS)
    assert np.isfinite(fitted.predict(unseen).toPandas().prediction).all()


def test_fit_raises_without_labelled_rows(homes):
    with pytest.raises(NoTrainingRowsError):
        fit_predictor(homes.withColumn("y", lit(math.nan)), "y", "id", FEATURE_KINDS)


def test_out_of_fold_predictions_do_not_leak_labels(homes):
    def predict_out_of_fold(df):
        folds_df = df.withColumn("fold", (col("id") % 2).cast("int"))
        oof_df = out_of_fold_predictions(
            folds_df, "y", "id", "fold", FEATURE_KINDS, {"m": learners.linear()}
        )
        return oof_df.toPandas().set_index(["fold", "id"]).m_prediction

    shifted_df = homes.withColumn("y", col("y") + col("id") % 2)
    delta = predict_out_of_fold(shifted_df) - predict_out_of_fold(homes)
    assert abs(delta[1]).max() < 1e-9 and delta[0].to_numpy() == pytest.approx(1)


def test_ensemble_weights_models_with_opposite_errors_equally(spark):
    df = spark.range(1, 200).select(sin("id").alias("error"), sqrt("id").alias("y"))
    y, error = col("y"), col("error")
    weights, _ = fit_ensemble(
        df, {"high": y + error, "low": y - error, "far": y + 5}, "y"
    )
    assert weights == {"high": 0.5, "low": 0.5}


def test_codes_cast_to_same_category_across_data_types(spark):
    literals = [
        "12345678",
        "12345678.0D",
        "12345678.00BD",
        "' 12345678.0 '",
        "'012345678'",
    ]
    df = spark.range(1).selectExpr(*literals).toDF(*"abcde")
    actual = cast_by_kind(df, dict.fromkeys("abcde", "code")).first()
    assert actual == (*["12345678"] * 4, "012345678")


@pytest.mark.parametrize("n_rows", [6, 9, 10])
def test_anchor_recovers_linear_slope_from_few_rows(spark, n_rows):
    linear_df = spark.range(n_rows).selectExpr(
        "id", "id - 0.5D AS x", "3D * id + sin(id) / 100 AS y"
    )
    with training_set(linear_df, "y", "id", {"x": "number"}) as data:
        assert data.featurizer.anchors[0].slope == pytest.approx(3, rel=0.01)


def test_sharded_huber_fit_matches_single_task_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(4, 7, 3000)
    y = 0.2 + 0.97 * x + rng.normal(0, 0.03, 3000) + 3 * (rng.random(3000) < 0.03)
    pdf = pd.DataFrame(
        {"key": ["large"] * 2900 + ["small"] * 60 + ["flat"] * 40, "x": x, "y": y}
    )
    pdf.loc[pdf.key == "flat", "x"] = 5.0
    points_df = spark.createDataFrame(pdf)
    unsharded, sharded = (
        rows(fit_huber_lines(points_df, "key", 0.05, 30, size)) for size in (5000, 400)
    )
    assert [row[:2] for row in sharded] == [("large", 2900), ("small", 60)]
    assert unsharded[0][2:4] == pytest.approx((0.2, 0.97), abs=0.01)
    for unsharded_row, sharded_row in zip(unsharded, sharded):
        assert unsharded_row[2:4] == pytest.approx(sharded_row[2:4], abs=1e-6)
        assert unsharded_row[4] == pytest.approx(sharded_row[4], rel=1e-9)


def test_direct_and_iterative_effect_solvers_agree(spark):
    row_id = col("id")
    df = spark.range(300).select(
        (row_id % 3).cast("string").alias("a"),
        (row_id * row_id % 5).cast("string").alias("b"),
        log1p(row_id).alias("y"),
    )
    direct, iterative = (
        rows(fit_additive_effects(df, "y", ["a", "b"], 1.0, size)) for size in (9, 0)
    )
    assert [row[:3] for row in direct] == [row[:3] for row in iterative]
    for direct_row, iterative_row in zip(direct, iterative):
        assert direct_row[3:] == pytest.approx(iterative_row[3:], abs=1e-8)


def test_effect_solvers_agree_on_skewed_high_cardinality_factors(spark):
    rng = np.random.default_rng(2)
    a = (rng.random(30_000) ** 4 * 2500).astype(int)
    b = rng.zipf(1.5, 30_000) % 40
    pdf = pd.DataFrame(
        {"a": a.astype(str), "b": b.astype(str), "y": np.sin(a) + np.log1p(b)}
    )
    df = spark.createDataFrame(pdf)
    direct, iterative = (
        rows(fit_additive_effects(df, "y", ["a", "b"], 1.0, n)) for n in (9000, 0)
    )
    assert len(direct) > 2000
    for direct_row, iterative_row in zip(direct, iterative, strict=True):
        assert direct_row[3:] == pytest.approx(iterative_row[3:], abs=1e-6)


def test_forecast_is_robust_to_single_outlier_date(spark):
    rng = np.random.default_rng(3)
    days = [date(2020, 3, 1) + timedelta(n) for n in range(80)]
    history = [
        (store, 1, day, int(rng.poisson(20 + n / 5)))
        for store in range(8)
        for n, day in enumerate(days[:49])
    ]
    key_schema = "store_id long, item_id long, sale_date date"
    requests_df = spark.createDataFrame([(0, 1, day) for day in days[49:]], key_schema)

    def fit_and_forecast(sales):
        model = fit_demand_model(
            spark.createDataFrame(sales, f"{key_schema}, units long")
        )
        return [row[-1] for row in rows(model.forecast(requests_df))]

    with_outlier = fit_and_forecast([*history, (0, 1, date(2018, 9, 1), 12)])
    assert with_outlier == pytest.approx(fit_and_forecast(history), rel=0.02)


def test_demand_model_recovers_weekday_effects_seasonality_and_levels(spark, tmp_path):
    def expected_units(store, item, day):
        seasonality = 1 + 0.1 * item * math.sin(
            2 * math.pi * day.timetuple().tm_yday / 365.25
        )
        return 100 * store * item * seasonality * (1.5 if day.weekday() == 5 else 1)

    days = [date(2019, 1, 1) + timedelta(n) for n in range(800)]
    history = [
        (store, item, day, round(expected_units(store, item, day)))
        for store, item in ((1, 1), (1, 2), (2, 1), (2, 2), (3, 1))
        for day in days[:730]
        if day.day != 3 * store
    ]
    key_schema = "store_id long, item_id long, sale_date date"
    fit_demand_model(spark.createDataFrame(history, f"{key_schema}, units long")).save(
        str(tmp_path / "m")
    )
    requests = [
        (store, item, day) for store in (1, 3) for item in (1, 2) for day in days[730:]
    ]
    model = DemandModel.load(spark, str(tmp_path / "m"))
    for row in model.forecast(spark.createDataFrame(requests, key_schema)).collect():
        assert row.known_series == (row[:2] != (3, 2))
        assert row.forecast == pytest.approx(
            expected_units(*row[:3]), rel=0.03 if row.known_series else 0.3
        )
