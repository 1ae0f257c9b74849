"""Calibrated prediction intervals for prices and demand, and their empirical coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablewright.ml.conformal import coverage
from tablewright.ml.demand_ranges import CalibratedDemandModel
from tablewright.ml.training import NoTrainingRowsError
from tablewright.operators.filters import in_period, is_train
from tablewright.plans.demand import (
    BACKTEST_START,
    HORIZON,
    SERIES_DAY_KEYS,
    deduplicate_daily_loads,
)
from tablewright.plans.houses import CLEANED_RECIPE, Recipe, load_sales
from tablewright.plans.price_runs import (
    empty_without_training_rows,
    fit_price_predictor,
    prepare_split,
    save_price_predictor,
)
from tablewright.runtime import materialize_with_metrics, new_work_dir
from tablewright.sources import folders
from tablewright.sources.tables import load_table

COVERAGE_LEVEL = 0.9
CALIBRATION_PERIOD = timedelta(days=14)


def calibrate_price_intervals(
    sales: DataFrame,
    out_dir: str,
    level: float = COVERAGE_LEVEL,
    recipe: Recipe = CLEANED_RECIPE,
) -> tuple[DataFrame, str]:
    """Fit with the last two training weeks held out for calibration; test on the launch window.

    Returns the ``calibration`` and ``test`` rows with their intervals and per-split ``coverage``,
    and the new run directory under ``out_dir``, where the calibrated predictor is saved.
    """
    split_df = prepare_split(sales, recipe)
    is_holdout = col("sold_on") >= recipe.dates.test_start - CALIBRATION_PERIOD
    holdout_df = split_df.filter(is_holdout)
    split_name = when(is_train(), "calibration").otherwise("test")
    predictor = fit_price_predictor(split_df.filter(~is_holdout), recipe.kinds)
    predictor = predictor.calibrated(holdout_df.filter(is_train()), level)

    n_fit = lit(predictor.summary.n_train).cast("long").alias("n_fit")
    intervals_df = predictor.predict_range(holdout_df).select(
        "row_id",
        split_name.alias("split_name"),
        "label",
        n_fit,
        "prediction",
        "range_low",
        "range_high",
    )
    is_test = col("split_name") == "test"
    materialized_df, metrics = materialize_with_metrics(
        intervals_df,
        calibration=coverage(when(~is_test, col("label"))),
        test=coverage(when(is_test, col("label"))),
    )
    run_dir = folders.new_run_dir(out_dir)
    folders.write_json(sales.sparkSession, f"{run_dir}/coverage.json", metrics)
    save_price_predictor(sales.sparkSession, predictor, recipe, run_dir)
    split_coverage = when(is_test, lit(metrics["test"])).otherwise(
        lit(metrics["calibration"])
    )
    return (
        materialized_df.withColumn("coverage", split_coverage.cast("double")),
        run_dir,
    )


@empty_without_training_rows(
    "row_id long, split_name string, label double, n_fit long, prediction double, "
    "range_low double, range_high double, coverage double"
)
def price_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90% prediction intervals for log prices, with their empirical coverage."""
    return calibrate_price_intervals(
        load_sales(spark, data_dir), new_work_dir(spark, "runs")
    )[0]


@empty_without_training_rows(
    "store_id long, item_id long, sale_date date, units long, series_mean double, forecast double, "
    "range_low double, range_high double, coverage double"
)
def demand_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90% intervals for the last 90 days of history, using a saved and reloaded model."""
    daily_df = deduplicate_daily_loads(load_table(spark, data_dir, "demand_history"))
    sale_date = col("sale_date")
    model = CalibratedDemandModel.fit(
        daily_df.filter(sale_date < BACKTEST_START), COVERAGE_LEVEL, HORIZON.days
    )
    if model is None:
        raise NoTrainingRowsError(f"No day before {BACKTEST_START} has units")
    model_dir = folders.new_run_dir(new_work_dir(spark, "models"))
    model.save(model_dir)

    holdout_df = daily_df.filter(
        in_period(sale_date, BACKTEST_START, BACKTEST_START + HORIZON)
    )
    known_series_mean = when(col("known_series"), col("series_mean")).alias(
        "series_mean"
    )
    intervals_df = CalibratedDemandModel.load(spark, model_dir).forecast(holdout_df)
    materialized_df, metrics = materialize_with_metrics(
        intervals_df.select(
            *SERIES_DAY_KEYS,
            "units",
            known_series_mean,
            "forecast",
            "range_low",
            "range_high",
        ),
        share=coverage(col("units")),
    )
    return materialized_df.withColumn("coverage", lit(metrics["share"]).cast("double"))
