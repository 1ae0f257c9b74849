"""Simple, interpretable baseline price models that other models must outperform."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    log10,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tablewright.functions.dates import year_month
from tablewright.functions.metrics import (
    mean_squared_error_from_moments,
    root_mean_square,
)
from tablewright.functions.parsing import invert_log_label
from tablewright.functions.text import fill_missing_text
from tablewright.ml.effects import fit_additive_effects
from tablewright.ml.huber import fit_huber_lines
from tablewright.ml.linear import Moments
from tablewright.operators.columns import convert_columns
from tablewright.operators.filters import is_train, train_and_test
from tablewright.operators.imputation import standard_scores
from tablewright.operators.neighbors import nearest_neighbors
from tablewright.operators.scoring import rolling_mean_backtest
from tablewright.plans.houses import (
    AMOUNT_FEATURES,
    CLEANED_RECIPE,
    LAUNCH_END,
    LAUNCH_START,
    NUMERIC_FEATURES,
    load_sales,
)
from tablewright.runtime import materialize, materialize_with_metrics, create_local_df

N_COMPARABLES = 5
RIDGE_PENALTY = 0.01
LASSO_PENALTIES = {"strong": 0.1, "medium": 0.01, "weak": 0.001}
FEATURE_SELECTION_THRESHOLD = 1e-6
HUBER_DELTA = 0.05
MIN_ROWS_PER_FIT = 30


def type_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each home type's mean training label as a predictor for the launch period."""
    train_label = when(is_train(), col("label"))
    test_label = when(~is_train(), col("label"))
    type_stats, metrics = materialize_with_metrics(
        CLEANED_RECIPE.split(load_sales(spark, data_dir), ["home_type"])
        .groupBy(fill_missing_text("home_type").alias("home_type"))
        .agg(
            count(train_label).alias("n_train"),
            count(test_label).alias("n_test"),
            F.sum(train_label).alias("train_sum"),
            avg(test_label).alias("mean"),
            var_pop(test_label).alias("variance"),
        ),
        mean=try_divide(F.sum("train_sum"), F.sum("n_train")),
    )
    prediction = coalesce(try_divide("train_sum", "n_train"), lit(metrics["mean"]))
    rmsle = sqrt(
        mean_squared_error_from_moments(prediction, col("mean"), col("variance"))
    )
    return type_stats.filter(col("n_test") > 0).select(
        "home_type",
        "n_train",
        "n_test",
        prediction.alias("prediction"),
        rmsle.alias("rmsle"),
    )


def rolling_launch_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every historical two-week window to check whether the launch result is typical."""
    models = {"type_mean": "home_type", "zip_mean": "zip_code"}
    sales = load_sales(spark, data_dir)
    return rolling_mean_backtest(
        CLEANED_RECIPE.sold_between(
            sales, date.min, LAUNCH_END, ["sold_on", *models.values()]
        ),
        "sold_on",
        "label",
        models,
        last_launch=LAUNCH_START,
        train_days=(LAUNCH_START - CLEANED_RECIPE.dates.train_start).days,
        test_days=(LAUNCH_END - LAUNCH_START).days,
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict launch prices from the five nearest neighbors by area, per zip code and home type."""
    keys = ["zip_code", "home_type"]
    area = col("livable_area")
    split = CLEANED_RECIPE.split(
        load_sales(spark, data_dir), [*keys, "livable_area", "sold_on"]
    )
    split, metrics = materialize_with_metrics(
        split.withColumn("livable_area", when(area > 0, area)),
        mean=avg(when(is_train(), col("label"))),
    )
    train, test = train_and_test(split)
    age = (-unix_date("sold_on")).alias("age")
    candidates = train.select(*keys, area, age, "row_id", "label")
    n_neighbors = array_size("neighbors")
    mean_label = (
        aggregate("neighbors.label", lit(0.0), lambda acc, x: acc + x) / n_neighbors
    )
    return nearest_neighbors(
        test, candidates, keys, "livable_area", N_COMPARABLES
    ).select(
        "row_id",
        "label",
        coalesce(n_neighbors, lit(0)).alias("n_comparables"),
        get("neighbors", 0)["row_id"].alias("nearest_row_id"),
        coalesce(mean_label, lit(metrics["mean"])).alias("prediction"),
    )


def ridge_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on the standardised numeric features; return coefficients and RMSLE."""
    schema = "term string, coefficient double, rmsle_train double, rmsle_test double"
    split = _with_log_amounts(
        CLEANED_RECIPE.split(load_sales(spark, data_dir), NUMERIC_FEATURES)
    )
    z_scores, moments = _standardised_moments(split.filter(is_train()))
    if moments is None:
        return create_local_df(spark, [], schema)
    weights = moments.ridge(RIDGE_PENALTY)
    terms = {"intercept": moments.intercept(weights)} | dict(
        zip(z_scores, weights.tolist())
    )
    error = (
        sum(z * terms[name] for name, z in z_scores.items())
        + terms["intercept"]
        - col("label")
    )
    rmsle = dict(split.groupBy("split_name").agg(root_mean_square(error)).collect())
    rows = [(*term, rmsle["train"], rmsle.get("test")) for term in terms.items()]
    return create_local_df(spark, rows, schema)


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select numeric features with lasso regression at three regularisation strengths."""
    schema = "strength string, feature string, coefficient double, is_selected boolean, objective double"
    train = _with_log_amounts(
        CLEANED_RECIPE.train(load_sales(spark, data_dir), NUMERIC_FEATURES)
    )
    z_scores, moments = _standardised_moments(train)
    if moments is None:
        return create_local_df(spark, [], schema)
    rows = []
    for strength, penalty in LASSO_PENALTIES.items():
        weights = moments.lasso(penalty)
        objective = moments.mse(weights) / 2 + penalty * float(abs(weights).sum())
        for name, weight in zip(z_scores, weights.tolist()):
            rows.append(
                (
                    strength,
                    name,
                    weight,
                    abs(weight) > FEATURE_SELECTION_THRESHOLD,
                    objective,
                )
            )
    return create_local_df(spark, rows, schema)


def robust_listed_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sold price on listed price per home type, on a log scale.

    Huber loss limits the influence of outliers such as token prices and typos.
    """
    train = CLEANED_RECIPE.train(
        load_sales(spark, data_dir), ["home_type", "listed_price"]
    )
    points = train.select("home_type", log10("listed_price"), "label").toDF(
        "home_type", "x", "y"
    )
    return fit_huber_lines(points.dropna(), "home_type", HUBER_DELTA, MIN_ROWS_PER_FIT)


def monthly_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price effects, controlling for zip code and home type."""
    factors = {
        "sale_month": year_month(col("sold_on")),
        "zip_code": fill_missing_text("zip_code"),
        "home_type": fill_missing_text("home_type"),
    }
    cols = ["sold_on", "zip_code", "home_type"]
    history = CLEANED_RECIPE.sold_between(
        load_sales(spark, data_dir), date.min, LAUNCH_START, cols
    )
    return fit_additive_effects(
        history.withColumns(factors), "label", list(factors)
    ).select(
        "factor",
        "factor_level",
        "n",
        invert_log_label(col("effect"), 0).alias("price_factor"),
        invert_log_label(col("intercept"), 0).alias("base_price"),
    )


def _with_log_amounts(df: DataFrame) -> DataFrame:
    return materialize(convert_columns(df, AMOUNT_FEATURES, log10))


def _standardised_moments(train: DataFrame) -> tuple[dict[str, Column], Moments | None]:
    z_scores = standard_scores(train, NUMERIC_FEATURES)
    return z_scores, Moments.of(train, list(z_scores.values()), col("label"))
