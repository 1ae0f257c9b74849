"""Evaluate, compare and blend third-party price estimates for the launch (test) period.

Each provider is treated as a model and may revise its estimates. The revision with the highest id
is used, and a null or non-finite value withdraws the estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
)

from tablewright.functions.metrics import root_mean_square
from tablewright.functions.parsing import finite_or_null
from tablewright.functions.text import fill_missing_text
from tablewright.ml.ensemble import ErrorGramMatrix
from tablewright.operators import scoring
from tablewright.operators.columns import explode_variants
from tablewright.operators.filters import is_train, train_and_test
from tablewright.operators.joins import MaterializedTable, lookup_join, measured
from tablewright.plans.houses import CLEANED_RECIPE, load_sales
from tablewright.runtime import (
    map_concurrently,
    materialize,
    materialize_with_metrics,
    create_local_df,
)
from tablewright.sources.tables import load_table

VALIDATION_START = date(2021, 2, 1)

_MODELS_PER_PAGE = 1_000
_BLEND_SCHEMA = (
    "model_name string, n_picks int, weight double, own_rmsle double, blend_val_rmsle double, "
    "blend_test_rmsle double"
)


def get_latest_estimates(estimates: DataFrame) -> DataFrame:
    """Return the latest ``prediction`` per model and row, null if withdrawn (batch or stream)."""
    latest_prediction = finite_or_null(max_by("log_price", "estimate_id"))
    return estimates.groupBy("model_name", "row_id").agg(
        latest_prediction.alias("prediction")
    )


def compute_estimate_errors(estimates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join labelled rows to each model's latest ``prediction``, if non-null, and add ``error``."""
    joined = get_latest_estimates(estimates).dropna().join(labelled, "row_id")
    return joined.withColumn("error", col("prediction") - col("label"))


def align_estimates_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's estimates to the test labels, flagging unmatched rows on either side."""
    sales = load_sales(spark, data_dir)
    latest_estimates = materialize(
        get_latest_estimates(_load_estimates(spark, data_dir))
    )
    expected = _cross_join_models(CLEANED_RECIPE.test(sales), latest_estimates)
    flagged = latest_estimates.join(
        sales.select("row_id", lit(True).alias("is_sale")), "row_id", "left"
    )
    label = col("label")
    prediction = col("prediction")
    status = when(label.isNull(), "no_sale").when(prediction.isNull(), "no_estimate")
    return (
        scoring.align_predictions(flagged, expected, "model_name", "row_id")
        .filter(label.isNotNull() | isnull("is_sale"))
        .withColumns(
            {"status": status.otherwise("paired"), "residual": prediction - label}
        )
        .select("model_name", "row_id", "status", "label", "prediction", "residual")
    )


def estimate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by test error, placing those with missing predictions last."""
    test, metrics = materialize_with_metrics(
        CLEANED_RECIPE.test(load_sales(spark, data_dir)), n=count("*")
    )
    error = col("prediction") - col("label")
    n_test = lit(metrics["n"]).cast("long")
    scores = (
        get_latest_estimates(_load_estimates(spark, data_dir))
        .join(test, "row_id", "left")
        .groupBy("model_name")
        .agg(
            n_test.alias("n_test"),
            (n_test - count(error)).alias("n_missing"),
            when(count(error) == n_test, root_mean_square(error)).alias("rmsle"),
            root_mean_square(error).alias("rmsle_paired"),
            avg(error).alias("bias"),
        )
    )
    sort_keys = [
        F.round(name, 9).asc_nulls_last() for name in ("rmsle", "rmsle_paired")
    ]
    rank_window = Window.orderBy(
        *sort_keys, "model_name"
    )  # Unpartitioned: only one row per model
    return scores.withColumn("model_rank", row_number().over(rank_window))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test RMSLE and bias by home type, zip code and price band."""
    segments = explode_variants(
        _load_launch_errors(spark, data_dir, ["home_type", "zip_code"]),
        "segment_kind",
        home_type={"segment": fill_missing_text("home_type")},
        zip_code={"segment": fill_missing_text("zip_code")},
        price_band={"segment": floor("label").cast("string")},
    )
    return segments.groupBy("model_name", "segment_kind", "segment").agg(
        count("*").alias("n"),
        root_mean_square(col("error")).alias("rmsle"),
        avg("error").alias("bias"),
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 largest test errors with raw prices, to find data quality issues."""
    errors = _load_launch_errors(spark, data_dir, ["raw_sold_price"])
    return scoring.worst_rows(errors, "model_name", "row_id", 20).select(
        "model_name",
        "error_rank",
        "row_id",
        "raw_sold_price",
        "label",
        "prediction",
        "error_share",
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test for each pair of models on the sales that both predicted."""
    return scoring.paired_t_tests(
        _load_launch_errors(spark, data_dir), "model_name", "row_id"
    )


def rmsle_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's RMSLE, as a two-week test is noisy."""
    return scoring.bootstrap_interval(
        _load_launch_errors(spark, data_dir), "model_name", "row_id"
    )


def greedy_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a greedy ensemble on the two weeks before launch, and evaluate it on the test set.

    Candidate models must cover at least half of the validation sales. Only sales predicted by
    every candidate are used.
    """
    split = CLEANED_RECIPE.with_dates(train_start=VALIDATION_START).split(
        load_sales(spark, data_dir), []
    )
    split, metrics = materialize_with_metrics(split, n_val=count_if(is_train()))
    errors = materialize(
        compute_estimate_errors(_load_estimates(spark, data_dir), split)
    )
    coverage = errors.filter(is_train()).groupBy("model_name").count()
    candidates = measured(
        coverage.filter(col("count") * 2 >= metrics["n_val"]).drop("count")
    )
    val_gram, test_gram = map_concurrently(
        spark,
        lambda df: _compute_error_gram_matrix(df, candidates),
        train_and_test(errors),
    )
    if val_gram is None:
        return create_local_df(spark, [], _BLEND_SCHEMA)
    selection_counts = val_gram.greedy_picks()
    blend_scores = (
        val_gram.rmse(selection_counts),
        test_gram.rmse(selection_counts) if test_gram else None,
    )
    rows = [
        (
            name,
            n,
            n / sum(selection_counts.values()),
            val_gram.rmse({name: 1}),
            *blend_scores,
        )
        for name, n in selection_counts.items()
    ]
    return create_local_df(spark, rows, _BLEND_SCHEMA)


def _load_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_estimates")


def _load_launch_errors(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    sales = load_sales(spark, data_dir).withColumn("raw_sold_price", col("sold_price"))
    return compute_estimate_errors(
        _load_estimates(spark, data_dir), CLEANED_RECIPE.test(sales, columns)
    )


def _cross_join_models(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """Cross join ``df`` with the model names, hashed into pages to avoid oversized arrays."""
    model_names = estimates.select("model_name").distinct()
    models, metrics = materialize_with_metrics(model_names, n=count("*"))
    n_pages = metrics["n"] // _MODELS_PER_PAGE + 1
    pages = models.groupBy(pmod(F.hash("model_name"), lit(n_pages)).alias("_page")).agg(
        collect_list("model_name").alias("_names")
    )
    replicated = df.withColumn("_page", explode(sequence(lit(0), lit(n_pages - 1))))
    joined = lookup_join(replicated, pages, ["_page"], "inner")
    return joined.select(explode("_names").alias("model_name"), *df.columns)


def _compute_error_gram_matrix(
    errors: DataFrame, models: MaterializedTable
) -> ErrorGramMatrix | None:
    """Return the error Gram matrix over rows predicted by all models, or None if there are none.

    Pairwise sums stay distributed. Only the diagonal and the rows of selected models are
    collected to the driver.
    """
    complete_cases = (
        lookup_join(errors, models, ["model_name"], "left_semi")
        .withColumn("n_models", count("*").over(Window.partitionBy("row_id")))
        .filter(col("n_models") == models.n_rows)
    )
    pair_sums = materialize(
        scoring.model_pair_sums(complete_cases, "model_name", "row_id")
    )
    a, b = col("model_a"), col("model_b")

    def collect_mean_products(condition: Column, model_col: Column) -> dict[str, float]:
        means = pair_sums.filter(condition).select(model_col, col("sum_ab") / col("n"))
        return dict(sorted(means.collect()))

    @cache
    def get_matrix_row(name: str) -> np.ndarray:
        entries = collect_mean_products(
            (a == name) | (b == name), when(a == name, b).otherwise(a)
        )
        return np.array(list(entries.values()))

    diagonal = collect_mean_products(a == b, a)
    return (
        ErrorGramMatrix(
            list(diagonal), np.array(list(diagonal.values())), get_matrix_row
        )
        if diagonal
        else None
    )
