"""Impute each home's missing numeric features from its other features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.ml.chained import ChainedImputer
from tablewright.operators.columns import explode_variants, union_all
from tablewright.operators.filters import is_train, train_and_test
from tablewright.plans.houses import (
    AMOUNT_FEATURES,
    CLEANED_RECIPE,
    NUMERIC_FEATURES,
    Recipe,
    load_sales,
)
from tablewright.plans.price_runs import prepare_split
from tablewright.runtime import new_work_dir
from tablewright.sources import folders
from tablewright.sources.stored import store_tables


def write_imputed_split(
    sales: DataFrame, out_dir: str, recipe: Recipe = CLEANED_RECIPE
) -> DataFrame:
    """Overwrite a recipe's ``train`` and ``test`` tables with imputed data, and return their union.

    Both tables include missing-value indicators. The imputer is fit on training features only. It
    is saved as ``imputer.json`` in a new run directory under ``imputers``, so that new listings
    can be imputed consistently.
    """
    split = prepare_split(sales, recipe)
    feature_cols = sorted(set(NUMERIC_FEATURES) & set(recipe.features))
    imputer = ChainedImputer.fit(
        split.filter(is_train()), feature_cols, logged=AMOUNT_FEATURES
    )
    run_dir = folders.new_run_dir(f"{out_dir}/imputers")
    imputer.save(sales.sparkSession, f"{run_dir}/imputer.json")
    train, test = train_and_test(imputer.transform(split))
    return union_all(store_tables(out_dir, {"train": train, "test": test}).values())


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed value for each missing numeric feature in the train and test rows."""
    imputed = write_imputed_split(
        load_sales(spark, data_dir), new_work_dir(spark, "filled")
    )
    features = {
        name: {"filled_value": col(name), "was_missing": col(f"{name}_missing")}
        for name in NUMERIC_FEATURES
    }
    imputed_values = explode_variants(imputed, "feature", **features).filter(
        "was_missing"
    )
    return imputed_values.select("row_id", "feature", "split_name", "filled_value")
