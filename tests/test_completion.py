"""Test chained regression imputation against a reference that scans all rows at every step."""

import numpy as np
import pandas as pd
import pytest

from tablewright.ml.chained import MAX_PASS_BYTES, ChainedImputer
from tablewright.plans import completion
from tablewright.plans.houses import (
    AMOUNT_FEATURES,
    CLEANED_RECIPE,
    NUMERIC_FEATURES,
    load_sales,
)
from tablewright.sources.stored import read_stored
from tests.support import load_prepared_sales, root_mean_square, rows, run


def reference_iterative_imputation(values, is_train, rounds):
    penalties = np.diag([0.01] * (values.shape[1] - 1) + [0])
    missing, train = values.isna(), values[is_train]
    mean = train.mean()
    std = train.std(ddof=0).where(train.nunique() > 1)
    z_scores = ((values - mean) / std).fillna(0)
    for name in list(std.dropna().index) * rounds:
        predictors = z_scores.drop(columns=name).assign(one=1.0)
        fit_mask = is_train & ~missing[name]
        x = predictors[fit_mask].to_numpy()
        y = z_scores[name][fit_mask].to_numpy()
        weights = np.linalg.solve(x.T @ x / len(x) + penalties, x.T @ y / len(x))
        z_scores[name] = z_scores[name].mask(missing[name], predictors @ weights)
    return z_scores * std.fillna(0) + mean


def reference_imputed_values(split):
    values = split[sorted(NUMERIC_FEATURES)].copy()
    is_train = split.split_name == "train"
    values[AMOUNT_FEATURES] = np.log10(values[AMOUNT_FEATURES].where(values > 0))
    missing = values.isna()
    imputed = reference_iterative_imputation(values, is_train, rounds=10)
    imputed[AMOUNT_FEATURES] = 10 ** imputed[AMOUNT_FEATURES]
    return {
        (split.row_id[row], name, split.split_name[row]): imputed[name][row]
        for name in imputed
        for row in imputed.index[missing[name]]
    }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_single_pass_imputation_matches_iterative_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = {
        row[:3]: row[3]
        for row in completion.impute_by_regression(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        reference_imputed_values(load_prepared_sales(data_dir, "split")), rel=1e-8
    )
    assert bool(actual) != (folder == "empty_dir")


def test_imputer_outperforms_median_on_masked_values(spark, sample_dir):
    split = load_prepared_sales(sample_dir, "split")[
        ["row_id", "split_name", *NUMERIC_FEATURES]
    ]
    is_masked = (split.row_id % 4 == 0) & (split.annual_tax_amount > 0)
    masked = split.assign(annual_tax_amount=split.annual_tax_amount.mask(is_masked))
    df = spark.createDataFrame(masked)
    train_df = df.where("split_name = 'train'")
    imputer = ChainedImputer.fit(train_df, NUMERIC_FEATURES, AMOUNT_FEATURES)
    imputed = imputer.transform(df).sort("row_id").toPandas().annual_tax_amount
    y_true = split.annual_tax_amount[is_masked]
    errors = (
        np.log10(y_pred / y_true) for y_pred in (imputed[is_masked], y_true.median())
    )
    assert root_mean_square(next(errors)) < 0.7 * root_mean_square(next(errors))


def test_imputer_handles_constant_and_all_null_columns(spark):
    data = [
        (1.0, 5.0, None),
        (2.0, None, None),
        (3.0, 5.0, None),
        (float("inf"), 5.0, None),
    ]
    train_df = spark.createDataFrame(data, "`a.b` double, same double, none double")
    imputed_df = ChainedImputer.fit(train_df, train_df.columns).transform(train_df)
    assert [row[:3] for row in rows(imputed_df)] == [(n, 5, None) for n in (1, 2, 2, 3)]
    with pytest.raises(ValueError, match="needs columns"):
        ChainedImputer.fit(train_df, [])


@pytest.mark.parametrize("n_columns, pass_bytes", [(70, MAX_PASS_BYTES), (5, 0)])
def test_multi_pass_imputation_matches_iterative_reference(
    spark, n_columns, pass_bytes
):
    rng = np.random.default_rng(1)
    names = [f"x{n}" for n in range(n_columns)]
    ground_truth = rng.normal(size=(600, 2)) @ rng.normal(size=(2, n_columns))
    ground_truth += rng.normal(5, 0.1, ground_truth.shape)
    is_train = pd.Series(np.arange(600) < 500)
    is_masked = rng.random(ground_truth.shape) < 0.2
    is_masked[:500, ::3] = False
    is_masked[-1] = True
    masked = pd.DataFrame(ground_truth, columns=names).mask(is_masked)
    df = spark.createDataFrame(masked.assign(_filled=masked.index)).repartition(3)

    imputer = ChainedImputer.fit(
        df.where("_filled < 500"), names, (), 2, pass_bytes=pass_bytes
    )
    actual = imputer.transform(df).sort("_filled").toPandas()[names].to_numpy()
    assert actual == pytest.approx(
        reference_iterative_imputation(masked, is_train, rounds=2).to_numpy(), rel=1e-8
    )
    baseline_errors = (ground_truth - masked.mean().to_numpy())[is_masked]
    assert root_mean_square(
        (ground_truth - actual)[is_masked]
    ) < 0.5 * root_mean_square(baseline_errors)


def test_impute_preserves_observed_values_and_saved_imputer_reproduces_output(
    spark, odd_dir, tmp_path
):
    assert run("impute", f"{odd_dir}/house_sales.parquet", tmp_path) == 0
    test_df = CLEANED_RECIPE.test(load_sales(spark, odd_dir), NUMERIC_FEATURES)
    stored_df = read_stored(spark, f"{tmp_path}/test")
    observed_df = stored_df.where("NOT listed_price_missing").select(
        "row_id", "listed_price"
    )
    assert rows(observed_df) == rows(
        test_df.where("listed_price > 0").select(observed_df.columns)
    )
    imputer = ChainedImputer.load(
        spark, str(next(tmp_path.glob("imputers/*/imputer.json")))
    )
    imputed_df = imputer.transform(test_df)
    assert (
        rows(imputed_df)
        == rows(stored_df.select(imputed_df.columns))
        == rows(imputed_df.dropna())
    )
