"""Tests for successive halving and grouped importance of correlated features."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tablewright.ml.halving import Candidate, successive_halving
from tablewright.ml.predictor import Predictor
from tablewright.ml.training import training_set
from tablewright.operators.statistics import (
    compute_rank_correlations,
    group_correlated_columns,
)
from tablewright.plans.houses import NUMERIC_FEATURES
from tablewright.sources.stored import read_stored
from tests.support import load_prepared_sales, run


def test_halving_prefers_shallower_model_on_ties_and_rounds_survivor_count_up(spark):
    df = spark.range(50).selectExpr("id", "double(id) AS x", "1D AS y")
    candidates = [
        Candidate(3, "boosted"),
        Candidate(2, "forest"),
        Candidate(2, "boosted"),
    ]
    with training_set(df, "y", "id", {"x": "number"}) as data:
        best, trials = successive_halving(data, df, candidates, [1, 2])
    assert [trial.candidate for trial in trials] == [
        *candidates[::-1],
        *candidates[:0:-1],
    ]
    assert best == candidates[2] and [trial.is_kept for trial in trials] == [
        1,
        1,
        0,
        1,
        0,
    ]


def test_search_saves_best_model_refitted_on_all_training_rows(
    spark, odd_dir, tmp_path
):
    options = "--kinds forest --depths 3 --trees 2 3".split()
    assert run("search", f"{odd_dir}/house_sales.parquet", tmp_path, *options) == 0
    saved = Predictor.load(spark, str(next(tmp_path.iterdir())))
    assert saved.models["forest_3"][0].getNumTrees == 3
    assert saved.summary.n_train == len(load_prepared_sales(odd_dir, "train"))


def test_rank_correlations_match_pandas_with_ties_and_missing_values(spark, odd_dir):
    pdf = load_prepared_sales(odd_dir, "train")[NUMERIC_FEATURES]
    expected = pdf.corr("spearman").stack().dropna()
    pairs = [pair for pair in combinations(pdf.columns, 2) if pair in expected]
    actual = compute_rank_correlations(spark.createDataFrame(pdf))
    assert actual == pytest.approx(expected[pairs].to_dict()) and len(actual) == 15


def test_correlated_columns_are_grouped_transitively_with_inclusive_threshold(spark):
    columns = {
        "a": [1, 2, 3, 4],
        "b": [-1, -2, -4, -3],
        "c": [2, 1, 4, 3],
        "d": [3, 1, 2, 2],
    }
    df = spark.createDataFrame(pd.DataFrame(columns).assign(same=1))
    assert group_correlated_columns(df, 0.8) == [["a", "b", "c"], ["d"], ["same"]]


def test_explain_command_writes_group_importance(spark, odd_dir, tmp_path):
    assert (
        run("explain", f"{odd_dir}/house_sales.parquet", tmp_path, "--recipe=baseline")
        == 0
    )
    assert read_stored(spark, f"{tmp_path}/group_importance").count() == 5
