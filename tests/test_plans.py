"""Physical plan tests that catch performance problems only visible on large inputs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tablewright.ml.ensemble import ErrorGramMatrix
from tablewright.operators import encoding, profiling, ranking
from tablewright.operators.joins import BROADCAST_BYTES_SETTING, lookup_join
from tablewright.operators.ranking import top_k_per_group
from tablewright.plans import cleaning, demand, exploration, features, price_runs
from tablewright.plans.houses import CLEANED_RECIPE, load_sales
from tablewright.runtime import materialize
from tests.support import rows, settings


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_split_parses_each_column_once_without_shuffling(spark, odd_dir, plan):
    plan_text = plan(CLEANED_RECIPE.split(load_sales(spark, odd_dir), ["zip_code"]))
    assert count_shuffles(plan_text) == 0 and "Python" not in plan_text
    assert plan_text.count("regexp_replace(lot_size") == 1
    read_schema = "struct<row_id:bigint,sold_price:string,sold_on:string,lot_size:string,zip_code:string>"
    assert f"ReadSchema: {read_schema}" in plan_text


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.parse_money_columns, 0),
        (cleaning.parse_area_columns, 0),
        (features.validation_holdout, 0),
        (features.encode_categories, 0),
        (features.zip_target_encoding, 0),
        (exploration.price_histogram, 2),
        (demand.demand_lag_features, 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, odd_dir, plan, query, shuffles):
    plan_text = plan(query(spark, odd_dir))
    assert count_shuffles(plan_text) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_count_vocabulary_terms_does_not_shuffle(spark, odd_dir, plan):
    counts_df = encoding.count_vocabulary_terms(
        load_sales(spark, odd_dir), "row_id", "summary", ["big"]
    )
    assert count_shuffles(plan(counts_df)) == 0


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(
        top_k_per_group(load_sales(spark, odd_dir), ["zip_code"], ["row_id"], 5)
    )
    assert "row_number(), 5, Partial" in plan_text


def test_negative_units_filter_is_pushed_down_to_scan(spark, odd_dir, plan):
    assert "GreaterThanOrEqual(units,0)" in plan(
        demand.demand_lag_features(spark, odd_dir)
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator counting passes over them."""
    n_rows = df.count()
    scans = df.sparkSession.sparkContext.accumulator(0.0)

    def count_reads(batches):
        for batch in batches:
            scans.add(batch.num_rows / n_rows)
            yield batch

    return df.mapInArrow(count_reads, df.schema), scans


def test_cleaning_and_price_jobs_each_scan_sales_at_most_three_times(
    spark, sample_dir, tmp_path
):
    sales_df, scans = with_read_counter(load_sales(spark, sample_dir))
    cleaning.clean_sales(sales_df, str(tmp_path / "cleaned"))
    assert round(scans.value) == 3
    scans.value = 0.0
    price_runs.run_price_job(spark, sales_df, str(tmp_path / "runs"))
    assert round(scans.value) in (2, 3)


def test_long_text_is_shortened_for_counting_and_reported_in_full(spark):
    prefix = "x" * 300
    values = [prefix + suffix for suffix in "dcbdcbea"] + ["short"]
    df = spark.createDataFrame(zip(values), "text string")
    assert (
        profiling.shorten_long_text(df, ["text"]).agg(F.max(length("text"))).first()[0]
        < 100
    )
    assert rows(profiling.describe_text(df)) == [("text", 9, 6, prefix + "b", 2)]


@pytest.mark.parametrize(("ends", "top"), [("dcba", ("a", 1)), ("addc", ("d", 2))])
def test_finds_most_frequent_long_value_with_or_without_ties(spark, ends, top):
    df = spark.createDataFrame(
        [("x" * 300 + suffix,) for suffix in ends], "text string"
    )
    assert profiling.describe_text(df).first()[3:] == ("x" * 300 + top[0], top[1])


def test_chained_shuffle_lookups_run_each_join_once(spark):
    base_df = spark.range(2000).select(
        *((col("id") % n).alias(f"k{n}") for n in (2, 3, 5))
    )
    joined_df, scans = with_read_counter(base_df)
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        for key in base_df.columns:
            joined_df = lookup_join(
                joined_df, spark.range(5).toDF(key), [key], "inner", base=base_df
            )
        assert joined_df.count() == 2000
    assert round(scans.value) == 1


def test_materialize_bounds_size_estimates_in_iterative_joins(spark, capsys):
    df = spark.range(5)
    for _ in range(12):
        df = materialize(df.join(df, "id"))
    df.explain("cost")
    assert not re.search(r"E\+\d{3}", capsys.readouterr().out) and df.count() == 5


def test_clustered_values_are_split_into_bounded_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_BAND_ROWS", 100)
    seconds = np.concatenate([1.6e9 + np.arange(3000) / 1000, [1.6e9 + 5000] * 500])
    df = spark.createDataFrame(
        [("a", value) for value in seconds.tolist()], ["key", "value"]
    )
    bucket_sizes_df = (
        ranking.with_balanced_buckets(df, ["key"]).distinct().groupBy("_band").count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 100
    summary = ranking.summarize_values(df, ["key"]).first()
    assert [summary.p25, summary.p50, summary.p75] == pytest.approx(
        np.quantile(seconds, [0.25, 0.5, 0.75]), abs=1e-6
    )
    ranked_df = ranking.add_running_totals(
        df.groupBy("value").count(), [], ["count"]
    ).sort("value")
    assert [row.count_below for row in ranked_df.collect()] == list(range(3001))


def test_greedy_selection_fetches_gram_rows_only_for_selected_models():
    errors = np.random.default_rng(0).normal(size=(200, 50))
    fetched = set()
    names = [f"model {n:03d}" for n in range(200)]
    gram_matrix = errors @ errors.T / 50

    def fetch_row(name):
        fetched.add(name)
        return gram_matrix[names.index(name)]

    pick_counts = ErrorGramMatrix(
        names, gram_matrix.diagonal(), fetch_row
    ).greedy_picks(max_picks=10)
    assert len(fetched) <= 10 == sum(pick_counts.values())
