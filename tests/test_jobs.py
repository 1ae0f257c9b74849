"""Test batch job outputs, input validation and rerun behavior."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tablewright import runtime
from tablewright.ml.predictor import Predictor
from tablewright.plans import cleaning, demand, price_runs
from tablewright.plans.cleaning_sql import MERGED_SALES
from tablewright.plans.houses import (
    BASELINE_RECIPE,
    CLEANED_RECIPE,
    COLUMN_TO_HEADER,
    load_sales,
)
from tablewright.sources.stored import read_stored
from tablewright.sources.tables import load_table
from tests.support import assert_same_table, root_mean_square, rows, run, run_sql


@pytest.fixture
def sales(spark, odd_dir):
    return load_sales(spark, odd_dir)


@pytest.fixture
def sales_path(odd_dir):
    return f"{odd_dir}/house_sales.parquet"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_clean_reconciles_row_counts_and_overwrites_on_rerun(
    spark, sales, sales_path, tmp_path
):
    assert run("clean", sales_path, tmp_path) == run("clean", sales_path, tmp_path) == 0
    cleaned_df, outliers_df, counts_df, malformed_df = (
        read_stored(spark, f"{tmp_path}/{name}")
        for name in ("sales", "lot_outliers", "lot_outlier_count", "junk_values")
    )
    assert counts_df.first() == (sales.count(), outliers_df.count())
    assert cleaned_df.count() + outliers_df.count() == sales.count()
    assert {"summary", "tax_assessed_value"} < set(
        cleaned_df.columns
    ) and "pool" not in cleaned_df.columns
    assert ("sold_price", "$1.2M") in rows(
        malformed_df.select("column_name", "raw_value")
    )


def test_strict_mode_errors_include_column_and_value(sales, tmp_path):
    df = sales.withColumns(
        {name: lit("5") for name in (*cleaning.MONEY_COLUMNS, *cleaning.AREA_COLUMNS)}
    )
    assert cleaning.money_columns(df, strict=True).collect()
    df = df.withColumn("listed_price", lit("Call us"))
    with pytest.raises(cleaning.MalformedValueError, match="listed_price.*Call us"):
        cleaning.clean_sales(df, str(tmp_path), strict=True)
    assert not get_file_mtimes(tmp_path)
    with pytest.raises(SparkRuntimeException, match="listed_price.*Call us"):
        cleaning.money_columns(df, strict=True).collect()
    with pytest.raises(SparkRuntimeException, match="lot_size.*2 acres"):
        cleaning.area_columns(df.withColumn("lot_size", lit("2 acres")), True).collect()


def test_audit_fails_only_on_malformed_amounts(spark, sales, sales_path, tmp_path):
    assert run("audit", sales_path, tmp_path / "a") == 1
    quarantined_df = read_stored(spark, f"{tmp_path}/a/quarantine").where(
        "sold_price = '$1.2M'"
    )
    assert quarantined_df.count() == sales.where("sold_price = '$1.2M'").count()
    assert all("sold_price" in row.junk_columns for row in quarantined_df.collect())

    valid_df = sales.withColumns(
        {name: lit("5") for name in (*cleaning.MONEY_COLUMNS, *cleaning.AREA_COLUMNS)}
    )
    valid_df.write.parquet(str(tmp_path / "sound"))
    assert run("audit", tmp_path / "sound", tmp_path / "a") == 0
    assert read_stored(spark, f"{tmp_path}/a/verdict").first().verdict == "pass"


@pytest.mark.parametrize("command", ["clean", "split", "train", "audit"])
def test_missing_column_error_includes_column_name(sales, tmp_path, capsys, command):
    sales.drop("lot_size").write.parquet(str(tmp_path / "in"))
    assert run(command, tmp_path / "in", tmp_path / "out") == 2
    assert "lacks the columns ['lot_size']" in capsys.readouterr().err


def test_split_applies_cutoffs_and_rejects_out_of_order_dates(
    spark, sales_path, tmp_path
):
    assert run("split", sales_path, tmp_path, "--train-start", "2022-01-01") == 2
    assert (
        run(
            "split",
            sales_path,
            tmp_path,
            "--recipe=baseline",
            "--test-start=2021-02-01",
        )
        == 0
    )
    train, test = (
        read_stored(spark, f"{tmp_path}/{split}").toPandas()
        for split in ("train", "test")
    )
    assert train.sold_on.max() < date(2021, 2, 1) <= test.sold_on.min()


@pytest.mark.parametrize(
    "recipe", [BASELINE_RECIPE, CLEANED_RECIPE], ids=lambda recipe: recipe.name
)
def test_split_is_idempotent(sales, recipe):
    split_df = recipe.split(sales, [*recipe.features, "sold_price"])
    assert rows(recipe.split(split_df, [*recipe.features, "sold_price"])) == rows(
        split_df
    )


def test_dedupe_preserves_all_columns(spark, sales, sales_path, tmp_path):
    assert run("dedupe", sales_path, tmp_path) == 0
    deduped_df = read_stored(spark, f"{tmp_path}/sales")
    assert deduped_df.drop("n_copies").exceptAll(sales).isEmpty()
    assert deduped_df.agg(F.sum("n_copies")).first()[0] == sales.count()


def test_upsert_is_idempotent_and_independent_of_batch_order(
    spark, sales, odd_dir, tmp_path
):
    rescrapes = load_table(spark, odd_dir, "house_rescrapes")
    for batch_id in (2, 0, 2, 1):
        table = cleaning.get_or_create_raw_sales(sales, str(tmp_path))
        cleaning.upsert_rescrapes(
            table, rescrapes.where(col("scrape_id") % 3 == batch_id)
        )
    expected = run_sql(MERGED_SALES, odd_dir)
    assert_same_table(table.read().select(expected.column_names).toArrow(), expected)
    assert set(sales.columns) < set(table.read().columns)


def test_training_from_feather_writes_complete_isolated_runs_without_label_leakage(
    spark, odd_dir, sales, sales_path, tmp_path
):
    runs_dir = tmp_path / "runs"
    raw = pq.read_table(sales_path).to_pandas()
    raw.rename(columns=COLUMN_TO_HEADER).to_feather(tmp_path / "sales.ftr")
    assert run("train", tmp_path / "sales.ftr", runs_dir) == 0
    (first_run,) = runs_dir.iterdir()
    assert {path.name for path in first_run.glob("[!.]*")} == set(
        "profile stage_counts pruned_schema lot_outlier_count predictions leaderboard importance "
        "models levels score.json recipe.json features.json manifest.json".split()
    )
    assert (
        json.loads((first_run / "score.json").read_text())["n"]
        == CLEANED_RECIPE.test(sales).count()
    )

    original_mtimes = get_file_mtimes(first_run)
    test_ids = [row.row_id for row in CLEANED_RECIPE.test(sales).collect()]
    raw.loc[raw.row_id.isin(test_ids), "sold_price"] = "$77,777"
    raw.sample(frac=1, random_state=0, ignore_index=True).to_feather(
        tmp_path / "other.ftr"
    )
    assert run("train", tmp_path / "other.ftr", runs_dir) == 0
    assert get_file_mtimes(first_run) == original_mtimes
    predictions_a, predictions_b = (
        dict(spark.read.parquet(f"{run_dir}/predictions").drop("label").collect())
        for run_dir in runs_dir.iterdir()
    )
    assert predictions_a == pytest.approx(predictions_b, abs=1e-10)

    listings_path = f"{odd_dir}/house_listings.parquet"
    assert run("score", first_run, listings_path, tmp_path) == 0
    assert (
        read_stored(spark, f"{tmp_path}/prices").count()
        == pq.read_metadata(listings_path).num_rows
    )
    assert run("score", first_run / "models", listings_path, tmp_path) == 2


def test_fit_and_predict_on_arbitrary_csv(spark, tmp_path):
    csv_path = tmp_path / "table.csv"
    csv_path.write_text(
        "size,cost\n" + "".join(f"{n} sqft,{3 * n + 5}\n" for n in range(200))
    )
    assert run("fit", csv_path, "cost", tmp_path / "runs") == 0
    assert run("predict", next((tmp_path / "runs").iterdir()), csv_path, tmp_path) == 0
    for row in read_stored(spark, f"{tmp_path}/predictions").collect():
        assert row.prediction == pytest.approx(int(row.cost))
    (run_dir,) = (tmp_path / "runs").iterdir()
    assert pq.read_table(run_dir / "importance")["feature"].to_pylist() == ["size"]
    assert (
        "deep_boosted"
        in pq.read_table(run_dir / "leaderboard")["model_name"].to_pylist()
    )


def test_price_correction_propagates_through_pipeline(spark, sales, tmp_path):
    row_id = CLEANED_RECIPE.test(sales).first().row_id
    correction = {
        "home_id": lit("corrected home"),
        "sold_price": lit("$1,000,000"),
        "sold_on": lit("20.02.2021"),
        "scrape_id": lit(1).cast("long"),
        "scraped_at": timestamp_seconds(lit(0)),
    }
    sales.write.parquet(str(tmp_path / "raw"))
    sales.where(f"row_id = {row_id}").withColumns(correction).write.parquet(
        str(tmp_path / "new")
    )
    assert run("merge", tmp_path / "raw", tmp_path / "new", tmp_path / "merged") == 0
    assert (
        run("dedupe", tmp_path / "merged", tmp_path / "a", "--date-format=dd.MM.yyyy")
        == 0
    )
    assert run("clean", tmp_path / "a" / "sales", tmp_path / "b") == 0
    assert run("train", tmp_path / "b" / "sales", tmp_path / "runs") == 0
    predictions = spark.read.parquet(
        str(next((tmp_path / "runs").iterdir()) / "predictions")
    )
    assert predictions.where(f"row_id = {row_id}").first().label == 6


def test_wide_price_job_saves_treatments_and_reloadable_predictor(
    spark, sales, tmp_path
):
    result = price_runs.run_wide_price_job(sales, str(tmp_path))
    treatments = (
        pq.read_table(f"{result.folder}/treatments")
        .to_pandas()
        .set_index("column_name")
    )
    assert set(sales.columns) - set(treatments.index) == {
        "row_id",
        "home_id",
        "sold_price",
    }
    assert (
        treatments.is_discarded["virtual_tour"]
        and not treatments.is_discarded["home_type"]
    )
    recomputed = (
        Predictor.load(spark, result.folder)
        .predict(sales)
        .select("row_id", "prediction")
    )
    stored, recomputed = dict(result.predictions.drop("label").collect()), dict(
        recomputed.collect()
    )
    assert stored and stored == pytest.approx(
        {row_id: recomputed[row_id] for row_id in stored}
    )


def test_recipe_comparison_scores_match_stored_predictions(spark, sales, tmp_path):
    scores = price_runs.compare_recipes(
        sales, [BASELINE_RECIPE, CLEANED_RECIPE], str(tmp_path)
    )
    for score in scores.where("test_scope = 'own'").collect():
        stored = read_stored(spark, f"{tmp_path}/{score.recipe}").toPandas()
        assert len(stored) == score.n_test > 0
        assert root_mean_square(stored.prediction - stored.label) == pytest.approx(
            score.rmsle
        )


def test_cli_runs_streams_and_queries(spark, odd_dir, tmp_path, capsys):
    assert run("stream", "listings", odd_dir, tmp_path) == 2
    assert run("stream", "demand", f"{odd_dir}/demand_history.parquet", tmp_path) == 0
    assert not read_stored(spark, f"{tmp_path}/weekly_demand").isEmpty()
    assert run("query", "plans.profiles.stage_counts", tmp_path) == 2
    assert run("query", "plans.profiles.stage_counts", odd_dir) == 0
    assert "lot_outliers" in capsys.readouterr().out


def test_forecast_from_csv_quarantines_bad_rows_and_overwrites_on_rerun(
    spark, tmp_path
):
    history_lines = "".join(f"2018-01-{day:02d},1,1,10\n" for day in range(1, 29))
    (tmp_path / "train.csv").write_text(
        f"date,store,item,sales\n{history_lines}2018-01-29,1,1,-4\noops\n"
    )
    (tmp_path / "test.csv").write_text(
        "id,date,store,item\n1,2018-02-01,1,1\n2,2018-02-01,9,9\n"
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert (
            run("forecast", tmp_path / "train.csv", tmp_path / "test.csv", output_dir)
            == 0
        )
    forecasts = read_stored(spark, f"{output_dir}/forecasts").select(
        "request_id", "known_series", "forecast"
    )
    assert rows(forecasts) == [
        (1, True, pytest.approx(10)),
        (2, False, pytest.approx(10)),
    ]
    assert rows(read_stored(spark, f"{output_dir}/quarantine").select("reason")) == [
        ("negative_units",)
    ]
    bad_lines = read_stored(spark, f"{output_dir}/history_files/quarantine")
    assert rows(bad_lines.select("line_no", "status", "line")) == [
        (31, "bad_shape", "oops")
    ]
    assert len(list(output_dir.glob("models/*/manifest.json"))) == 2


def test_daily_series_quarantines_all_invalid_records(spark, odd_dir, tmp_path):
    history = load_table(spark, odd_dir, "demand_history")
    demand.write_daily_series(history, str(tmp_path))
    quarantined_rows = rows(read_stored(spark, f"{tmp_path}/quarantine"))
    invalid_rows = [row for row in rows(history) if None in row or row[3] < 0]
    assert invalid_rows and [row[:-1] for row in quarantined_rows] == invalid_rows
    assert {"null_units", "negative_units"} <= {row[-1] for row in quarantined_rows}


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(spark)
