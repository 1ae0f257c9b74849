"""End-to-end price jobs: train and save a predictor, write its reports and score listings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tablewright.functions.metrics import root_mean_square
from tablewright.functions.parsing import invert_log_label
from tablewright.ml.kinds import infer_kinds
from tablewright.ml.predictor import Predictor
from tablewright.ml.reports import feature_importance, leaderboard, treatment_report
from tablewright.ml.training import NoTrainingRowsError, fit_predictor
from tablewright.operators.columns import require_columns, union_all
from tablewright.operators.filters import is_train, train_and_test
from tablewright.operators.profiling import describe_text
from tablewright.operators.scoring import rmsle
from tablewright.plans.houses import (
    BASELINE_RECIPE,
    CLEANED_RECIPE,
    METADATA_COLUMNS,
    DateFormats,
    Recipe,
    get_column_formats,
    load_sales,
    with_date_formats,
)
from tablewright.plans.ingest import convert_archives, open_sales
from tablewright.plans.profiles import RecipeCounts
from tablewright.runtime import (
    map_concurrently,
    materialize,
    new_work_dir,
    run_concurrently,
    create_local_df,
)
from tablewright.sources import folders
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import load_table

Query = Callable[[SparkSession, str], DataFrame]
ReportBuilder = Callable[[], DataFrame]

_SCORED_LAUNCH_SCHEMA = (
    "row_id long, label double, prediction double, n_train long, rmsle double"
)


def empty_without_training_rows(schema: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame instead of raising ``NoTrainingRowsError``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingRowsError:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator


def prepare_split(sales: DataFrame, recipe: Recipe) -> DataFrame:
    """Materialize the split to parse it once, keeping ``home_id``, if present, for the holdout."""
    require_columns(sales, recipe.needed_columns)
    group_columns = ["home_id"] if "home_id" in sales.columns else []
    return materialize(recipe.split(sales, as_stored=group_columns))


def fit_price_predictor(train: DataFrame, kinds: Mapping[str, str]) -> Predictor:
    """Fit on prepared rows, grouping the holdout by home so its scrapes stay in the same split."""
    return fit_predictor(
        train,
        "label",
        "row_id",
        kinds,
        group_means={"type_mean": "home_type"},
        holdout_group="home_id" if "home_id" in train.columns else None,
    )


def save_price_predictor(
    spark: SparkSession, predictor: Predictor, recipe: Recipe, run_dir: str
) -> None:
    """Save the recipe, then the predictor, whose manifest marks the run as complete."""
    dates = {name: day.isoformat() for name, day in vars(recipe.dates).items()}
    folders.write_json(spark, f"{run_dir}/recipe.json", vars(recipe) | {"dates": dates})
    predictor.save(spark, run_dir)


@dataclass(frozen=True)
class PriceRun:
    """A completed run's directory, predictor, stored launch predictions and RMSLE."""

    folder: str
    predictor: Predictor
    predictions: DataFrame
    rmsle: float | None

    def scored_launch(self) -> DataFrame:
        n_train = lit(self.predictor.summary.n_train).cast("long")
        return self.predictions.withColumns(
            {"n_train": n_train, "rmsle": lit(self.rmsle).cast("double")}
        )


def run_price_job(
    spark: SparkSession,
    source: DataFrame | str,
    out_dir: str,
    recipe: Recipe = CLEANED_RECIPE,
    date_formats: DateFormats = (),
) -> PriceRun:
    """Prepare raw sales, fit a predictor, and write reports to a new run directory in ``out_dir``.

    ``source`` is a DataFrame or a path for ``open_sales``; use ``recipe.with_dates`` to override
    the split dates. Writes ``profile``, ``stage_counts``, ``predictions``, ``score.json``,
    ``leaderboard`` and ``importance``; a recipe with a lot filter adds ``pruned_schema`` and
    ``lot_outlier_count``. Earlier runs, completed or interrupted, are never modified.
    """
    sales = open_sales(spark, source) if isinstance(source, str) else source
    sales = with_date_formats(sales, date_formats)
    counts = RecipeCounts(sales, recipe)
    train, test = train_and_test(prepare_split(counts.rows, recipe))
    run_dir = folders.new_run_dir(out_dir)

    def write_data_reports() -> None:
        for name, report in (
            counts.reports() | {"profile": describe_text(sales)}
        ).items():
            report.coalesce(1).write.parquet(f"{run_dir}/{name}")

    fit = partial(fit_price_predictor, train, recipe.kinds)
    predictor, _ = run_concurrently(spark, fit, write_data_reports)
    model_reports = {
        "leaderboard": partial(leaderboard, predictor, test),
        "importance": partial(feature_importance, predictor, test, "row_id"),
    }
    score = partial(_score_launch, predictor, test, run_dir)
    run, *_ = run_concurrently(
        spark, score, *_build_report_writers(model_reports, run_dir)
    )
    save_price_predictor(spark, predictor, recipe, run_dir)
    return run


@empty_without_training_rows(_SCORED_LAUNCH_SCHEMA)
def baseline_price_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline recipe end to end, and return its launch predictions with their RMSLE."""
    sales = load_sales(spark, data_dir)
    runs_dir = new_work_dir(spark, "runs")
    return run_price_job(spark, sales, runs_dir, BASELINE_RECIPE).scored_launch()


@empty_without_training_rows(_SCORED_LAUNCH_SCHEMA)
def cleaned_price_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaned recipe end to end, and return its launch predictions with their RMSLE."""
    sales = load_sales(spark, data_dir)
    runs_dir = new_work_dir(spark, "runs")
    return run_price_job(spark, sales, runs_dir, CLEANED_RECIPE).scored_launch()


@empty_without_training_rows(_SCORED_LAUNCH_SCHEMA)
def price_run_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert zipped CSV files to Feather, then run the cleaned recipe on the result."""
    out_dir = new_work_dir(spark, "archive-run")
    ingest_log = convert_archives(
        spark, load_table(spark, data_dir, "house_zips"), out_dir
    )
    if ingest_log.filter(col("n_loaded") > 0).isEmpty():
        raise NoTrainingRowsError("No archive holds a record")
    return run_price_job(
        spark, f"{out_dir}/feather", f"{out_dir}/runs", CLEANED_RECIPE
    ).scored_launch()


def run_wide_price_job(sales: DataFrame, out_dir: str) -> PriceRun:
    """Train on all candidate features and the full pre-launch history, inferring feature types.

    Writes the predictor, ``predictions``, ``score.json`` and ``treatments`` to a new run directory.
    """
    spark = sales.sparkSession
    run_dir = folders.new_run_dir(out_dir)
    features = sales.drop(*METADATA_COLUMNS, "home_id", "sold_price").columns
    recipe = replace(
        CLEANED_RECIPE.with_dates(train_start=date.min),
        name="wide",
        features=tuple(features),
    )
    train, test = train_and_test(prepare_split(sales, recipe))
    # The prepared rows are already parsed, but the saved predictor will receive raw text.
    kinds = infer_kinds(train.select(features)) | get_column_formats(features)
    predictor = fit_price_predictor(train, kinds)
    build_treatment_report = partial(treatment_report, spark, predictor, kinds)
    run, _ = run_concurrently(
        spark,
        partial(_score_launch, predictor, test, run_dir),
        partial(_write_report, build_treatment_report, f"{run_dir}/treatments"),
    )
    save_price_predictor(spark, predictor, recipe, run_dir)
    return run


@empty_without_training_rows(_SCORED_LAUNCH_SCHEMA)
def wide_feature_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launch predictions from a model fit on all candidate features and prior history."""
    sales = load_sales(spark, data_dir)
    return run_wide_price_job(sales, new_work_dir(spark, "runs")).scored_launch()


def compare_recipes(sales: DataFrame, recipes: list[Recipe], out_dir: str) -> DataFrame:
    """Evaluate each recipe on its ``own`` test rows and on those ``shared`` by all recipes.

    Recipes filter their test rows differently, so only the shared scores are comparable. Each
    recipe's predictions overwrite the table named after it in ``out_dir``.
    """
    spark = sales.sparkSession

    def run_recipe(recipe: Recipe) -> tuple[DataFrame, dict]:
        split_df = prepare_split(sales, recipe)
        train, test = train_and_test(split_df)
        train_stats = train.agg(
            count("*").alias("n_train"), avg("label").alias("mean")
        ).first()
        if train_stats.n_train:
            scored_df = fit_price_predictor(train, recipe.kinds).predict(test)
        else:
            scored_df = test.withColumn("prediction", lit(None).cast("double"))
        table = StoredTable(spark, f"{out_dir}/{recipe.name}")
        return (
            table.replace(scored_df.select("row_id", "label", "prediction")),
            train_stats,
        )

    runs = map_concurrently(spark, run_recipe, recipes)
    row_id_counts = (
        union_all(predictions for predictions, _ in runs).groupBy("row_id").count()
    )
    shared_ids = row_id_counts.filter(col("count") == len(recipes))
    return union_all(
        scope_df.agg(
            lit(recipe.name).alias("recipe"),
            lit(scope).alias("test_scope"),
            lit(train_stats.n_train).cast("long").alias("n_train"),
            count("*").alias("n_test"),
            root_mean_square(lit(train_stats.mean) - col("label")).alias("mean_rmsle"),
            root_mean_square(col("prediction") - col("label")).alias("rmsle"),
        )
        for recipe, (predictions, train_stats) in zip(recipes, runs)
        for scope, scope_df in (
            ("own", predictions),
            ("shared", predictions.join(shared_ids, "row_id", "left_semi")),
        )
    )


def compare_cleaning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and cleaned recipes' RMSLE on their own and their shared test rows."""
    sales = load_sales(spark, data_dir)
    return compare_recipes(
        sales, [BASELINE_RECIPE, CLEANED_RECIPE], new_work_dir(spark, "comparison")
    )


def train_and_save(
    sales: DataFrame, out_dir: str, recipe: Recipe = CLEANED_RECIPE
) -> tuple[Predictor, str]:
    """Fit and save a recipe's predictor without reports; return it and its new run directory."""
    predictor = fit_price_predictor(
        prepare_split(sales, recipe).filter(is_train()), recipe.kinds
    )
    run_dir = folders.new_run_dir(out_dir)
    save_price_predictor(sales.sparkSession, predictor, recipe, run_dir)
    return predictor, run_dir


def score_listings(listings: DataFrame, run_dir: str, out_dir: str) -> DataFrame:
    """Score raw listings with a saved predictor, overwriting ``prices`` in ``out_dir``.

    A calibrated predictor adds a prediction interval as ``price_low`` and ``price_high``.
    """
    spark = listings.sparkSession
    predictor = Predictor.load(spark, run_dir)
    offset = folders.read_json(spark, f"{run_dir}/recipe.json")["label_offset"]
    require_columns(listings, ["listing_id", *predictor.features])
    scored_df = predictor.predict(listings)
    log_prices = {"price": col("prediction")}
    if predictor.calibration:
        log_prices["price_low"], log_prices["price_high"] = (
            predictor.calibration.bounds(col("prediction"))
        )
    price_columns = (
        invert_log_label(value, offset).alias(name)
        for name, value in log_prices.items()
    )
    prices = scored_df.select("listing_id", "prediction", *price_columns)
    return StoredTable(spark, f"{out_dir}/prices").replace(prices)


@empty_without_training_rows(
    "listing_id long, prediction double, price double, prediction_before_save double"
)
def score_listings_with_saved_predictor(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Score every listing before and after a save/load round trip of the predictor."""
    out_dir = new_work_dir(spark, "pricing")
    listings = load_table(spark, data_dir, "house_listings")
    predictor, run_dir = train_and_save(load_sales(spark, data_dir), out_dir)
    before_save_df = predictor.predict(listings, "prediction_before_save")
    prices = score_listings(listings, run_dir, out_dir)
    return prices.join(
        before_save_df.select("listing_id", "prediction_before_save"), "listing_id"
    )


def _build_report_writers(
    reports: Mapping[str, ReportBuilder], folder: str
) -> list[Callable[[], None]]:
    return [
        partial(_write_report, build, f"{folder}/{name}")
        for name, build in reports.items()
    ]


def _write_report(build: ReportBuilder, path: str) -> None:
    """Write a report to a single file, since it has only one row per column, stage or model."""
    build().repartition(1).write.parquet(path)


def _score_launch(predictor: Predictor, test: DataFrame, folder: str) -> PriceRun:
    spark = test.sparkSession
    scored_df = predictor.predict(test).select("row_id", "label", "prediction")
    scored_df.write.parquet(f"{folder}/predictions")
    predictions = spark.read.schema(scored_df.schema).parquet(f"{folder}/predictions")
    metrics = rmsle(predictions, "prediction", "label").first()
    folders.write_json(spark, f"{folder}/score.json", metrics.asDict())
    return PriceRun(folder, predictor, predictions, metrics.rmsle)
