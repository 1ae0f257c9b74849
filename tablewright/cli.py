"""Run the library's jobs from the command line."""

from __future__ import annotations

import importlib
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.parsing import DATE_FORMATS
from tablewright.ml.auto import TEST_SHARE, AutoPredictor, auto_fit, split_off_test
from tablewright.ml.halving import MODEL_FAMILIES, Candidate
from tablewright.ml.predictor import UnusablePredictorError
from tablewright.operators.columns import drop_columns
from tablewright.operators.date_formats import DateVotes
from tablewright.plans import (
    cleaning,
    completion,
    consolidation,
    conventions,
    demand,
    experiments,
    ingest,
    price_runs,
    profiles,
    ranges,
)
from tablewright.plans.houses import (
    BASELINE_RECIPE,
    CLEANED_RECIPE,
    DATE_COLUMN_NAMES,
    DateFormats,
    Recipe,
)
from tablewright.plans.ingest import open_sales
from tablewright.plans.refresh import run_refresh
from tablewright.runtime import build_session
from tablewright.sources.files import watch_files
from tablewright.sources.folders import new_run_dir
from tablewright.sources.stored import store_tables
from tablewright.sources.tables import read_any, stream_parquet
from tablewright.streaming import loads, prices, scrapes
from tablewright.streaming.sinks import run_available_now

RECIPES = {recipe.name: recipe for recipe in (BASELINE_RECIPE, CLEANED_RECIPE)}
SPLIT_DATES = ("train_start", "test_start", "test_end")
STREAMS = (
    "zips",
    "archives",
    "rescrapes",
    "missing-values",
    "listings",
    "estimates",
    "demand",
)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of zipped CSV scrapes to Feather."""
    ingest.convert_archives(spark, args.archives, args.out_dir).groupBy(
        "status"
    ).count().show()


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Gather a folder of mixed deliveries into one raw table, loading resent files once."""
    scrape = open_sales(spark, args.scrape) if args.scrape else None
    result = consolidation.consolidate_folder(
        spark, args.deliveries, args.out_dir, scrape
    )
    result.left_out.groupBy("source_name", "reason").count().show(truncate=False)


def dates(spark: SparkSession, args: Namespace) -> None:
    """Rank the formats of each date column, for other commands' --date-formats-from."""
    sales = open_sales(spark, args.table)
    names = args.columns or [
        name for name in DATE_COLUMN_NAMES if name in sales.columns
    ]
    conventions.write_date_formats(sales, args.out_dir, names, args.candidates).report(
        spark
    ).show()


def unify(spark: SparkSession, args: Namespace) -> None:
    """Store the sales with one spelling per category, and the corrections that were made."""
    conventions.write_normalized_sales(
        _load_sales(spark, args), args.out_dir, args.columns
    )


def audit(spark: SparkSession, args: Namespace) -> int:
    """List unreadable values; exits with 1 if any money or area value is among them."""
    result = profiles.audit_junk(_load_sales(spark, args), args.out_dir)
    result.findings.orderBy("n", ascending=False).show()
    return 0 if result.passed else 1


def clean(spark: SparkSession, args: Namespace) -> None:
    """Store raw sales as a typed table without sparse columns or lot outliers."""
    result = cleaning.clean_sales(_load_sales(spark, args), args.out_dir, args.strict)
    print("dropped columns:", ", ".join(result.dropped_columns))


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Store the most complete row of every sale."""
    cleaning.write_deduplicated_sales(_load_sales(spark, args), args.out_dir)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert rescrapes into a stored table, which is seeded from the sales on first use."""
    table = cleaning.get_or_create_raw_sales(_load_sales(spark, args), args.table)
    rescrapes = open_sales(
        spark, args.rescrapes, date_formats=_resolve_date_formats(spark, args)
    )
    cleaning.upsert_rescrapes(table, rescrapes)


def split(spark: SparkSession, args: Namespace) -> None:
    """Store a recipe's train and test tables."""
    cleaning.write_split(_load_sales(spark, args), _resolve_recipe(args), args.out_dir)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a price predictor, and save it with its reports in a new run folder."""
    run = price_runs.run_price_job(
        spark, _load_sales(spark, args), args.out_dir, _resolve_recipe(args)
    )
    print(f"launch RMSLE: {run.rmsle}\nrun folder: {run.folder}")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge rescrapes, drop repeated sales, clean and train, storing every stage."""
    tables = open_sales(spark, args.sales), open_sales(spark, args.rescrapes)
    done = run_refresh(
        *tables, args.out_dir, _resolve_recipe(args), _resolve_date_formats(spark, args)
    )
    done.row_counts.orderBy("stage_no").show()
    print(f"launch RMSLE: {done.run.rmsle}\nrun folder: {done.run.folder}")


def impute(spark: SparkSession, args: Namespace) -> None:
    """Store a recipe's train and test tables with their missing numbers filled by regression."""
    completion.write_imputed_split(
        _load_sales(spark, args), args.out_dir, _resolve_recipe(args)
    )


def search(spark: SparkSession, args: Namespace) -> None:
    """Choose a tree model by dropping weak candidates early, and save the refitted winner."""
    candidates = [
        Candidate(depth, kind) for depth in args.depths for kind in args.kinds
    ]
    sales = _load_sales(spark, args)
    recipe = _resolve_recipe(args)
    experiments.search_models(sales, args.out_dir, candidates, args.trees, recipe).show(
        100
    )


def explain(spark: SparkSession, args: Namespace) -> None:
    """Store the importance of each group of related features."""
    found = experiments.explain_by_groups(
        _load_sales(spark, args), _resolve_recipe(args), args.min_correlation
    )
    store_tables(args.out_dir, {"group_importance": found})
    found.show(truncate=False)


def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Train and save a price predictor for which `score` also gives ranges."""
    sales = _load_sales(spark, args)
    recipe = _resolve_recipe(args)
    _, folder = ranges.calibrate_price_intervals(
        sales, args.out_dir, args.level, recipe
    )
    print(f"run folder: {folder}")


def score(spark: SparkSession, args: Namespace) -> None:
    """Price listings with the predictor of a run folder."""
    listings = open_sales(
        spark, args.listings, "listing_id", _resolve_date_formats(spark, args)
    )
    price_runs.score_listings(listings, args.run_folder, args.out_dir)


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a predictor of one column of any table, and save it with reports in a new run folder."""
    table = drop_columns(read_any(spark, args.table), args.exclude)
    train, test = split_off_test(table, args.id_column, args.test_share)
    fitted = auto_fit(train, args.label, args.id_column, label_bounds=args.label_bounds)
    if args.level is not None:
        fitted = fitted.calibrated(test, args.level)
    folder = new_run_dir(args.out_dir)
    fitted.leaderboard(test).repartition(1).write.parquet(f"{folder}/leaderboard")
    fitted.feature_importance(test).repartition(1).write.parquet(f"{folder}/importance")
    fitted.save(spark, folder)
    print(f"holdout RMSE: {fitted.predictor.summary.rmse_val}")
    print(
        f"labels unreadable: {fitted.n_unreadable}, outside the bounds: {fitted.n_excluded}"
    )
    print(f"run folder: {folder}")


def predict(spark: SparkSession, args: Namespace) -> None:
    """Add a prediction to every row of a table, from a run folder that `fit` made."""
    scored = AutoPredictor.load(spark, args.run_folder).predict(
        read_any(spark, args.table)
    )
    store_tables(args.out_dir, {"predictions": scored})


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast store demand from history and requests, each Parquet or CSV."""
    demand.run_demand_forecast(
        spark, args.history, args.requests, args.out_dir, args.level
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Bring a streaming job up to date with a folder of Parquet files, or `zips` with ZIP files."""
    needed = {"listings": "run_folder", "estimates": "sales"}.get(args.job)
    if needed and not getattr(args, needed):
        raise ValueError(f"The {args.job} stream needs --{needed.replace('_', '-')}")

    def arriving(schema: str) -> DataFrame:
        return stream_parquet(spark, args.folder, schema, args.files_per_batch)

    match args.job:
        case "zips":
            landing = watch_files(spark, args.folder, args.files_per_batch)
            job = scrapes.archive_folder_job(landing, args.out_dir)
        case "archives":
            job = scrapes.archive_ingest_job(
                arriving(scrapes.ARCHIVES_SCHEMA), args.out_dir
            )
        case "rescrapes":
            job = scrapes.clean_rescrapes_job(
                arriving(scrapes.RESCRAPES_SCHEMA), args.out_dir
            )
        case "missing-values":
            job = scrapes.missing_value_job(
                arriving(scrapes.RESCRAPES_SCHEMA), args.out_dir
            )
        case "listings":
            listings = arriving(prices.LISTINGS_SCHEMA)
            job = prices.score_listings_job(listings, args.run_folder, args.out_dir)
        case "estimates":
            sales = _load_sales(spark, args)
            job = prices.launch_error_job(
                arriving(prices.ESTIMATES_SCHEMA), sales, args.out_dir
            )
        case "demand":
            job = loads.weekly_demand_job(arriving(loads.LOADS_SCHEMA), args.out_dir)
    if args.follow:
        job.start().awaitTermination()
    else:
        run_available_now(job)


def query(spark: SparkSession, args: Namespace) -> None:
    """Show a named query, such as plans.profiles.stage_counts, over a folder of tables."""
    module, _, name = args.name.rpartition(".")
    getattr(importlib.import_module(f"tablewright.{module}"), name)(
        spark, args.data_dir
    ).show(50)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *positionals: str) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(name)
        if run is stream or {"sales", "listings"} & set(positionals):
            formats = command.add_mutually_exclusive_group()
            advice = "a format to read dates by first, such as dmy or dd.MM.yyyy; may be repeated"
            formats.add_argument(
                "--date-format", action="append", default=[], help=advice
            )
            formats.add_argument(
                "--date-formats-from", help="a table that `dates` stored"
            )
        return command

    add(convert, "archives", "out_dir")
    add(consolidate, "deliveries", "out_dir").add_argument(
        "--scrape", help="sales with a row_id"
    )
    voting = add(dates, "table", "out_dir")
    voting.add_argument("--columns", nargs="+")
    voting.add_argument("--candidates", nargs="+", default=list(DATE_FORMATS))
    unifying = add(unify, "sales", "out_dir")
    unifying.add_argument(
        "--columns", nargs="+", default=conventions.CATEGORICAL_COLUMNS
    )
    add(audit, "sales", "out_dir")
    add(clean, "sales", "out_dir").add_argument(
        "--strict", action="store_true", help="stop on junk money or areas"
    )
    add(dedupe, "sales", "out_dir")
    add(merge, "sales", "rescrapes", "table")
    jobs = split, impute, train, search, explain, calibrate
    by_recipe = {run: add(run, "sales", "out_dir") for run in jobs}
    by_recipe[refresh] = add(refresh, "sales", "rescrapes", "out_dir")
    searching = by_recipe[search]
    searching.add_argument(
        "--kinds", nargs="+", choices=MODEL_FAMILIES, default=list(MODEL_FAMILIES)
    )
    searching.add_argument(
        "--depths", nargs="+", type=int, default=experiments.SEARCH_DEPTHS
    )
    searching.add_argument(
        "--trees", nargs="+", type=int, default=experiments.TREES_PER_ROUND
    )
    by_recipe[explain].add_argument("--min-correlation", type=float, default=0.8)
    by_recipe[calibrate].add_argument(
        "--level", type=float, default=ranges.COVERAGE_LEVEL
    )
    for command in by_recipe.values():
        command.add_argument("--recipe", choices=RECIPES, default=CLEANED_RECIPE.name)
        for name in SPLIT_DATES:
            command.add_argument("--" + name.replace("_", "-"), type=date.fromisoformat)
    add(score, "run_folder", "listings", "out_dir")
    fitting = add(fit, "table", "label", "out_dir")
    fitting.add_argument("--id-column")
    fitting.add_argument(
        "--exclude", nargs="+", default=[], help="columns that are no features"
    )
    fitting.add_argument("--label-bounds", nargs=2, type=float, metavar=("LOW", "HIGH"))
    fitting.add_argument(
        "--test-share", type=float, default=TEST_SHARE, help="kept for reports"
    )
    fitting.add_argument("--level", type=float, help="add ranges that hold this often")
    add(predict, "run_folder", "table", "out_dir")
    forecasting = add(forecast, "history", "requests", "out_dir")
    forecasting.add_argument(
        "--level", type=float, help="add ranges that hold this often"
    )
    streaming = add(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("folder")
    streaming.add_argument("out_dir")
    streaming.add_argument("--run-folder", help="the predictor that prices listings")
    streaming.add_argument(
        "--sales", help="the sales that estimates are scored against"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    add(query, "name", "data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Exits with 2, and a message instead of a traceback, if the input is at fault."""
    args = build_parser().parse_args(argv)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        UnusablePredictorError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_sales(
        spark, args.sales, date_formats=_resolve_date_formats(spark, args)
    )


def _resolve_date_formats(spark: SparkSession, args: Namespace) -> DateFormats:
    if args.date_formats_from:
        return DateVotes.from_report(read_any(spark, args.date_formats_from)).formats
    return args.date_format


def _resolve_recipe(args: Namespace) -> Recipe:
    given = {name: getattr(args, name) for name in SPLIT_DATES if getattr(args, name)}
    return RECIPES[args.recipe].with_dates(**given)
