"""Daily demand per store and item: cleaned time series, features, baselines and forecasts.

Nightly loads contain duplicates and corrections. The latest load per store, item and date is kept,
with ties broken by highest units. Rows with nulls or negative units are excluded.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    timestamp_seconds,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tablewright.functions.dates import day_literal
from tablewright.functions.metrics import root_mean_square
from tablewright.ml.demand import SERIES, fit_demand_model
from tablewright.ml.demand_ranges import CalibratedDemandModel
from tablewright.operators.columns import require_columns
from tablewright.operators.filters import in_period
from tablewright.operators.joins import lookup_join
from tablewright.operators.scoring import with_overall_errors
from tablewright.operators.series import (
    lookback_window,
    exponential_smoothing,
    fill_date_gaps,
)
from tablewright.plans.ingest import ingest_demand_files
from tablewright.runtime import materialize_with_metrics, new_work_dir, run_concurrently
from tablewright.sources import folders
from tablewright.sources.stored import StoredTable, store_tables
from tablewright.sources.tables import detect_format, load_table, read_any

SERIES_DAY_KEYS = [*SERIES, "sale_date"]
SMOOTHING_ALPHAS = [0.05, 0.1, 0.2, 0.4, 0.8]
BACKTEST_START = date(2020, 10, 3)
HORIZON = timedelta(days=90)

_NEGLIGIBLE_UNITS = 1e-6


def get_valid_loads(history: DataFrame) -> DataFrame:
    require_columns(history, [*SERIES_DAY_KEYS, "units", "loaded_at"])
    return history.dropna(subset=[*SERIES_DAY_KEYS, "loaded_at"]).filter(
        col("units") >= 0
    )


def get_rejected_loads(history: DataFrame) -> DataFrame:
    """Return rows excluded by ``get_valid_loads``, with the first failed check as ``reason``."""
    null_checks = [
        when(isnull(c), f"null_{c}") for c in (*SERIES_DAY_KEYS, "units", "loaded_at")
    ]
    reason = coalesce(*null_checks, when(col("units") < 0, "negative_units"))
    return history.withColumn("reason", reason).dropna(subset="reason")


def latest_load_units(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest load's units, optionally filtering on ``condition``."""
    load = struct("loaded_at", "units")
    return F.max(load if condition is None else when(condition, load))["units"]


def deduplicate_daily_loads(history: DataFrame) -> DataFrame:
    """Return one row per store, item and date, with ``units`` from the latest valid load."""
    return (
        get_valid_loads(history)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(latest_load_units().alias("units"))
    )


def write_daily_series(history: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``daily_series`` and ``quarantine`` (rejected rows), and return the former."""
    tables = {
        "daily_series": fill_date_gaps(
            deduplicate_daily_loads(history), SERIES, "sale_date", "units"
        ),
        "quarantine": get_rejected_loads(history),
    }
    return store_tables(out_dir, tables)["daily_series"]


def demand_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build continuous daily series, forward-filling units for missing dates."""
    return write_daily_series(
        _load_history(spark, data_dir), new_work_dir(spark, "daily-series")
    )


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, lag and rolling features that are available 90 days in advance."""
    daily_demand = deduplicate_daily_loads(_load_history(spark, data_dir)).withColumn(
        "day_no", unix_date("sale_date")
    )

    def lag(n_days: int) -> Column:
        return F.max("units").over(lookback_window(SERIES, "day_no", n_days, n_days))

    four_week_window = lookback_window(SERIES, "day_no", 91, 118)
    return daily_demand.select(
        *SERIES_DAY_KEYS,
        "units",
        weekday("sale_date").alias("sale_weekday"),
        month("sale_date").alias("sale_month"),
        lag(91).alias("lag_91"),
        lag(364).alias("lag_364"),
        count("units").over(four_week_window).cast("int").alias("n_28"),
        avg("units").over(four_week_window).alias("mean_28"),
    )


def demand_smoothing_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential smoothing per store and item, selecting the best alpha for each series."""
    daily_demand = deduplicate_daily_loads(_load_history(spark, data_dir))
    level = col("level")
    forecast = (
        when(level < _NEGLIGIBLE_UNITS, 0.0).otherwise(level).alias("next_forecast")
    )
    fits = exponential_smoothing(
        daily_demand, SERIES, "sale_date", "units", SMOOTHING_ALPHAS
    )
    return fits.select(*SERIES, "n_days", "alpha", forecast, "rmse")


def demand_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline forecast: series mean * weekday factor * per-item month factor."""
    calendar_cols = {"weekday": weekday("sale_date"), "month": month("sale_date")}
    series_window = Window.partitionBy(*SERIES)
    mean = try_divide(F.sum("units"), F.sum("n"))
    seasonal_totals, metrics = materialize_with_metrics(
        deduplicate_daily_loads(_load_history(spark, data_dir))
        .repartition(*SERIES)
        .withColumns(calendar_cols)
        .groupBy(*SERIES, *calendar_cols)
        .agg(count("*").alias("n"), F.sum(col("units").cast("double")).alias("units"))
        .withColumn(
            "usual",
            col("n")
            * F.sum("units").over(series_window)
            / F.sum("n").over(series_window),
        ),
        mean=mean,
    )
    seasonal_factor = try_divide(F.sum("units"), F.sum("usual"))
    statistics = {
        "item_mean": (["item_id"], mean),
        "by_weekday": (["weekday"], seasonal_factor),
        "by_month": (["item_id", "month"], seasonal_factor),
        "series_mean": (SERIES, mean),
    }
    requests = base = load_table(spark, data_dir, "demand_requests").withColumns(
        calendar_cols
    )
    for name, (keys, statistic) in statistics.items():
        lookup = seasonal_totals.groupBy(*keys).agg(statistic.alias(name))
        requests = lookup_join(requests, lookup, keys, base=base)

    components = {
        "base_units": coalesce("series_mean", "item_mean", lit(metrics["mean"] or 0.0)),
        "weekday_factor": coalesce("by_weekday", lit(1.0)),
        "month_factor": coalesce("by_month", lit(1.0)),
    }
    has_all_keys = isnotnull("store_id") & isnotnull("item_id") & isnotnull("sale_date")
    return requests.select(
        "request_id",
        *(when(has_all_keys, expr).alias(name) for name, expr in components.items()),
    ).withColumn(
        "forecast", col("base_units") * col("weekday_factor") * col("month_factor")
    )


def run_demand_forecast(
    spark: SparkSession,
    history: DataFrame | str,
    requests: DataFrame | str,
    out_dir: str,
    level: float | None = None,
) -> DataFrame:
    """Train on ``history``, forecast every request and return the forecasts read back from storage.

    Each input is a DataFrame or a Parquet or CSV path (``train.csv`` and ``test.csv``). The job
    overwrites ``quarantine`` and ``forecasts`` in ``out_dir``, and saves the model in a new run
    directory under ``models``. If ``level`` is set (e.g. 0.9), forecasts include prediction
    intervals with that coverage.
    """
    history = _read_demand_input(spark, history, "history", out_dir)
    requests = _read_demand_input(spark, requests, "requests", out_dir)
    require_columns(requests, ["request_id", *SERIES_DAY_KEYS])
    requests = requests.select("request_id", *SERIES_DAY_KEYS)
    if "loaded_at" not in history.columns:
        history = history.withColumn("loaded_at", timestamp_seconds(lit(0)))

    fit = (
        fit_demand_model
        if level is None
        else partial(CalibratedDemandModel.fit, level=level)
    )
    model, _ = run_concurrently(
        spark,
        lambda: fit(deduplicate_daily_loads(history)),
        lambda: StoredTable(spark, f"{out_dir}/quarantine").replace(
            get_rejected_loads(history)
        ),
    )
    forecast_table = StoredTable(spark, f"{out_dir}/forecasts")
    if model is None:
        forecast_cols = (
            ["forecast"] if level is None else ["forecast", "range_low", "range_high"]
        )
        null_cols = dict.fromkeys(forecast_cols, lit(None).cast("double"))
        return forecast_table.replace(
            requests.withColumns({"known_series": lit(False)} | null_cols)
        )
    forecasts, _ = run_concurrently(
        spark,
        lambda: forecast_table.replace(model.forecast(requests).drop("series_mean")),
        lambda: model.save(folders.new_run_dir(f"{out_dir}/models")),
    )
    return forecasts


def forecast_store_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units for every requested store, item and day with a single global model."""
    requests = load_table(spark, data_dir, "demand_requests")
    out_dir = new_work_dir(spark, "forecast")
    return run_demand_forecast(spark, _load_history(spark, data_dir), requests, out_dir)


def forecast_from_demand_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the ingested training files, and forecast each distinct request in the test files."""
    out_dir = new_work_dir(spark, "file-forecast")
    files = load_table(spark, data_dir, "demand_csvs")
    tables = ingest_demand_files(spark, files, f"{out_dir}/files")
    requests = tables["requests"].select("request_id", *SERIES_DAY_KEYS).distinct()
    return run_demand_forecast(spark, tables["history"], requests, out_dir)


def backtest_demand(history: DataFrame, start: date = BACKTEST_START) -> DataFrame:
    """Train on dates before ``start`` and forecast the deduplicated days in the following horizon.

    Adds ``series_mean`` as the baseline to compare ``forecast`` against.
    """
    daily_demand = deduplicate_daily_loads(history)
    sale_date = col("sale_date")
    model = fit_demand_model(daily_demand.filter(sale_date < start))
    if model is None:
        null_double = lit(None).cast("double")
        return daily_demand.limit(0).withColumns(
            {"series_mean": null_double, "forecast": null_double}
        )
    holdout = model.forecast(
        daily_demand.filter(in_period(sale_date, start, start + HORIZON))
    )
    return holdout.select(*SERIES_DAY_KEYS, "units", "series_mean", "forecast")


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last 90 days of history, and compare with the series mean baseline."""
    return with_overall_errors(
        backtest_demand(_load_history(spark, data_dir)),
        series_mean_rmse=col("series_mean") - col("units"),
        rmse=col("forecast") - col("units"),
    )


def demand_error_by_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate backtest errors by the number of weeks since the training cutoff."""
    weeks_ahead = (
        floor(datediff("sale_date", day_literal(BACKTEST_START)) / 7).cast("int") + 1
    )
    error = col("forecast") - col("units")
    return (
        backtest_demand(_load_history(spark, data_dir))
        .groupBy(weeks_ahead.alias("weeks_ahead"))
        .agg(
            count("*").alias("n"),
            root_mean_square(col("series_mean") - col("units")).alias(
                "series_mean_rmse"
            ),
            root_mean_square(error).alias("rmse"),
            avg(error).alias("bias"),
        )
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "demand_history")


def _read_demand_input(
    spark: SparkSession, source: DataFrame | str, table_name: str, out_dir: str
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if detect_format(spark, source) == "csv":
        return ingest_demand_files(spark, source, f"{out_dir}/{table_name}_files")[
            table_name
        ]
    return read_any(spark, source)
