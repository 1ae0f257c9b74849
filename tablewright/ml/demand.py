"""A global multiplicative demand model for all stores and items.

    units = level(store, item) * calendar(day) * season(item, day)

Calendar effects (day of week, annual Fourier terms and trend) are shared by all series, and each
item has its own adjustment to the Fourier coefficients. A series' level is estimated from its
recent sales and shrunk toward an item and store prior when data is sparse, which also handles
unseen series. Levels and seasonal coefficients scale with the data, so they stay in DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    sin,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tablewright import __version__
from tablewright.ml.ensemble import compute_gram_matrix
from tablewright.operators.imputation import clip
from tablewright.operators.joins import lookup_join
from tablewright.runtime import map_concurrently, materialize, materialize_with_metrics
from tablewright.sources import folders

SERIES = ["store_id", "item_id"]

_TABLES = ("series", "items", "stores")
_DAYS_PER_YEAR = 365.25
_FOURIER_TERMS = [f"wave_{i}" for i in range(4)]
# Prior standard deviations of the log factors: intercept, 7 weekdays, 4 Fourier terms, annual trend.
_PRIOR_DEVIATIONS = np.array([10.0, *[1.0] * 7, 0.2, 0.2, 0.05, 0.05, 0.1])
# The variance of a daily log total is a constant noise term plus a multiple of the Poisson variance.
_DAY_VARIANCE = 0.1**2
_DISPERSION = 3.0
_CALENDAR_HALF_LIFE_DAYS = 730.0
_MAX_LOG_FACTOR = 3.0
_MIN_SEASON = 0.1
_SEASON_PRIOR_UNITS = 200.0
_LEVEL_HALF_LIFE_DAYS = 90.0
_LEVEL_PRIOR_WEIGHT_DAYS = 0.5


@dataclass(frozen=True)
class CalendarEffects:
    """Log-linear calendar effects. Days are Unix epoch days; all terms are always included."""

    mean_day: float
    last_day: int
    weights: tuple[float, ...] = ()

    def waves(self) -> list[Column]:
        angle = unix_date("sale_date") * (2 * math.pi / _DAYS_PER_YEAR)
        return [
            trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
        ]

    def terms(self) -> list[Column]:
        weekdays = [(weekday("sale_date") == day).cast("double") for day in range(7)]
        # Extrapolate the trend at most one year past the training data.
        day = least(unix_date("sale_date"), lit(self.last_day + _DAYS_PER_YEAR))
        return [*weekdays, *self.waves(), (day - self.mean_day) / _DAYS_PER_YEAR]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``calendar`` factor and the Fourier terms for each row's ``sale_date``."""
        log_factor = sum(
            term * weight for term, weight in zip(self.terms(), self.weights)
        )
        factor = exp(clip(log_factor, -_MAX_LOG_FACTOR, _MAX_LOG_FACTOR))
        return df.withColumns(
            {"calendar": factor} | dict(zip(_FOURIER_TERMS, self.waves()))
        )


@dataclass(frozen=True)
class DemandModel:
    calendar: CalendarEffects
    mean_level: float
    mean_units: float
    series: DataFrame
    items: DataFrame
    stores: DataFrame

    def forecast(self, requests: DataFrame) -> DataFrame:
        """Add ``known_series`` and ``forecast``, which is null only if the request has a null.

        Also adds ``series_mean`` as a baseline: the series' mean, or the global mean if unseen.
        """
        joined = self.calendar.attach(requests)
        joined = lookup_join(joined, self.items, ["item_id"])
        joined = lookup_join(joined, self.stores, ["store_id"], base=requests)
        joined = lookup_join(joined, self.series, SERIES, base=requests)
        item_level = coalesce("item_level", lit(self.mean_level))
        level = coalesce("level", item_level * coalesce("store_factor", lit(1.0)))
        season = greatest(
            1 + coalesce(_item_seasonality("{}"), lit(0.0)), lit(_MIN_SEASON)
        )
        has_keys = col("store_id").isNotNull() & col("item_id").isNotNull()
        return joined.select(
            *requests.columns,
            col("level").isNotNull().alias("known_series"),
            coalesce("series_mean", lit(self.mean_units)).alias("series_mean"),
            when(has_keys, level * col("calendar") * season).alias("forecast"),
        )

    def save(self, folder: str) -> None:
        """Save the model to a new folder. The manifest is written last as the commit marker."""
        spark = self.series.sparkSession
        map_concurrently(
            spark, lambda t: getattr(self, t).write.parquet(f"{folder}/{t}"), _TABLES
        )
        manifest = {
            "library_version": __version__,
            "calendar": asdict(self.calendar),
            "mean_level": self.mean_level,
            "mean_units": self.mean_units,
        }
        folders.write_json(spark, f"{folder}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        manifest = folders.read_json(spark, f"{folder}/manifest.json")
        tables = (spark.read.parquet(f"{folder}/{table}") for table in _TABLES)
        calendar = CalendarEffects(**manifest["calendar"])
        return cls(calendar, manifest["mean_level"], manifest["mean_units"], *tables)


def fit_demand_model(days: DataFrame) -> DemandModel | None:
    """Fit on one row of ``units`` per store, item and ``sale_date``. Return None if empty."""
    series_window = Window.partitionBy(*SERIES)
    days, date_stats = materialize_with_metrics(
        days.withColumns(
            {
                "series_mean": avg("units").over(series_window),
                "age": datediff(F.max("sale_date").over(series_window), "sale_date"),
            }
        ),
        mean_day=avg(unix_date("sale_date")),
        last_day=F.max(unix_date("sale_date")),
    )
    if date_stats["last_day"] is None:
        return None
    calendar = _fit_calendar_effects(days, CalendarEffects(**date_stats))
    series_stats, global_means = materialize_with_metrics(
        _aggregate_series_stats(calendar.attach(days)),
        level=avg("rate"),
        units=F.sum(col("series_mean") * col("n_days")) / F.sum("n_days"),
    )
    items = materialize(_fit_item_effects(series_stats))
    joined = lookup_join(series_stats, items, ["item_id"])
    store_factor = coalesce(try_divide(F.sum("rate"), F.sum("item_level")), lit(1.0))
    stores = materialize(
        joined.groupBy("store_id").agg(store_factor.alias("store_factor"))
    )

    recent = col("recent_calendar")
    exposure = greatest(recent + _item_seasonality("recent_{}"), recent * _MIN_SEASON)
    prior_units = col("item_level") * col("store_factor") * _LEVEL_PRIOR_WEIGHT_DAYS
    level = (col("recent_units") + prior_units) / (exposure + _LEVEL_PRIOR_WEIGHT_DAYS)
    series = lookup_join(joined, stores, ["store_id"], base=series_stats).withColumn(
        "level", level
    )
    series = materialize(series.select(*SERIES, "level", "series_mean"))
    return DemandModel(
        calendar, global_means["level"], global_means["units"], series, items, stores
    )


def _item_seasonality(pattern: str) -> Column:
    """Return the dot product of the item's Fourier coefficients and the ``pattern`` columns."""
    return sum(
        col(f"bend_{term}") * col(pattern.format(term)) for term in _FOURIER_TERMS
    )


def _fit_calendar_effects(
    days: DataFrame, unfitted: CalendarEffects
) -> CalendarEffects:
    """Regress the log ratio of actual to expected daily sales on the calendar terms.

    Priors shrink poorly determined coefficients toward zero. Days are weighted by precision and
    downweighted if few series cover them or they are far from the mean date, which limits the
    influence of outlier dates.
    """
    actual = F.sum(col("units").cast("double")) + 0.5
    expected = F.sum("series_mean") + 0.5
    half_lives = (
        F.abs(unix_date("sale_date") - unfitted.mean_day) / _CALENDAR_HALF_LIFE_DAYS
    )
    precision = F.pow(0.5, half_lives) / (_DAY_VARIANCE + _DISPERSION / expected)
    aggs = (
        log(actual / expected).alias("label"),
        precision.alias("precision"),
        expected.alias("usual"),
    )
    daily, metrics = materialize_with_metrics(
        days.groupBy("sale_date").agg(*aggs), n=count("*"), usual=avg("usual")
    )
    weight = col("precision") * least(col("usual") / metrics["usual"], lit(1.0))
    values = [
        value * sqrt(weight) for value in (lit(1.0), *unfitted.terms(), col("label"))
    ]
    gram = compute_gram_matrix(daily, values) * metrics["n"]
    weights = np.linalg.solve(
        gram[:-1, :-1] + np.diag(_PRIOR_DEVIATIONS**-2), gram[:-1, -1]
    )
    return replace(unfitted, weights=tuple(weights[1:].tolist()))


def _aggregate_series_stats(days: DataFrame) -> DataFrame:
    """Compute the per-series statistics for fitting seasonality and levels in one aggregation."""
    units = col("units").cast("double")
    calendar = col("calendar")
    decay = F.pow(0.5, col("age") / _LEVEL_HALF_LIFE_DAYS)
    rate = F.sum(units) / F.sum(calendar)
    aggs = {
        "n_days": count("*"),
        "series_mean": avg(units),
        "rate": rate,
        "recent_units": F.sum(decay * units),
        "recent_calendar": F.sum(decay * calendar),
    }
    for name in _FOURIER_TERMS:
        term = col(name)
        aggs[f"surplus_{name}"] = F.sum(units * term) - rate * F.sum(calendar * term)
        aggs[f"evidence_{name}"] = rate * F.sum(calendar * term * term)
        aggs[f"recent_{name}"] = F.sum(decay * calendar * term)
    return days.groupBy(*SERIES).agg(*(expr.alias(name) for name, expr in aggs.items()))


def _fit_item_effects(series_stats: DataFrame) -> DataFrame:
    def estimate_coefficient(term: str) -> Column:
        return F.sum(f"surplus_{term}") / (
            F.sum(f"evidence_{term}") + _SEASON_PRIOR_UNITS
        )

    coefficients = (
        estimate_coefficient(term).alias(f"bend_{term}") for term in _FOURIER_TERMS
    )
    return series_stats.groupBy("item_id").agg(
        avg("rate").alias("item_level"), *coefficients
    )
