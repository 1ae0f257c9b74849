"""Prediction intervals for demand forecasts, calibrated for both low- and high-volume items.

A single margin would be too wide for an item that sells once a week and too narrow for one that
sells hundreds. Residuals are therefore normalised by the Poisson standard deviation, and each
log2 bucket of the forecast is calibrated separately.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    get,
    least,
    lit,
    log2,
    sqrt,
    unix_date,
)

from tablewright.ml.conformal import conformal_margins
from tablewright.ml.demand import DemandModel, fit_demand_model
from tablewright.runtime import materialize_with_metrics, run_concurrently
from tablewright.sources import folders


@dataclass(frozen=True)
class CalibratedDemandModel:
    """A demand model with prediction intervals at coverage ``level``.

    ``margins`` has one entry per forecast bucket. Buckets start at 0, 1, 3, 7, ... units.
    """

    model: DemandModel
    level: float
    margins: list[float]

    @classmethod
    def fit(
        cls, days: DataFrame, level: float = 0.9, horizon_days: int = 90
    ) -> CalibratedDemandModel | None:
        """Fit on the full history and calibrate on a backtest. Return None for empty input.

        The backtest holds out the last ``horizon_days``, or the second half of a short history,
        and trains on the earlier days. A bucket with too few residuals uses the margin of the
        nearest calibrated bucket. If there is none, Chebyshev's bound for a Poisson count is used.
        """
        day = unix_date("sale_date")
        days, date_stats = materialize_with_metrics(
            days, middle=avg(day), last=F.max(day)
        )
        if date_stats["last"] is None:
            return None
        is_holdout = day > max(
            date_stats["last"] - horizon_days, math.floor(date_stats["middle"])
        )

        def backtest() -> dict[int, float]:
            scored = fit_demand_model(days.filter(~is_holdout)).forecast(
                days.filter(is_holdout)
            )
            error = (col("units") - col("forecast")) / _poisson_stddev()
            return conformal_margins(scored, error, level, _forecast_bucket())

        model, margins = run_concurrently(
            days.sparkSession, lambda: fit_demand_model(days), backtest
        )
        margins = margins or {0: (1 - level) ** -0.5}
        nearest = (
            min(margins, key=lambda b: (abs(b - bucket), -b))
            for bucket in range(max(margins) + 1)
        )
        return cls(model, level, [margins[bucket] for bucket in nearest])

    def forecast(self, requests: DataFrame) -> DataFrame:
        """Run ``DemandModel.forecast`` and add ``range_low`` (clipped at 0) and ``range_high``."""
        margin = get(
            lit(self.margins), least(_forecast_bucket(), lit(len(self.margins) - 1))
        )
        forecast = col("forecast")
        half_width = margin * _poisson_stddev()
        bounds = {
            "range_low": forecast - least(half_width, forecast),
            "range_high": forecast + half_width,
        }
        return self.model.forecast(requests).withColumns(bounds)

    def save(self, folder: str) -> None:
        calibration = {"level": self.level, "margins": self.margins}
        folders.write_json(
            self.model.series.sparkSession, f"{folder}/ranges.json", calibration
        )
        self.model.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CalibratedDemandModel:
        calibration = folders.read_json(spark, f"{folder}/ranges.json")
        return cls(DemandModel.load(spark, folder), **calibration)


def _forecast_bucket() -> Column:
    return floor(log2(col("forecast") + 1)).cast("int")


def _poisson_stddev() -> Column:
    return sqrt(col("forecast") + 1)
