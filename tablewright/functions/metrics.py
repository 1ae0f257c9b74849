"""Aggregate error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, sqrt


def root_mean_square(error: Column) -> Column:
    """Compute the RMSE. For log-price errors this is already the RMSLE, so no log is applied."""
    return sqrt(avg(error * error))


def mean_squared_error_from_moments(
    prediction: Column, mean: Column, variance: Column
) -> Column:
    """Compute the MSE of a constant prediction from a group's mean and variance.

    This lets a job score a group-level prediction without joining it back to the individual rows.
    """
    return variance + (prediction - mean) * (prediction - mean)
