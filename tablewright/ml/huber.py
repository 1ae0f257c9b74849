"""Per-group robust (Huber) linear regression for any number of groups of any size.

Groups are split into shards of bounded size, and each shard is solved exactly within a task.
Single-shard groups need no further work. Larger groups are initialised from the mean of their
shards' coefficients, which is already close, and refined by iteratively reweighted least squares
(IRLS) with one aggregation per iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tablewright.operators.joins import lookup_join
from tablewright.runtime import cached, materialize, materialize_with_metrics

POINTS_PER_SHARD = 25_000

_FIT_COLUMNS = ("intercept", "slope", "mean_loss")
_MAX_ITERATIONS = 500
_LOSS_TOLERANCE = 1e-14


def fit_huber_lines(
    points: DataFrame,
    key: str,
    delta: float,
    min_rows: int,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Regress ``y`` on ``x`` per value of the string column ``key``, minimising mean Huber loss.

    The loss is quadratic for residuals within ``delta`` and linear beyond. Groups with fewer than
    ``min_rows`` rows or two distinct ``x`` values are skipped. Output columns: ``key``, ``n``,
    ``intercept``, ``slope`` and ``mean_loss``.
    """
    weighted = materialize(points.groupBy(key, "x", "y").agg(count("*").alias("n")))
    groups = (
        weighted.groupBy(key)
        .agg(
            ceil(count("*") / points_per_shard).alias("n_shards"),
            ((F.sum("n") >= min_rows) & (F.min("x") < F.max("x"))).alias("fits"),
        )
        .filter("fits")
        .drop("fits")
    )
    eligible_points = lookup_join(weighted, groups, [key], "inner")

    def fit_shard(shard: pa.Table) -> pa.Table:
        x, y, n = (shard[name].to_numpy() for name in ("x", "y", "n"))
        line = dict(zip(_FIT_COLUMNS, _fit_line_newton(x, y, n / n.sum(), delta)))
        return pa.Table.from_pylist(
            [{key: shard[key][0].as_py(), "n": int(n.sum()), **line}]
        )

    n = col("n")
    lines, split_metrics = materialize_with_metrics(
        eligible_points.withColumn("shard", pmod(xxhash64("x", "y"), "n_shards"))
        .groupBy(key, "shard")
        .applyInArrow(
            fit_shard,
            f"{key} string, n long, " + ", ".join(f"{c} double" for c in _FIT_COLUMNS),
        )
        .groupBy(key)
        .agg(
            F.sum(n).alias("n"),
            *(_weighted_mean(col(c), n).alias(c) for c in _FIT_COLUMNS),
            (count("*") > 1).alias("is_split"),
        ),
        any=bool_or("is_split"),
    )
    converged = lines.filter(~col("is_split")).drop("is_split")
    if not split_metrics["any"]:
        return converged
    with cached(
        eligible_points.filter(col("n_shards") > 1).drop("n_shards")
    ) as sharded_df:
        return converged.unionByName(
            _refine_lines(sharded_df, lines.filter("is_split"), key, delta)
        )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def _refine_lines(
    points: DataFrame, lines: DataFrame, key: str, delta: float
) -> DataFrame:
    """Update each intercept and slope by IRLS on the residuals until all groups converge."""
    x, n = col("x"), col("n")
    residual = col("y") - col("intercept") - col("slope") * x
    clipped = least(F.abs(residual), lit(delta))
    weight = n * delta / greatest(F.abs(residual), lit(delta))

    mean_x = _weighted_mean(x, weight)
    mean_residual = _weighted_mean(residual, weight)
    variance = _weighted_mean(x * x, weight) - mean_x * mean_x
    covariance = _weighted_mean(x * residual, weight) - mean_x * mean_residual
    slope_step = coalesce(try_divide(covariance, variance), lit(0.0))
    for _ in range(_MAX_ITERATIONS):
        lines, metrics = materialize_with_metrics(
            lookup_join(points, lines.select(key, "intercept", "slope"), [key], "inner")
            .groupBy(key)
            .agg(
                F.sum(n).alias("n"),
                (F.max("intercept") + mean_residual - slope_step * mean_x).alias(
                    "intercept"
                ),
                (F.max("slope") + slope_step).alias("slope"),
                _weighted_mean(clipped * (F.abs(residual) - clipped / 2), n).alias(
                    "mean_loss"
                ),
                (
                    mean_residual * mean_residual + slope_step * slope_step * variance
                ).alias("gain"),
            ),
            gain=F.max("gain"),
        )
        if metrics["gain"] < _LOSS_TOLERANCE:
            return lines.drop("gain")
    raise RuntimeError(f"The lines did not settle in {_MAX_ITERATIONS} steps")


def _fit_line_newton(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, delta: float
) -> list[float]:
    """Return the intercept, slope and mean loss, using Newton's method with exact line search."""
    mean_x = weights @ x
    design = np.column_stack([np.ones(len(x)), x - mean_x])
    coefs, loss = np.array([weights @ y, 0.0]), np.inf
    for _ in range(_MAX_ITERATIONS):
        residual = y - design @ coefs
        clipped = np.clip(residual, -delta, delta)
        prev_loss = loss
        loss = weights @ (clipped * (residual - clipped / 2))
        if prev_loss - loss < _LOSS_TOLERANCE * loss or loss == 0:
            break
        # Outliers have zero curvature; a small epsilon keeps the Hessian non-singular.
        curvature = weights * np.where(clipped == residual, 1.0, 1e-6)
        hessian = design.T @ (design * curvature[:, None])
        direction = np.linalg.lstsq(
            hessian, design.T @ (weights * clipped), rcond=None
        )[0]
        pred_change = design @ direction
        low = 0.0
        high = 2.0
        for _ in range(50):
            step = (low + high) / 2
            is_decreasing = (weights * pred_change) @ np.clip(
                residual - step * pred_change, -delta, delta
            ) > 0
            low, high = (step, high) if is_decreasing else (low, step)
        coefs = coefs + low * direction
    return [float(coefs[0] - coefs[1] * mean_x), float(coefs[1]), float(loss)]
