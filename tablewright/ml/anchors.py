"""Univariate linear regressions of the label on numeric features, with extrapolation limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    posexplode,
    when,
)

from tablewright.ml.inputs import steady

_MAX_ANCHORS = 3
_MIN_R2 = 0.2
# The first limit is the default, unless another reduces the squared error on outliers by 20%.
_EXTRAPOLATION_LIMITS = (0.75, 0.4, 0.2, 0.1, 0.02, 3.0, 30.0, 1000.0)
_EXTRAPOLATION_GAIN = 0.2

# Aggregated over each feature's inliers, and over its outliers once per extrapolation limit.
# ``t`` is the anchor weight.
_SUMS = """
    count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, var_pop(x) AS var_x, var_pop(y) AS var_y,
    covar_pop(x, y) AS covariance, min(x) < max(x) AND min(y) < max(y) AS varies,
    sum(t * t) AS tt, sum(t * t * x) AS ttx, sum(t * t * x * x) AS ttxx,
    sum(t * y) AS ty, sum(t * x * y) AS txy, sum(y * y) AS yy
"""


@dataclass(frozen=True)
class AnchorLine:
    """Least-squares fit of the label on the inliers of the numeric feature at index ``place``.

    Its weight is 1 up to an ``excess`` of ``reach / 2``, then decays linearly to 0 at ``reach``.
    """

    place: int
    slope: float
    intercept: float
    reach: float

    def trust(self) -> Column:
        return _anchor_weight(f"_excess_{self.place}", f"{self.reach}D")

    def blend(self, fallback: Column) -> Column:
        """Blend the linear prediction with ``fallback`` according to the anchor weight."""
        prediction = (
            coalesce(f"_number_{self.place}", lit(0.0)) * self.slope + self.intercept
        )
        return self.trust() * prediction + (1 - self.trust()) * fallback


def fit_anchors(
    df: DataFrame, n_features: int, label: Column, label_mean: float
) -> list[AnchorLine]:
    """Fit anchors in one aggregation and return the best, by ascending residual variance.

    ``df`` must have the columns ``_number_<index>`` and ``_excess_<index>`` for each feature.
    """
    if not n_features:
        return []
    structs = ", ".join(
        f"struct(_number_{n} AS x, _excess_{n} AS excess)" for n in range(n_features)
    )
    limits = explode_outer(when(col("excess") != 0, lit(list(_EXTRAPOLATION_LIMITS))))
    stats_df = (
        df.select(
            (label - label_mean).alias("y"), posexplode(expr(f"array({structs})"))
        )
        .select("y", "pos", "col.*")
        .dropna()
        .withColumn("reach", limits)
        .withColumn("t", _anchor_weight("excess", "reach"))
        .groupBy("pos", "reach")
        .agg(expr(f"struct({_SUMS})").alias("sums"))
    )
    stats = {(index, limit): row for index, limit, row in stats_df.collect()}

    candidates = []
    for index in range(n_features):
        inlier_stats = stats.get((index, None))
        if not (inlier_stats and inlier_stats.varies and inlier_stats.var_x > 0):
            continue
        slope, explained_var = _fit_shrunk_slope(inlier_stats)
        intercept = inlier_stats.mean_y - slope * inlier_stats.mean_x
        if explained_var >= _MIN_R2 * inlier_stats.var_y:
            losses = [
                _loss(stats.get((index, limit)), slope, intercept)
                for limit in _EXTRAPOLATION_LIMITS
            ]
            losses[0] *= 1 - _EXTRAPOLATION_GAIN
            limit = _EXTRAPOLATION_LIMITS[losses.index(min(losses))]
            anchor = AnchorLine(
                index, steady(slope), steady(intercept + label_mean), limit
            )
            candidates.append(
                (steady(inlier_stats.var_y - explained_var), index, anchor)
            )
    return [anchor for _, _, anchor in sorted(candidates)[:_MAX_ANCHORS]]


def _fit_shrunk_slope(stats: Row) -> tuple[float, float]:
    """Return the slope, shrunk to discount chance correlation, and its explained variance.

    Any two points fit a line exactly, so the estimate uses ``n - 2`` degrees of freedom.
    """
    explained_var = min(stats.covariance / stats.var_x * stats.covariance, stats.var_y)
    chance_var = (stats.var_y - explained_var) / max(stats.n - 2, 1)
    shrink_factor = (
        1 - chance_var / explained_var if explained_var > chance_var else 0.0
    )
    return (
        shrink_factor * stats.covariance / stats.var_x,
        shrink_factor * explained_var * (stats.n - 2) / stats.n,
    )


def _anchor_weight(excess: str, limit: str) -> Column:
    return expr(f"least(greatest(2 - 2 * abs({excess}) / {limit}, 0D), 1D)")


def _loss(stats: Row | None, slope: float, intercept: float) -> float:
    """Return the sum of ``(t * (slope * x + intercept) - y) ** 2`` for the centred label ``y``."""
    if stats is None:
        return 0.0
    pred_sum_sq = (
        slope * slope * stats.ttxx
        + 2 * slope * intercept * stats.ttx
        + intercept * intercept * stats.tt
    )
    return steady(
        max(
            pred_sum_sq - 2 * (slope * stats.txy + intercept * stats.ty) + stats.yy, 0.0
        ),
        6,
    )
