"""Prediction intervals from split-conformal calibration (Lei et al., JASA 2018).

Given a model's absolute residuals on ``n`` held-out rows, a new row from the same distribution has
an absolute residual no larger than the ``ceil(level * (n + 1))``-th smallest with probability at
least ``level``, regardless of the model or its error distribution.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, count, lit

from tablewright.operators.ranking import add_running_totals
from tablewright.runtime import materialize


@dataclass(frozen=True)
class Calibration:
    """Interval half-width at coverage ``level``; ``margin`` is None if there were too few rows."""

    level: float
    margin: float | None

    @classmethod
    def of(cls, df: DataFrame, residual: Column, level: float) -> Calibration:
        return cls(level, conformal_margins(df, residual, level, lit(0)).get(0))

    def bounds(self, prediction: Column) -> tuple[Column, Column]:
        margin = lit(self.margin).cast("double")
        return prediction - margin, prediction + margin


def conformal_margins(
    df: DataFrame, residual: Column, level: float, group: Column
) -> dict:
    """Return the exact margin per group, omitting groups with too few rows for ``level``.

    ``group`` should have low cardinality. Tied residuals are counted individually and nulls are
    ignored. No single task sorts an entire group.
    """
    if not 0 < level < 1:
        raise ValueError(f"The level of a range must lie between 0 and 1, not {level}")
    abs_residuals = df.select(
        group.alias("group"), F.abs(residual).alias("value")
    ).dropna(subset="value")
    counts = materialize(
        abs_residuals.groupBy("group", "value").agg(count("*").alias("n"))
    )
    # Use integer arithmetic, since floating-point rounding could put the rank off by one.
    fraction = Fraction(level).limit_denominator(100_000)
    dividend = (col("n_total") + 1) * fraction.numerator + fraction.denominator - 1
    rank = call_function("div", dividend, lit(fraction.denominator))
    contains_rank = (col("n_below") < rank) & (rank <= col("n_below") + col("n"))
    ranked = add_running_totals(counts, ["group"], ["n"])
    return dict(ranked.filter(contains_rank).select("group", "value").collect())


def coverage(value: Column) -> Column:
    """Return an aggregate for the fraction of values between ``range_low`` and ``range_high``."""
    return avg(value.between(col("range_low"), col("range_high")).cast("double"))
