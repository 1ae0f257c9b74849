"""Operators on daily time series.

Inputs have one row per series and day, so window and array sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    lead,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tablewright.operators.columns import with_column_no_pushdown

_TIE_TOLERANCE = 1e-9


def lookback_window(
    keys: Sequence[str], date_col: str, min_lag: int, max_lag: int
) -> WindowSpec:
    """Build a window from ``min_lag`` to ``max_lag`` calendar days back; gaps are not filled."""
    return (
        Window.partitionBy(*keys)
        .orderBy(col(date_col))
        .rangeBetween(-max_lag, -min_lag)
    )


def fill_date_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add a row with a null ``value_col`` for each missing date within each series' date range.

    ``filled_<value_col>`` is the forward-filled value and ``days_stale`` is its age in days.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.withColumn("_span", coalesce(datediff(next_date, date_col), lit(1)))
        .withColumn("days_stale", explode(sequence(lit(0), col("_span") - 1)))
        .select(
            *keys,
            date_add(date_col, "days_stale").alias(date_col),
            when(col("days_stale") == 0, col(value_col)).alias(value_col),
            col(value_col).alias(f"filled_{value_col}"),
            "days_stale",
        )
    )


def exponential_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    alphas: Sequence[float],
) -> DataFrame:
    """Smooth each series with the alpha that minimizes its squared one-step-ahead errors.

    Ties are broken by smallest alpha. Columns: ``keys``, ``n_days``, ``alpha``, the final
    ``level``, and the ``rmse`` of those errors.
    """
    values = col("_values")

    def smooth(alpha: Column) -> Column:
        def update_state(state: Column, observed: Column) -> Column:
            error = observed - state["level"]
            return struct(
                (state["level"] + alpha * error).alias("level"),
                (state["squares"] + error * error).alias("squares"),
            )

        initial_state = struct(get(values, 0).alias("level"), lit(0.0).alias("squares"))
        return aggregate(
            values,
            initial_state,
            update_state,
            lambda state: state.withField("alpha", alpha),
        )

    observations = sort_array(
        collect_list(struct(date_col, col(value_col).cast("double").alias("value")))
    )
    series_df = df.groupBy(*keys).agg(
        count("*").alias("n_days"), observations["value"].alias("_values")
    )
    fitted_df = with_column_no_pushdown(
        series_df, "_fits", transform(lit(sorted(alphas)), smooth)
    )
    min_sse = array_min("_fits.squares")
    best_fit = get(
        F.filter("_fits", lambda fit: fit["squares"] <= min_sse + _TIE_TOLERANCE), 0
    )
    return fitted_df.withColumn("_best", best_fit).select(
        *keys,
        "n_days",
        "_best.alpha",
        "_best.level",
        sqrt(try_divide("_best.squares", col("n_days") - 1)).alias("rmse"),
    )
