"""Ridge regression on categorical factors of any cardinality.

Rows are first aggregated to one cell per combination of levels. The highest-cardinality factor is
then eliminated exactly on the executors (a Schur complement), leaving a small dense system for the
others. If those still have too many levels, a conjugate gradient solver runs on DataFrames instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from tablewright.operators.columns import unpivot_columns
from tablewright.operators.joins import lookup_join
from tablewright.runtime import materialize, materialize_with_metrics, create_local_df

MAX_DENSE_LEVELS = 2_000

_LEVEL_KEYS = ["factor", "factor_level"]
_MAX_ITERATIONS = 1_000
_RESIDUAL_TOLERANCE = 1e-20
_BLOCK_ROWS = 1_000


def fit_additive_effects(
    df: DataFrame,
    label: str,
    factors: Sequence[str],
    penalty: float = 1.0,
    max_dense_levels: int = MAX_DENSE_LEVELS,
) -> DataFrame:
    """Model the label as an unpenalised intercept plus one effect per non-null string factor.

    The effects minimise the sum of squared residuals plus ``penalty`` times the sum of squared
    effects. Output columns: ``factor``, ``factor_level``, ``n``, ``effect`` and ``intercept``.
    """
    cells, metrics = materialize_with_metrics(
        df.groupBy(*factors).agg(count("*").alias("n"), F.sum(label).alias("total")),
        n=F.sum("n"),
        mean=try_divide(F.sum("total"), F.sum("n")),
    )
    mean = metrics["mean"] or 0.0
    cells = cells.withColumn("total", col("total") - col("n") * mean)
    levels, n_levels = materialize_with_metrics(
        _sum_by_level(cells, factors, ["n", "total"]),
        **{factor: count_if(col("factor") == factor) for factor in factors},
    )
    largest_factor = max(factors, key=n_levels.get)
    if (
        metrics["n"]
        and sum(n_levels.values()) - n_levels[largest_factor] <= max_dense_levels
    ):
        effects, offset = _solve_by_elimination(
            cells, levels, factors, largest_factor, penalty
        )
    else:
        effects, offset = _solve_by_conjugate_gradient(
            cells, levels, factors, metrics["n"] or 1, penalty
        )
    return effects.select(
        *_LEVEL_KEYS, "n", "effect", lit(mean + offset).alias("intercept")
    )


def _sum_by_level(
    cells: DataFrame, factors: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    unpivoted = unpivot_columns(cells, factors, keep=value_cols).toDF(
        *value_cols, *_LEVEL_KEYS
    )
    return unpivoted.groupBy(*_LEVEL_KEYS).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _solve_by_elimination(
    cells: DataFrame,
    levels: DataFrame,
    factors: Sequence[str],
    largest_factor: str,
    penalty: float,
) -> tuple[DataFrame, float]:
    spark = cells.sparkSession
    dense_levels = sorted(levels.filter(col("factor") != largest_factor).collect())
    dense_factors = [factor for factor in factors if factor != largest_factor]

    # Index 0 of the dense system is the intercept, followed by the remaining factors' levels.
    for factor in dense_factors:
        indices = [
            (row.factor_level, i)
            for i, row in enumerate(dense_levels, 1)
            if row.factor == factor
        ]
        lookup_df = create_local_df(
            spark, indices, f"{factor} string, _slot_{factor} long"
        )
        cells = cells.join(broadcast(lookup_df), factor)
    indexed = cells.withColumn(
        "slots", array(lit(0), *(f"_slot_{f}" for f in dense_factors))
    )
    exploded = indexed.withColumn("i", explode("slots"))
    cross_terms = materialize(
        exploded.groupBy(largest_factor, "i").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
    )

    size = len(dense_levels) + 1
    gram_entries = exploded.select(
        "i", explode("slots").alias("j"), col("n").cast("double").alias("v")
    )
    schur_updates = (
        cross_terms.groupBy(largest_factor)
        .agg(collect_list(struct("i", "n", "total")).alias("links"))
        .select("links")
        .mapInArrow(
            partial(_compute_schur_updates, size, penalty), "i long, j long, v double"
        )
    )
    entries = (
        gram_entries.unionByName(schur_updates)
        .groupBy("i", "j")
        .agg(F.sum("v"))
        .toArrow()
    )
    system = np.zeros((size, size + 1))
    system[entries[0].to_numpy(), entries[1].to_numpy()] = entries[2].to_numpy()
    solution = np.linalg.solve(
        system[:, :size] + np.diag([0.0] + [penalty] * len(dense_levels)),
        system[:, size] + [0.0, *(row.total for row in dense_levels)],
    ).tolist()

    lookup_df = create_local_df(spark, enumerate(solution), "i long, effect double")
    n, total = (F.sum(when(col("i") == 0, col(name))) for name in ("n", "total"))
    residual = total - F.sum(col("n") * col("effect"))
    eliminated_effects = (
        cross_terms.join(broadcast(lookup_df), "i")
        .groupBy(
            lit(largest_factor).alias("factor"),
            col(largest_factor).alias("factor_level"),
        )
        .agg(n.alias("n"), (residual / (n + penalty)).alias("effect"))
    )
    dense_effects = [
        (*row[:3], effect) for row, effect in zip(dense_levels, solution[1:])
    ]
    schema = "factor string, factor_level string, n long, effect double"
    return (
        eliminated_effects.unionByName(create_local_df(spark, dense_effects, schema)),
        solution[0],
    )


def _compute_schur_updates(
    size: int, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's Schur complement updates. Column ``size`` is the right-hand side."""
    update = np.zeros((size, size + 1))
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            cross_terms = batch.column(0).slice(start, _BLOCK_ROWS)
            col_idx, n, total = (
                values.to_numpy() for values in cross_terms.flatten().flatten()
            )
            row_idx = np.repeat(
                np.arange(len(cross_terms)), cross_terms.value_lengths()
            )
            block = np.zeros((len(cross_terms), size + 1))
            block[row_idx, col_idx] = n
            block[row_idx[col_idx == 0], size] = total[col_idx == 0]
            update += (block[:, :size] / (block[:, :1] + penalty)).T @ block
    i, j = np.nonzero(update)
    yield pa.record_batch({"i": i, "j": j, "v": -update[i, j]})


def _solve_by_conjugate_gradient(
    cells: DataFrame,
    levels: DataFrame,
    factors: Sequence[str],
    n_rows: int,
    penalty: float,
) -> tuple[DataFrame, float]:
    """Solve by preconditioned conjugate gradient, with the intercept removed by centring."""
    n, effect, residual, direction = map(col, ("n", "effect", "residual", "heading"))
    preconditioned = residual / (n + penalty)
    metric_exprs = {
        "energy": F.sum(residual * preconditioned),
        "mean_effect": F.sum(n * effect) / n_rows,
    }
    initial_cols = {"effect": lit(0.0), "heading": lit(0.0), "residual": col("total")}
    state, metrics = materialize_with_metrics(
        levels.withColumns(initial_cols), **metric_exprs
    )
    prev_sq_norm = np.inf
    for _ in range(_MAX_ITERATIONS):
        if (metrics["energy"] or 0.0) <= _RESIDUAL_TOLERANCE * n_rows:
            return state, -(metrics["mean_effect"] or 0.0)
        state, sums = materialize_with_metrics(
            state.withColumn(
                "heading",
                preconditioned + direction * (metrics["energy"] / prev_sq_norm),
            ),
            mean_heading=F.sum(n * direction) / n_rows,
        )
        products = cells.withColumn("push", n * -sums["mean_heading"])
        for factor in factors:
            factor_state = state.filter(col("factor") == factor)
            directions = factor_state.select(
                col("factor_level").alias(factor), "heading"
            )
            products = lookup_join(products, directions, [factor], "inner", base=cells)
            products = products.withColumn("push", col("push") + n * direction).drop(
                "heading"
            )
        matvec = col("push") + direction * penalty
        joined, sums = materialize_with_metrics(
            state.join(_sum_by_level(products, factors, ["push"]), _LEVEL_KEYS),
            curvature=F.sum(direction * matvec),
        )
        step = metrics["energy"] / sums["curvature"]
        prev_sq_norm = metrics["energy"]
        updates = {
            "effect": effect + direction * step,
            "residual": residual - matvec * step,
        }
        state, metrics = materialize_with_metrics(
            joined.withColumns(updates).drop("push"), **metric_exprs
        )
    raise RuntimeError(f"The effects did not settle in {_MAX_ITERATIONS} steps")
