"""Two-way fixed effects least squares, with one effect per cell and one per calendar period.

The number of cells is unbounded, so their effects are eliminated by demeaning within each cell. This leaves
one equation per period. Spark aggregates the coefficients, and only those are collected to solve on the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    nanvl,
    split,
    sqrt,
    struct,
    transform,
    zip_with,
)

from deedbook import settings
from deedbook.operators import kernels
from deedbook.runtime.workspace import materialize

_RELATIVE_TOLERANCE = 1e-12


def estimate_period_effects(
    cell_periods: DataFrame, cell_keys: Sequence[str], period_column: str
) -> DataFrame:
    """Return the `count` and estimated `effect` for each value of the integer `period_column`.

    The input has one row per cell and period, with `n` observations that sum to `total`. The earliest
    period's effect is 0. Periods not connected to the earliest through shared cells have a null effect.
    """
    spark = cell_periods.sparkSession
    # A cell has at most one entry per calendar period, so the list stays small regardless of the number of sales.
    cells = materialize(
        cell_periods.groupBy(*cell_keys).agg(
            collect_list(struct(period_column, "n", "total")).alias("entries"),
            F.sum("n").alias("cell_n"),
            expr("sum(total) / sum(n) AS cell_mean"),
        ),
        "cells",
    )
    period_stats = (
        cells.select("cell_mean", inline("entries"))
        .groupBy(period_column)
        .agg(F.sum("n").alias("count"), expr("sum(total - n * cell_mean) AS excess"))
    )
    period_rows = sorted(period_stats.collect())
    if not period_rows:
        return period_stats.select(
            period_column, "count", lit(None).cast("double").alias("effect")
        )

    periods, counts, right_side = map(np.array, zip(*period_rows))
    first_period = int(periods[0])
    period_indices = _literal_array(
        np.searchsorted(periods, np.arange(first_period, periods[-1] + 1)), "int"
    )
    vectors = cells.select(
        transform(
            "entries", lambda entry: period_indices[entry[period_column] - first_period]
        ).alias("indices"),
        transform("entries", lambda entry: entry["n"] / sqrt("cell_n")).alias("values"),
    )
    solve = (
        _solve_directly
        if len(periods) <= settings.DENSE_PERIODS.get(spark)
        else _solve_iteratively
    )
    effect = _literal_array(solve(vectors, counts, right_side), "double")[
        period_indices[col(period_column) - first_period]
    ]
    return period_stats.select(
        period_column, "count", nanvl(effect, lit(None)).alias("effect")
    )


def _solve_directly(
    vectors: DataFrame, counts: np.ndarray, right_side: np.ndarray
) -> np.ndarray:
    """Build the normal matrix, `diag(counts)` minus the Gram matrix of `vectors`, in one pass and solve the system."""
    num_periods = len(counts)
    partial_sums = vectors.mapInPandas(
        lambda batches: kernels.partial_gram_matrix(batches, num_periods),
        "row BIGINT, column BIGINT, value DOUBLE",
    )
    gram = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    normal_matrix = np.diag(counts.astype(float))
    normal_matrix[gram["row"].to_numpy(), gram["column"].to_numpy()] -= gram[
        "value"
    ].to_numpy()
    return kernels.solve_anchored_effects(normal_matrix, right_side)


def _solve_iteratively(
    vectors: DataFrame, counts: np.ndarray, right_side: np.ndarray
) -> np.ndarray:
    """Solve a system whose matrix is too large for memory, using one Spark pass per matrix-vector product."""

    def multiply_by_gram(vector: np.ndarray) -> np.ndarray:
        factors = _literal_array(vector, "double")
        terms = zip_with(
            "indices", "values", lambda index, value: factors[index] * value
        )
        dot_products = vectors.withColumn(
            "dot", aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        )
        grouped = dot_products.select(
            "dot", inline(arrays_zip("indices", "values"))
        ).groupBy("indices")
        return np.array(
            [
                value
                for _, value in sorted(grouped.agg(expr("sum(dot * values)")).collect())
            ]
        )

    connected = np.arange(len(counts)) == 0
    while (
        reachable := multiply_by_gram(connected.astype(float)) > 0
    ).sum() > connected.sum():
        connected = reachable
    free_mask = connected & (np.arange(len(counts)) > 0)
    effects = _solve_conjugate_gradient(
        lambda x: free_mask * (counts * x - multiply_by_gram(x)),
        free_mask * right_side,
        counts,
    )
    return np.where(connected, effects, np.nan)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    right_side: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient with a diagonal `preconditioner`."""
    solution = np.zeros(len(right_side))
    residual = right_side
    direction = residual / preconditioner
    error = residual @ direction
    tolerance = error * _RELATIVE_TOLERANCE**2
    while error > tolerance:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    return solution


def _literal_array(values: np.ndarray, element_type: str) -> Column:
    """Build an array literal, passing it to Spark as a single string instead of element by element."""
    return split(lit(",".join(map(repr, values.tolist()))), ",").cast(
        f"array<{element_type}>"
    )
