"""Grouped least squares regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, when

# A feature is treated as collinear with the preceding features if at most this fraction of its sum
# of squares remains after they are eliminated.
COLLINEARITY_TOLERANCE = 1e-11


def least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: str,
) -> DataFrame:
    """Fit a weighted regression of ``target`` on ``features`` per group, without an intercept.

    The ``coefficients`` array is in feature order and is null if the solution isn't unique. A
    single aggregation builds the normal equations, which are then solved within each group's row
    by Gauss-Jordan elimination. Intended for a small number of features.
    """
    n = len(features)
    cross_products = [
        expr(f"sum(double(`{weight}`) * `{left}` * `{right}`) AS m{i}_{j}")
        for i, left in enumerate(features)
        for j, right in enumerate([*features, target])
    ]
    equations = df.groupBy(*group_cols).agg(*cross_products)
    equations = equations.withColumns({f"scale{i}": col(f"m{i}_{i}") for i in range(n)})
    for p in range(n):
        eliminated = {}
        for j in range(p + 1, n + 1):
            scaled = f"try_divide(m{p}_{j}, m{p}_{p})"
            for i in range(n):
                entry = scaled if i == p else f"m{i}_{j} - m{i}_{p} * {scaled}"
                eliminated[f"m{i}_{j}"] = expr(entry)
        equations = equations.withColumns(eliminated)
    # After elimination, the pivots are on the diagonal and the solution is in the last column.
    is_full_rank = expr(
        " AND ".join(
            f"m{i}_{i} > {COLLINEARITY_TOLERANCE} * scale{i}" for i in range(n)
        )
    )
    solution = array(*(f"m{i}_{n}" for i in range(n)))
    return equations.select(
        *group_cols, when(is_full_rank, solution).alias("coefficients")
    )
