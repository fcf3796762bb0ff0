"""Spatial partitioning of low-dimensional points into cells of bounded size.

Oversized cells are split at quantiles, level by level, as in a k-d tree. The splits are stored as
DataFrames and applied with joins, so they can scale with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    var_pop,
)

from seasonstats.operators.joins import join_lookup
from seasonstats.workspace import materialize


def _splits_for_oversized_cells(
    points: DataFrame, axes: Sequence[str], max_cell_size: int
) -> DataFrame:
    """Return each oversized cell's ``diameter``, highest-variance ``axis`` and ``cuts`` along it."""
    axis_stats = [
        struct(
            (F.max(axis) > F.min(axis)).alias("varies"),
            var_pop(axis).alias("variance"),
            lit(index).alias("axis"),
            percentile_approx(axis, [0.25, 0.5, 0.75], 100).alias("quartiles"),
            F.min(axis).alias("low"),
            F.max(axis).alias("high"),
        )
        for index, axis in enumerate(axes)
    ]
    squared_diameter = " + ".join(f"pow(max({axis}) - min({axis}), 2)" for axis in axes)
    cell_stats = points.groupBy("cell").agg(
        count("*").alias("size"),
        expr(f"sqrt({squared_diameter}) AS diameter"),
        greatest(*axis_stats).alias("widest"),
    )
    # Splitting at the maximum separates no points, so fall back to the midpoint or the minimum.
    fallback = "if((low + high) / 2 < high, (low + high) / 2, low)"
    splits_expr = (
        f"array_distinct(transform(quartiles, cut -> if(cut < high, cut, {fallback})))"
    )
    return (
        cell_stats.where(f"size > {max_cell_size} AND widest.varies")
        .select("cell", "diameter", "widest.*")
        .selectExpr("cell", "diameter", "axis", f"{splits_expr} AS cuts")
    )


def _subcell_index(axes: Sequence[str], offset: str = "0") -> Column:
    """Return the index of a point's subcell after adding ``offset`` along the split axis."""
    position = f"get(array({', '.join(axes)}), axis) + {offset}"
    return expr(f"array_size(filter(cuts, cut -> cut < {position}))")


@dataclass(frozen=True)
class Cells:
    """A spatial index: points with their assigned ``cell``, and the splits at each level.

    A point's ``crowd_within`` is a radius known to contain more points than the maximum cell size.
    """

    points: DataFrame
    axes: Sequence[str]
    levels: Sequence[DataFrame]

    def within_reach(self, query_points: DataFrame) -> DataFrame:
        """Replicate each query point to every ``cell`` within its search radius, ``reach``."""
        subcells = sequence(
            _subcell_index(self.axes, "-reach"), _subcell_index(self.axes, "reach")
        )
        replicated = query_points.withColumn("cell", lit(""))
        for splits in self.levels:
            replicated = (
                join_lookup(replicated, splits, ["cell"])
                .withColumn("part", explode_outer(subcells))
                .withColumn("cell", concat_ws("", "cell", "part"))
                .select(*replicated.columns)
            )
        return replicated


def partition_into_cells(
    points: DataFrame, axes: Sequence[str], max_cell_size: int
) -> Cells:
    """Split cells until each has at most ``max_cell_size`` points or only identical points."""
    assigned = points.withColumns({"cell": lit(""), "crowd_within": lit(float("inf"))})
    next_level_cols = {
        "cell": concat_ws("", "cell", _subcell_index(axes)),
        "crowd_within": least("crowd_within", "diameter"),
    }
    levels = []
    while not (
        splits := materialize(
            _splits_for_oversized_cells(assigned, axes, max_cell_size)
        )
    ).isEmpty():
        levels.append(splits)
        reassigned = join_lookup(assigned, splits, ["cell"]).withColumns(
            next_level_cols
        )
        assigned = materialize(reassigned.select(*assigned.columns))
    return Cells(assigned, axes, levels)
