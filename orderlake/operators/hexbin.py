"""Hexagonal binning of points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit


def with_hex_cell(
    points: DataFrame, x: str, y: str, width: int, height: int
) -> DataFrame:
    """Assign each point to a cell of a ``width`` by ``height`` hexagonal grid over the points' bounding box.

    Cell centres lie at the corners and midpoints of the grid's rectangles, so ``hex_x`` and ``hex_y`` count half
    steps. ``center_<x>`` and ``center_<y>`` give the centre in the original units. The input is scanned
    twice, first to compute the bounding box.
    """
    extent = points.selectExpr(
        f"min({x})", f"max({x}) - min({x})", f"min({y})", f"max({y}) - min({y})"
    ).first()
    x_min, x_range, y_min, y_range = (bound or 0.0 for bound in extent)
    scaled = points.withColumns(
        {
            "_u": _scale_axis(x, x_min, x_range, width),
            "_v": _scale_axis(y, y_min, y_range, height),
        }
    )

    corner = _candidate_centre("round(_u)", "round(_v)")
    midpoint = _candidate_centre(
        f"least(floor(_u), {width - 1}) + 0.5D",
        f"least(floor(_v), {height - 1}) + 0.5D",
    )
    cells = scaled.withColumn("_cell", least(corner, midpoint)).select(
        *points.columns, "_cell.hex_x", "_cell.hex_y"
    )
    return cells.withColumns(
        {
            f"center_{x}": col("hex_x") / (2 * width) * x_range + x_min,
            f"center_{y}": col("hex_y") / (2 * height) * y_range + y_min,
        }
    )


def _scale_axis(axis: str, axis_min: float, axis_range: float, steps: int) -> Column:
    return (col(axis) - axis_min) / axis_range * steps if axis_range else lit(0.0)


def _candidate_centre(u: str, v: str) -> Column:
    """Build a centre struct that sorts by distance. In a regular grid, a vertical step is sqrt(3) horizontal steps."""
    distance = f"pow(_u - ({u}), 2) + 3 * pow(_v - ({v}), 2)"
    return expr(
        f"named_struct('distance', {distance}, 'hex_x', int(2 * ({u})), 'hex_y', int(2 * ({v})))"
    )
