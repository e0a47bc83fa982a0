"""Local quadratic regression (LOESS; Cleveland and Devlin, 1988) over any number of series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from ratewright.functions.arrays import array_sum

SPAN = 0.75
GRID_SIZE = 80
MIN_POINTS = 10


def smooth(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    span: float = SPAN,
    grid_size: int = GRID_SIZE,
) -> DataFrame:
    """Fit a LOESS curve to each series and return `grid_index`, `x` and `trend` on an evenly spaced grid.

    At each grid value, a quadratic is fitted to the nearest `span` fraction of the points, using tricube
    weights. Series with fewer than `MIN_POINTS` points are dropped. Each series is collected into one row,
    so it must be pre-aggregated to one point per x; four-digit years bound it at 10,000 points.
    """
    series = (
        points.filter(col(x).isNotNull() & col(y).isNotNull())
        .groupBy(*by)
        .agg(
            collect_list(struct(col(x).alias("x"), col(y).alias("y"))).alias("points"),
            F.min(x).alias("start"),
            F.max(x).alias("stop"),
        )
        .filter(size("points") >= MIN_POINTS)
    )
    grid_x = col("x")
    distances = sort_array(transform("points", lambda point: F.abs(point.x - grid_x)))
    neighbourhoods = (
        series.withColumn("grid_index", explode(sequence(lit(0), lit(grid_size - 1))))
        .withColumn(
            "x",
            expr(
                f"start + CAST(stop - start AS DOUBLE) * grid_index / {grid_size - 1}"
            ),
        )
        .withColumn(
            "radius", element_at(distances, floor(size("points") * span).cast("int"))
        )
        .withColumn(
            "near",
            transform(
                "points",
                lambda point: _tricube_weighted_point(point, grid_x, col("radius")),
            ),
        )
    )
    return _fit_quadratic(neighbourhoods).select(*by, "grid_index", "x", "trend")


def _tricube_weighted_point(point: Column, grid_x: Column, radius: Column) -> Column:
    offset = (point.x - grid_x) / radius
    weight = F.pow(greatest(1 - F.pow(F.abs(offset), 3), lit(0.0)), 3)
    return struct(offset.alias("u"), point.y.alias("y"), weight.alias("w"))


def _fit_quadratic(neighbourhoods: DataFrame) -> DataFrame:
    """Add `trend`: the weighted least-squares quadratic fit to the points in `near`, evaluated at u = 0.

    y is projected onto constant, linear and quadratic basis polynomials that are orthogonal under the weights. Unlike
    the normal equations, this stays numerically stable when an outlier year puts the grid far from all other points.
    """
    mean_u, mean_y, variance, skew, slope = map(
        col, ("centre", "level", "variance", "skew", "slope")
    )

    def weighted_mean(value_fn: Callable[[Column], Column]) -> Column:
        return try_divide(
            array_sum("near", lambda point: point.w * value_fn(point)), "mass"
        )

    def linear_basis(u: Column) -> Column:
        return u - mean_u

    def quadratic_basis(u: Column) -> Column:
        return linear_basis(u) * (linear_basis(u) - skew) - variance

    quadratic_coef = try_divide(
        weighted_mean(
            lambda p: quadratic_basis(p.u) * (p.y - mean_y - slope * linear_basis(p.u))
        ),
        weighted_mean(lambda p: quadratic_basis(p.u) ** 2),
    )
    return (
        neighbourhoods.withColumn("mass", array_sum("near", lambda p: p.w))
        .withColumns(
            {
                "centre": weighted_mean(lambda p: p.u),
                "level": weighted_mean(lambda p: p.y),
            }
        )
        .withColumn("variance", weighted_mean(lambda p: linear_basis(p.u) ** 2))
        .withColumn(
            "skew",
            try_divide(weighted_mean(lambda p: linear_basis(p.u) ** 3), variance),
        )
        .withColumn(
            "slope",
            try_divide(
                weighted_mean(lambda p: linear_basis(p.u) * (p.y - mean_y)), variance
            ),
        )
        .withColumn(
            "trend",
            mean_y
            + slope * linear_basis(lit(0))
            + quadratic_coef * quadratic_basis(lit(0)),
        )
    )
