"""Least-squares linear regression as single-pass, distributed aggregates that scale to any group size."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def fit_linear_regression(y: str, x: str) -> list[Column]:
    """Return `points`, `slope` and `intercept` aggregates for `y` on `x`. The last two are null unless `x` varies.

    Constant inputs are detected from the raw values, since floating-point error would otherwise give a constant `y`
    a small nonzero slope.
    """
    x_varies = f"min({x}) < max({x})"
    y_constant = f"min({y}) = max({y})"
    return [
        expr("count(*) AS points"),
        expr(
            f"CASE WHEN {x_varies} THEN IF({y_constant}, 0D, regr_slope({y}, {x})) END AS slope"
        ),
        expr(
            f"CASE WHEN {x_varies} THEN IF({y_constant}, double(min({y})), regr_intercept({y}, {x})) END AS intercept"
        ),
    ]
