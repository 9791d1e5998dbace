"""Numeric expressions for box-plot statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, get, isnan, lit, when

from tuneloom.defaults import IQR_MULTIPLIER
from tuneloom.functions.columns import ColumnOrName, column

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(column(value).cast("double")) < math.inf


def unpack_quartiles(quartiles: ColumnOrName) -> dict[str, Column]:
    """Unpack a quartile array into `q1`, `median` and `q3` columns."""
    return {
        name: get(column(quartiles), index).alias(name)
        for index, name in enumerate(QUARTILES)
    }


def compute_iqr_fences(iqr_multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Compute `lower_fence` and `upper_fence` from the `q1` and `q3` columns."""
    q1, q3 = col("q1"), col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def clamp(value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Clamp a value to the given bounds. Null and NaN values are preserved; null bounds are ignored."""
    value = column(value).cast("double")
    lower = column(lower)
    upper = column(upper)
    return (
        when(value < lower, lower)
        .when((value > upper) & ~isnan(value), upper)
        .otherwise(value)
    )


def integer_divide(dividend: ColumnOrName, divisor: int | Column) -> Column:
    """Perform integer division of a non-negative value without floating-point precision loss."""
    return call_function("div", column(dividend).cast("long"), lit(divisor))
