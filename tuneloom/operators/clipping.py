"""Outlier clipping with IQR fences. Clipping only changes numeric values; it never truncates text or drops rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tuneloom.defaults import IQR_MULTIPLIER
from tuneloom.functions.columns import ColumnOrName
from tuneloom.functions.numbers import clamp, unpack_quartiles
from tuneloom.operators.distributions import length_counts, quartiles
from tuneloom.operators.quantiles import exact_quartiles, unpivot_finite_values


class Fences(NamedTuple):
    """Clipping bounds for a column. If the column had no values, both are None and nothing is clipped."""

    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, q1: float, q3: float, whisker: float = IQR_MULTIPLIER) -> "Fences":
        return cls(q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1))

    def columns(self) -> tuple[Column, Column]:
        return lit(self.lower).cast("double"), lit(self.upper).cast("double")

    def clamp(self, value: ColumnOrName) -> Column:
        return clamp(value, *self.columns())


def fit_length_fences(
    rows: DataFrame, columns: Sequence[str], whisker: float = IQR_MULTIPLIER
) -> dict[str, Fences]:
    """Compute exact IQR fences for word or token counts. Their low cardinality allows a single pass with no sort."""
    quartiles_df = (
        length_counts(rows, columns)
        .groupBy("measure")
        .agg(*unpack_quartiles(quartiles()).values())
    )
    return _collect_fences(quartiles_df, columns, whisker)


def fit_fences(
    rows: DataFrame, columns: Sequence[str], whisker: float = IQR_MULTIPLIER
) -> dict[str, Fences]:
    """Compute exact IQR fences for any numeric columns, ignoring non-finite values."""
    return _collect_fences(
        exact_quartiles(unpivot_finite_values(rows, columns)), columns, whisker
    )


def clip(rows: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip each column in `fences` to its bounds. Supports streaming DataFrames."""
    return rows.withColumns(
        {name: bounds.clamp(name) for name, bounds in fences.items()}
    )


def clip_lengths(
    rows: DataFrame, columns: Sequence[str], whisker: float = IQR_MULTIPLIER
) -> DataFrame:
    """Clip each length column to its own IQR fences. Scans `rows` twice."""
    return clip(rows, fit_length_fences(rows, columns, whisker))


def outliers(
    rows: DataFrame, fences: Mapping[str, Fences], key: str = "row_id"
) -> DataFrame:
    """Return one row per value strictly outside its fences: `measure`, `value`, `side` and the `fence` it crossed."""
    structs = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("value"),
            bounds.clamp(name).alias("fence"),
        )
        for name, bounds in fences.items()
    ]
    value, fence = col("value"), col("fence")
    outliers_df = rows.select(key, inline(array(*structs))).filter(value != fence)
    return outliers_df.select(
        key,
        "measure",
        value,
        when(value < fence, "low").otherwise("high").alias("side"),
        fence,
    )


def _collect_fences(
    quartiles_df: DataFrame, columns: Sequence[str], whisker: float
) -> dict[str, Fences]:
    """Collect the quartiles (at most one row per column) to the driver and build each column's fences."""
    fences = {
        row.measure: Fences.around(row.q1, row.q3, whisker)
        for row in quartiles_df.collect()
    }
    return {name: fences.get(name, Fences()) for name in columns}
