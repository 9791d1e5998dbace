"""Exact statistics for numeric columns of any cardinality."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    percentile,
    stddev_samp,
    struct,
    when,
)

from tuneloom.functions.columns import column
from tuneloom.functions.numbers import QUARTILES, is_finite, unpack_quartiles
from tuneloom.operators.ordering import SLICE_COLUMN, Ordering, group_sum, sum_before
from tuneloom.runtime.scratch import checkpoint


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into one row per finite `value`, with the source column name in `measure`."""
    cells = [
        struct(lit(name).alias("measure"), column(name).cast("double").alias("value"))
        for name in columns
    ]
    return df.select(*carry, inline(array(*cells))).filter(is_finite("value"))


def value_counts(values: DataFrame, by: Sequence[str] = ("measure",)) -> DataFrame:
    """Count the occurrences of each `value` per group, as `n`."""
    return values.groupBy(*by, "value").agg(count("*").alias("n"))


def exact_quartiles(values: DataFrame, by: Sequence[str] = ("measure",)) -> DataFrame:
    """Compute `n` and the linearly interpolated `q1`, `median` and `q3` of the finite column `value` per group.

    Spark's `percentile` holds all distinct values of a group in one task's memory. Here they are counted
    and ranked across the cluster, and only the two values around each quartile are selected.
    """
    counts = checkpoint(value_counts(values, by))
    ranked = Ordering.of(counts, by, ["value"]).measure(
        counts, below=sum_before("n"), total=group_sum("n")
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(col("below") <= rank, col("value")))

    def quantile(p: float) -> Column:
        rank = (col("total") - 1) * p
        low = value_at(floor(rank))
        high = value_at(ceil(rank))
        return low + (high - low) * F.max(rank - floor(rank))

    quartiles = [quantile(p).alias(name) for name, p in QUARTILES.items()]
    return ranked.groupBy(*by).agg(F.max("total").alias("n"), *quartiles)


def with_group_quartiles(df: DataFrame, ordering: Ordering, value: str) -> DataFrame:
    """Add the exact quartiles of the non-null values of each row's group.

    Groups contained in one slice are computed locally. Only the few groups that span slice boundaries
    are ranked across the cluster.
    """
    local_quartiles = percentile(value, list(QUARTILES.values())).over(
        Window.partitionBy(*ordering.by, SLICE_COLUMN)
    )
    result = ordering.sliced(df).withColumn("_quartiles", local_quartiles)
    if ordering.cuts:
        values = ordering.in_cut_groups(df).select(
            *ordering.by, col(value).alias("value")
        )
        group_quartiles = exact_quartiles(
            values.filter(col("value").isNotNull()), ordering.by
        )
        result = ordering.attach(
            result,
            group_quartiles.select(*ordering.by, array(*QUARTILES).alias("_whole")),
        )
        result = result.withColumn("_quartiles", coalesce("_whole", "_quartiles")).drop(
            "_whole"
        )
    return result.withColumns(unpack_quartiles("_quartiles")).drop("_quartiles")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    Only finite values are included; a column with none is reported with a count of 0. `df` is read twice.
    """
    values = unpivot_finite_values(df, columns)
    moments = values.groupBy("measure").agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = fill_missing_groups(
        columns,
        "measure",
        moments.join(exact_quartiles(values), "measure"),
        counts=["n"],
    )
    return summary.select(
        "measure", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def fill_missing_groups(
    names: Sequence[str], key: str, report: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Return a `report` row for each of `names`. Missing groups get 0 in the `counts` columns and nulls elsewhere."""
    expected_groups = report.sparkSession.createDataFrame(pa.table({key: list(names)}))
    return expected_groups.join(report, key, "left").fillna(0, list(counts))
