"""Text length statistics and chart data for histograms, density curves and box plots.

The functions operate on `counts_df`, a frequency table with the row count `n` per group and length `value`.
Rows are pre-aggregated into these counts before any shuffle. Each group's size is then bounded by the word
count of its longest text, regardless of table size, so a window partitioned by group is safe.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tuneloom.defaults import DENSITY_POINTS, HISTOGRAM_BINS, IQR_MULTIPLIER
from tuneloom.functions.numbers import (
    QUARTILES,
    clamp,
    compute_iqr_fences,
    unpack_quartiles,
)
from tuneloom.operators.quantiles import unpivot_finite_values, value_counts
from tuneloom.validation import require_positive

BOX_PLOT_COLUMNS = (*QUARTILES, "lower_fence", "upper_fence")

_NEGLIGIBLE_DENSITY = 1e-15


def length_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a frequency table for the given length columns, with the source column name in `measure`."""
    return value_counts(unpivot_finite_values(df, columns))


def count_rows_where(condition: Column) -> Column:
    """Return a frequency-table aggregate that counts the source rows whose length satisfies `condition`."""
    return F.sum(when(condition, col("n")).otherwise(0))


def quartiles() -> Column:
    """Return a frequency-table aggregate that computes exact, linearly interpolated quartiles as an array."""
    return percentile("value", list(QUARTILES.values()), col("n"))


def summarize(
    counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, `min_value`, quartiles, `max_value` and any `extra_aggs` per group."""
    value = col("value")
    n = col("n")
    window = Window.partitionBy(*by)
    with_mean_df = counts_df.withColumn(
        "_mean", F.sum(n * value).over(window) / F.sum(n).over(window)
    )
    return with_mean_df.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.max("_mean").alias("mean"),
        sqrt(try_divide(F.sum(n * (value - col("_mean")) ** 2), F.sum(n) - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *unpack_quartiles(quartiles()).values(),
        F.max(value).alias("max_value"),
        *extra_aggs,
    )


def histogram(counts_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over each measure's range, including empty bins.

    Only the last bin includes its upper edge. Values are compared with the computed edges, because
    dividing by the bin width would round some of them into an adjacent bin.
    """
    require_positive(bins=bins)
    window = Window.partitionBy("measure")
    value = col("value")
    bin_no = col("bin")
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    low, high = col("low"), col("high")
    bin_width = (high - low) / bins
    is_last = bin_no == bins - 1
    bins_df = (
        counts_df.withColumns({"low": min_value - margin, "high": max_value + margin})
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .withColumns(
            {
                "bin_low": low + bin_no * bin_width,
                "bin_high": when(is_last, high).otherwise(
                    low + (bin_no + 1) * bin_width
                ),
            }
        )
    )
    is_in_bin = (value >= col("bin_low")) & ((value < col("bin_high")) | is_last)
    return bins_df.groupBy("measure", "bin", "bin_low", "bin_high").agg(
        count_rows_where(is_in_bin).alias("n")
    )


def density(
    counts_df: DataFrame, n_points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate, using Scott's rule for the bandwidth.

    `scaled` is the density rescaled to overlay the histogram. Measures with a single distinct value are omitted.
    """
    window = Window.partitionBy("measure")
    value = col("value")
    n = col("n")
    total = col("total")
    low = col("low")
    span = col("span")
    bandwidth = col("bandwidth")
    variance = try_divide(F.sum(n * (value - col("mean")) ** 2).over(window), total - 1)
    grid_df = (
        counts_df.withColumns(
            {
                "total": F.sum(n).over(window),
                "mean": F.sum(n * value).over(window) / F.sum(n).over(window),
                "low": F.min(value).over(window),
                "span": F.max(value).over(window) - F.min(value).over(window),
            }
        )
        .withColumn("bandwidth", sqrt(variance) * total**-0.2)
        .filter(span > 0)
        .withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", low + col("point") * span / (n_points - 1))
    )
    kernel = exp(-(((col("x") - value) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    raw_estimate = F.sum(n * kernel) / F.max(total)
    estimate = when(raw_estimate < _NEGLIGIBLE_DENSITY, 0.0).otherwise(raw_estimate)
    return grid_df.groupBy("measure", "point", "x").agg(
        estimate.alias("density"),
        (estimate * F.max(total) * F.max(span) / bins).alias("scaled"),
    )


def with_box_plot_stats(
    counts_df: DataFrame,
    by: Sequence[str] = ("measure",),
    whisker: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add each group's exact quartiles and IQR fences to the frequency table."""
    stats_df = counts_df.withColumn(
        "_quartiles", quartiles().over(Window.partitionBy(*by))
    )
    return (
        stats_df.withColumns(unpack_quartiles("_quartiles"))
        .withColumns(compute_iqr_fences(whisker))
        .drop("_quartiles")
    )


def box_plots(counts_df: DataFrame, whisker: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts per measure for the "raw" and "clipped" stages.

    A whisker ends at the most extreme value inside its fence, but never inside the box.
    """
    value = col("value")
    lower = col("lower_fence")
    upper = col("upper_fence")
    stages = create_map(lit("raw"), value, lit("clipped"), clamp(value, lower, upper))
    stages_df = with_box_plot_stats(counts_df, whisker=whisker).select(
        "measure", "n", explode(stages).alias("stage", "value")
    )
    return (
        with_box_plot_stats(stages_df, ["measure", "stage"], whisker)
        .groupBy("measure", "stage", *BOX_PLOT_COLUMNS)
        .agg(
            least(F.min(when(value >= lower, value)), "q1").alias("whisker_low"),
            greatest(F.max(when(value <= upper, value)), "q3").alias("whisker_high"),
            count_rows_where(value < lower).alias("n_below"),
            count_rows_where(value > upper).alias("n_above"),
        )
    )
