"""Approximate statistics for quickly profiling large tables. Each task keeps a sketch of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from tuneloom.functions.columns import isin_integers
from tuneloom.functions.numbers import QUARTILES, unpack_quartiles

# 2**15 registers give a standard error of about 0.6%.
_HLL_REGISTER_BITS = 15


def approx_quartiles(
    values: DataFrame, by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact `n` and approximate quartiles of `value` per group, accurate to `rank_error * n` ranks."""
    # Merging the sketches of many tasks uses up part of the error budget, so request a higher accuracy.
    accuracy = int(5 / rank_error)
    quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return values.groupBy(*by).agg(
        count("value").alias("n"), *unpack_quartiles(quartiles).values()
    )


def approx_distinct(df: DataFrame, value: str, by: str) -> DataFrame:
    """Return `n_rows` and the estimated `n_distinct` of non-null values per group, plus an overall `is_total` row.

    The groups' sketches are merged for the total, so a value found in several groups counts once.
    """
    sketches = (
        df.filter(col(value).isNotNull()).groupBy(by)
        # The sketch ignores empty strings, so hash the values first to include them.
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(value), _HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    total = sketches.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = sketches.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    estimate = least(hll_sketch_estimate("sketch"), "n_rows")
    return combined.select("is_total", by, "n_rows", estimate.alias("n_distinct"))


def frequent_values(df: DataFrame, value: str, min_share: float = 0.002) -> DataFrame:
    """Return the non-null values that occur in at least `min_share` of the non-null rows, with their counts `n`.

    The first pass keeps `2 / min_share` counters, which are guaranteed to include every such value. The
    second pass counts only those candidates, which removes false positives.
    """
    non_null = df.filter(col(value).isNotNull()).select(
        value, xxhash64(value).alias("digest")
    )
    candidates = non_null.freqItems(["digest"], min_share / 2).first()[0]
    counts = non_null.groupBy(
        when(isin_integers("digest", candidates), col(value)).alias(value)
    ).count()
    # The null group holds all non-candidate rows, so the counts sum to the number of non-null rows.
    total = counts.agg(F.sum("count")).scalar()
    frequent = counts.filter(
        when(col("count") >= total * min_share, col(value)).isNotNull()
    )
    return frequent.withColumnRenamed("count", "n")
