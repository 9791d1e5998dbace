"""Duplicate detection and deduplication. Keys are compared exactly, and null keys form one group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tuneloom.functions.columns import column
from tuneloom.operators.joins import skew_aware_join
from tuneloom.runtime.scratch import checkpoint


def first_by_order(value: Column, order: str = "row_id") -> Column:
    """Return an aggregate that selects `value` from the row with the lowest `order`.

    `value` is only evaluated when a row sets a new minimum within its task, so expensive expressions
    are skipped for most duplicates.
    """
    return min_by(value, order)


def deduplicate_keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("question",),
    order: str = "row_id",
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order`, which must be unique within a key.

    Partial aggregation runs before the shuffle, so skewed keys are safe. The named aggregates in
    `extra_aggs` are computed over all rows for each key. Supports streaming DataFrames.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        *[first_by_order(column(name), order).alias(name) for name in value_cols],
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return deduplicated_df.select(
        *map(column, dict.fromkeys([*df.columns, *extra_aggs]))
    )


def find_duplicate_rows(
    df: DataFrame, key: str = "question", order: str = "row_id"
) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's `n_copies` and `first_<order>`."""
    key_stats_df = df.groupBy(key).agg(
        count("*").alias("n_copies"), F.min(order).alias(f"first_{order}")
    )
    return skew_aware_join(
        df, checkpoint(key_stats_df.filter(col("n_copies") > 1)), key, "n_copies", order
    )
