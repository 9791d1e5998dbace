"""Random splits of exact size that do not depend on row order or partitioning."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when, xxhash64

from tuneloom.defaults import SPLIT_SEED, TRAINING_HOLDOUTS

Holdouts = Sequence[tuple[str, float]]

# Hashes are counted in 2**14 equal-width buckets, and only buckets containing a split boundary are sorted.
_BUCKET_BITS = 14


def holdout_sizes(n_rows: int, holdouts: Holdouts) -> list[int]:
    """Return each holdout's row count: its fraction of the rows remaining after earlier holdouts, rounded up."""
    sizes = []
    for name, fraction in holdouts:
        if not 0 <= fraction <= 1:
            raise ValueError(
                f"the share of {name!r} must lie between 0 and 1, not {fraction}"
            )
        sizes.append(math.ceil(Fraction(str(fraction)) * (n_rows - sum(sizes))))
    return sizes


def assign_splits(
    df: DataFrame,
    key: str,
    holdouts: Holdouts = TRAINING_HOLDOUTS,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a `split` column, assigning each of `holdouts` its exact number of rows and the rest to "train".

    Rows are ranked by a seeded hash of their unique `key`, and the lowest hashes are held out. Two passes
    over the keys find each split's cutoff hash. Rows are then labelled by comparison with the cutoffs, so
    the full rows are never shuffled.
    """
    key_hash = xxhash64(lit(seed), key)
    keys = df.select(col(key).alias("key"), key_hash.alias("draw"))
    keys = keys.withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    counts = keys.groupBy("bucket").count().toArrow().sort_by("bucket").to_pydict()
    cutoff_ranks = list(accumulate(holdout_sizes(sum(counts["count"]), holdouts)))
    cutoff_rows = _get_rows_at_ranks(
        keys, counts["bucket"], counts["count"], {rank for rank in cutoff_ranks if rank}
    )

    split = lit("train")
    for (name, _), rank in reversed(list(zip(holdouts, cutoff_ranks))):
        if rank:
            cutoff = cutoff_rows[rank]
            held_out = (key_hash < cutoff.draw) | (
                (key_hash == cutoff.draw) & (col(key) <= cutoff.key)
            )
            split = when(held_out, name).otherwise(split)
    return df.withColumn("split", split)


def _get_rows_at_ranks(
    keys: DataFrame, buckets: list[int], sizes: list[int], ranks: set[int]
) -> dict[int, Row]:
    """Return the rows of `keys` at the given one-based ranks in hash order."""
    offsets = [0, *accumulate(sizes)]
    rank_by_location = {}
    for rank in ranks:
        index = bisect_left(offsets, rank) - 1
        rank_by_location[buckets[index], rank - offsets[index]] = rank
    candidates = (
        keys.filter(col("bucket").isin([bucket for bucket, _ in rank_by_location]))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("bucket").orderBy("draw", "key")),
        )
        .filter(col("place").isin([position for _, position in rank_by_location]))
    )
    return {
        rank_by_location[row.bucket, row.place]: row
        for row in candidates.collect()
        if (row.bucket, row.place) in rank_by_location
    }
