"""Join helpers with size-aware broadcasting and skew handling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from tuneloom.functions.columns import ColumnOrName, isin_integers
from tuneloom.runtime.session import broadcast_rows, shuffle_partitions, slice_rows

# After salting this many of the most frequent keys, no remaining key holds more than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so several are needed per partition to distribute a key evenly.
_SALTS_PER_PARTITION = 4
# Every this many bytes of join key count as one extra row toward the broadcast threshold.
_NARROW_ROW_BYTES = 32


def broadcast_if_small(df: DataFrame, at_most: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the broadcast threshold.

    If given, `at_most` is counted instead. It should be cheaper to count and have at least as many rows as `df`.
    """
    n_rows = (df if at_most is None else at_most).count()
    return broadcast(df) if n_rows <= broadcast_rows(df.sparkSession) else df


def build_key_prefilter(
    keys_df: DataFrame, inverted: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom-style filter that drops rows with no match on the columns of `keys_df`, without a shuffle.

    Use it as a cheap prefilter before an exact join: it allows false positives but no false negatives. The
    broadcast bitset has a bounded size, so a larger `keys_df` only makes it less selective. If `inverted` is
    true, the filter keeps exactly the rows it would otherwise drop.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), broadcast_rows(keys_df.sparkSession))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitset_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return lambda df: df.join(bitset_df, is_set, "anti" if inverted else "semi")


def join_sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an "inner" or "left" join, shuffling only the rows of the wide `df` that may match `lookup_df`.

    `lookup_df` is scanned several times, and a left join scans `df` twice.
    """
    keys_df = lookup_df.select(col(key).try_cast(df.schema[key].dataType).alias(key))
    joined_df = build_key_prefilter(keys_df)(df).join(lookup_df, key, how)
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        build_key_prefilter(keys_df, inverted=True)(df), allowMissingColumns=True
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, size: str, spread_by: ColumnOrName
) -> DataFrame:
    """Run a null-safe inner join of `df` with `lookup_df`, which must have one row per `key`.

    A small lookup table is broadcast. Otherwise, rows with hot keys are salted by `spread_by` across all
    shuffle partitions, and only the lookup rows for those keys are replicated. `size` names the column of
    `lookup_df` that holds each key's row count. `lookup_df` is scanned several times.
    """
    row_weight = (
        1 + zeroifnull(octet_length(col(key).cast("string"))) / _NARROW_ROW_BYTES
    )
    total_weight, n_rows = lookup_df.agg(
        zeroifnull(F.sum(row_weight)), F.sum(size)
    ).first()
    if total_weight <= broadcast_rows(df.sparkSession):
        return df.join(
            broadcast(lookup_df.withColumnRenamed(key, "_key")), equal_null(key, "_key")
        ).drop("_key")
    return salted_join(df, lookup_df, key, size, spread_by, n_rows)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    size: str,
    spread_by: ColumnOrName,
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that salts hot keys. This is the non-broadcast path of `skew_aware_join`.

    `n_rows` is the approximate row count of `df`. Lookup rows can be of any width.
    """
    spark, key_hash = df.sparkSession, xxhash64(key)
    salts_per_hot_key = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    is_skewed = col(size) > max(slice_rows(spark), n_rows // salts_per_hot_key)
    hot_keys_df = lookup_df.filter(is_skewed).orderBy(desc(size)).limit(_MAX_HOT_KEYS)
    is_hot = isin_integers(
        "_digest", [row[0] for row in hot_keys_df.select(key_hash).collect()]
    )
    n_salts = when(is_hot, salts_per_hot_key).otherwise(1)
    replicated_df = lookup_df.withColumn("_digest", key_hash).withColumn(
        "_copy", explode(sequence(lit(0), n_salts - 1))
    )
    salted_df = df.withColumn("_digest", key_hash).withColumn(
        "_salt", pmod(F.hash(spread_by), n_salts)
    )
    condition = equal_null(key, "_key") & (col("_salt") == col("_copy"))
    return salted_df.join(
        replicated_df.withColumnRenamed(key, "_key"), condition, how
    ).drop("_key", "_digest", "_salt", "_copy")
