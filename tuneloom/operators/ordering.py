"""Row positions and running aggregates over ordered groups of any size.

A window over a group runs in one task, which fails when the group is a training split or a very long
run. Here rows are range-partitioned into slices at sampled boundary keys, so a large group spans many tasks.
Each aggregate is computed with a regular window within each slice and then merged with the partial
aggregates of the group's other slices. The boundaries only balance the load; they never affect results.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

from tuneloom.functions.columns import ColumnOrName, column, isin_integers
from tuneloom.functions.numbers import integer_divide
from tuneloom.runtime.scratch import checkpoint
from tuneloom.runtime.session import shuffle_partitions, slice_rows
from tuneloom.validation import require_positive

#: The column that holds a row's slice ID. Including it in a groupBy reuses the shuffle that created the slices.
SLICE_COLUMN = "_slice"

_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 40
# There are as many slices as shuffle partitions, or more if each would otherwise exceed this many bytes.
_TARGET_SLICE_BYTES = 256 << 20
_NARROW_ROW_BYTES = 64
# A boundary need not be an existing key, so sampled strings can be truncated to a prefix.
_BOUNDARY_PREFIX_CHARS = 64
# Below this position, a per-task top-k finds a row more cheaply than ranking all keys.
_SMALL_OFFSET_THRESHOLD = 32
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowAggregate:
    """Aggregates `value` with `fold` over a window frame; `merge` combines other slices' result with the local one."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _PRECEDING_ROWS
    backwards: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(desc if self.backwards else asc, order)
        )
        return self.fold(value).over(window.rowsBetween(*self.frame))


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the group's preceding rows, or 0 for the first row."""
    return WindowAggregate(
        column(value),
        F.sum,
        lambda others, local: zeroifnull(others) + zeroifnull(local),
    )


def rows_before() -> WindowAggregate:
    """Return the row's zero-based position in its group."""
    return sum_before(lit(1))


def min_before(value: ColumnOrName) -> WindowAggregate:
    """Return the minimum non-null value over the group's preceding rows."""
    return WindowAggregate(column(value), F.min, least)


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum non-null preceding value, which is the latest for a struct starting with the sort key."""
    return WindowAggregate(column(value), F.max, greatest)


def min_after(value: ColumnOrName) -> WindowAggregate:
    """Return the minimum non-null following value, which is the next for a struct starting with the sort key."""
    return WindowAggregate(column(value), F.min, least, backwards=True)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the whole group."""
    return WindowAggregate(column(value), F.sum, coalesce, _ALL_ROWS)


@dataclass(frozen=True)
class Ordering:
    """A range partitioning of rows grouped on `by` and sorted by `order`, which must be unique within a group.

    `cuts` holds the boundary keys at which slices begin, as JSON; `cut_groups` holds their group hashes.
    """

    by: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    cut_groups: Sequence[int] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        row_bytes: int = _NARROW_ROW_BYTES,
    ) -> "Ordering":
        """Choose boundaries from a bounded sample of the keys of `df`, or none if every group fits in one slice.

        `row_bytes` is the estimated size of each row that will be partitioned.
        """
        spark = df.sparkSession
        keys = [*by, *order]
        n_rows = df.count()
        n_tasks = max(
            shuffle_partitions(spark), n_rows * row_bytes // _TARGET_SLICE_BYTES
        )
        n_slices = min(-(-n_rows // slice_rows(spark)), n_tasks, _MAX_SLICES)
        if n_slices < 2:
            return cls(by, order)
        sample_size = n_slices * _SAMPLES_PER_SLICE
        string_columns = [
            name for name in order if df.schema[name].dataType == StringType()
        ]
        truncated = df.select(*keys).withColumns(
            {
                name: substring(name, 1, _BOUNDARY_PREFIX_CHARS)
                for name in string_columns
            }
        )
        sample = (
            truncated.sample(min(1.0, sample_size / n_rows), seed=0)
            .orderBy(*keys)
            .limit(2 * sample_size)
        )
        sampled_keys = sample.select(
            to_json(struct(*keys), _LOSSLESS_JSON_OPTIONS), _group_hash(by)
        ).collect()
        if (
            max(Counter(group for _, group in sampled_keys).values(), default=0)
            <= len(sampled_keys) / n_slices
        ):
            return cls(by, order)
        boundaries = [
            sampled_keys[len(sampled_keys) * i // n_slices] for i in range(1, n_slices)
        ]
        return cls(
            by,
            order,
            [key for key, _ in boundaries],
            sorted({group for _, group in boundaries}),
        )

    @property
    def window(self) -> WindowSpec:
        """The window over the ordered rows of one group within one slice."""
        return Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self.order)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column and repartition to one partition per slice, unless the column already exists."""
        if SLICE_COLUMN in df.columns:
            return df
        return (
            self._labelled(df).repartitionById(len(self.cuts) + 1, SLICE_COLUMN)
            if self.cuts
            else self._labelled(df)
        )

    def in_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to groups that may span multiple slices. Predicates on integer and string keys are pushed down."""
        for name in self.by:
            if isinstance(df.schema[name].dataType, IntegralType | StringType):
                values = {json.loads(boundary).get(name) for boundary in self.cuts}
                df = df.filter(
                    col(name).isin(sorted(values - {None}))
                    | (isnull(name) & lit(None in values))
                )
        hashed = df.withColumn("_group", _group_hash(self.by))
        return hashed.filter(isin_integers("_group", self.cut_groups)).drop("_group")

    def measure(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add the named window aggregates and the slice column, with one shuffle of `df`.

        Groups that span a boundary are read a second time to compute their partial aggregates per slice.
        """
        local = {
            name: agg.over(agg.value, [*self.by, SLICE_COLUMN], self.order)
            for name, agg in aggregates.items()
        }
        if not self.cuts:
            single_slice = {
                name: agg.merge(lit(None), local[name])
                for name, agg in aggregates.items()
            }
            return self.sliced(df).withColumns(single_slice)

        # Only a slice's first and last groups can span a boundary, so there are at most two partials per slice.
        partials = (
            self._labelled(self.in_cut_groups(df))
            .groupBy(*self.by, SLICE_COLUMN)
            .agg(*[agg.fold(agg.value).alias(name) for name, agg in aggregates.items()])
        )
        others = [
            agg.over(col(name), self.by, [SLICE_COLUMN]).alias(name)
            for name, agg in aggregates.items()
        ]
        lookup = partials.select(
            *self.by, SLICE_COLUMN, struct(*others).alias("_others")
        )
        joined = self.attach(self.sliced(df).withColumns(local), lookup)
        merged = {
            name: agg.merge(col("_others")[name], col(name))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(merged).drop("_others")

    def attach(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a broadcast lookup of multi-slice groups or their slices. The slice limit bounds its size."""
        join_keys = {
            name: f"_fact_{name}"
            for name in [*self.by, SLICE_COLUMN]
            if name in lookup.columns
        }
        conditions = [
            col(name).eqNullSafe(col(renamed)) for name, renamed in join_keys.items()
        ]
        return df.join(
            broadcast(lookup.withColumnsRenamed(join_keys)), conditions, "left"
        ).drop(*join_keys.values())

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or below its key, found by binary search."""
        if SLICE_COLUMN in df.columns:
            return df
        keys = [*self.by, *self.order]
        df = df.withColumn(SLICE_COLUMN, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = _key_array(self.cuts[2**bit - 1 :: 2 ** (bit + 1)], df, keys)
            in_upper_half = get(midpoints, SLICE_COLUMN) <= struct(*keys)
            df = df.withColumn(
                SLICE_COLUMN,
                col(SLICE_COLUMN) * 2 + when(in_upper_half, 1).otherwise(0),
            )
        return df


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Number the rows of each group from 0. `df` is read several times, so it should be cheap to read."""
    return (
        Ordering.of(df, by, order)
        .measure(df, **{name: rows_before()})
        .drop(SLICE_COLUMN)
    )


def assign_chunks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    size: int,
    name: str,
    row_bytes: int = _NARROW_ROW_BYTES,
) -> DataFrame:
    """Split each group into chunks of `size` consecutive rows, numbered from 0 in column `name`.

    Only the keys are ranked at first, to align every boundary with the start of a chunk. The full rows are
    then shuffled once, and grouping by ``[*by, SLICE_COLUMN, name]`` needs no further shuffle.
    """
    require_positive(size=size)
    keys = checkpoint(df.select(*by, *order))
    ordering = Ordering.of(keys, by, order, row_bytes)
    offset = lit(0)
    if ordering.cuts:
        key = struct(*keys.columns)
        first_chunk_starts = (
            ordering.measure(keys, _position=rows_before())
            .filter(col("_position") % size == 0)
            .groupBy(SLICE_COLUMN)
            .agg(
                to_json(F.min(key), _LOSSLESS_JSON_OPTIONS).alias("key"),
                min_by("_position", key).alias("position"),
            )
        )
        starts = sorted(first_chunk_starts.collect())[1:]
        ordering = Ordering(by, order, [start.key for start in starts])
        positions = from_json(
            lit(json.dumps([start.position for start in starts])), "array<bigint>"
        )
        boundary = get(
            _key_array(ordering.cuts, keys, keys.columns), col(SLICE_COLUMN) - 1
        )
        continues_group = boundary.isNotNull()
        for group_column in by:
            continues_group &= boundary[group_column].eqNullSafe(col(group_column))
        offset = when(continues_group, get(positions, col(SLICE_COLUMN) - 1)).otherwise(
            0
        )
    position = offset + row_number().over(ordering.window) - 1
    return ordering.sliced(df).withColumn(name, integer_divide(position, size))


def head(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows by the unique column `order`, numbered from 0 in `position`.

    Only keys are sorted. The full rows are fetched with a filter that is pushed down to the scan.
    """
    keys = [row[0] for row in df.select(order).orderBy(order).take(n)]
    position = array_position(lit(keys), col(order)) - 1
    return df.filter(col(order).isin(keys)).withColumn("position", position.cast("int"))


def row_at(df: DataFrame, order: str, position: int) -> DataFrame:
    """Return the row at a zero-based `position` by the unique column `order`, or no rows if out of range."""
    if position < 0:
        raise ValueError(f"position must not be negative, not {position}")
    keys = df.select(order)
    if position < _SMALL_OFFSET_THRESHOLD:
        matched = keys.orderBy(order).offset(position).limit(1)
    else:
        matched = with_position(keys, [], [order], "_position").filter(
            col("_position") == position
        )
    return df.filter(col(order).isin([row[order] for row in matched.collect()]))


def _group_hash(by: Sequence[str]) -> Column:
    return xxhash64(lit(0), *by)


def _key_array(keys: Sequence[str], df: DataFrame, columns: Sequence[str]) -> Column:
    """Parse JSON keys into a constant array of structs, using the schema of `columns` in `df`."""
    key_type = StructType([df.schema[name] for name in columns])
    return from_json(
        lit(f"[{','.join(keys)}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
    )
