"""Packing whole examples into sequences of limited length.

The algorithm is best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
It is sequential, so it runs on groups of consecutive examples, which bounds the work per task.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    lit,
    posexplode,
    sort_array,
)

from tuneloom.defaults import (
    BATCH_SIZE,
    BATCHES_PER_STEP,
    MAX_TOKENS,
    PACK_GROUP_SIZE,
    TOKEN_BYTES,
)
from tuneloom.functions.numbers import integer_divide
from tuneloom.operators.ordering import SLICE_COLUMN, assign_chunks, with_position
from tuneloom.runtime.scratch import checkpoint, ship_package

# Assembling packs copies their examples several times, so a worker assembles about this many bytes at a time.
_CHUNK_BYTES = 1 << 20


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return a pack index for each length: the fullest pack it fits in (earliest on ties), or a new pack."""
    open_packs: list[tuple[int, int]] = []
    assignments = []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"an example of {length} tokens does not fit a pack of {capacity}"
            )
        index = bisect_left(open_packs, (length, 0))
        remaining, pack = (
            open_packs.pop(index)
            if index < len(open_packs)
            else (capacity, len(open_packs))
        )
        insort(open_packs, (remaining - length, pack))
        assignments.append(pack)
    return assignments


def pack_examples(
    examples: DataFrame,
    key: str,
    split: str,
    max_tokens: int = MAX_TOKENS,
    group_size: int = PACK_GROUP_SIZE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pack: `group_no`, `pack_no`, `example_ids`, `seq_lengths` and concatenated `input_ids`.

    Within each `split`, examples are grouped in order of their unique integer `key`. A group's examples
    are packed longest first. Token lists must already be truncated to `max_tokens`; they are shuffled once.
    Each column in `carry` is passed through as an array with one value per example. A worker holds a single
    copy of one group in memory and yields its packs in small batches.
    """

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        longest_first = np.lexsort(
            (group["id"].to_numpy(), -group["length"].to_numpy())
        )
        assignments = np.empty(len(group), np.int32)
        assignments[longest_first] = pack_best_fit(
            group["length"].to_numpy()[longest_first].tolist(), max_tokens
        )
        n_packs = int(assignments.max()) + 1
        packs_per_batch = max(n_packs * _CHUNK_BYTES // group.nbytes, 1)
        for first_pack in range(0, n_packs, packs_per_batch):
            mask = (first_pack <= assignments) & (
                assignments < first_pack + packs_per_batch
            )
            # Unlike `take`, `filter` does not first copy all the group's batches into one.
            yield assemble_packs(group.filter(mask), assignments[mask])

    def assemble_packs(table: pa.Table, assignments: np.ndarray) -> pa.RecordBatch:
        sorted_table = table.take(
            np.lexsort(
                (table["id"].to_numpy(), -table["length"].to_numpy(), assignments)
            )
        )
        ids, lengths, tokens = (
            sorted_table[name].combine_chunks()
            for name in ("id", "length", "input_ids")
        )
        pack_numbers, sizes = np.unique(assignments, return_counts=True)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.record_batch(
            {
                **{
                    name: sorted_table[name][: len(pack_numbers)].combine_chunks()
                    for name in (split, "group_no")
                },
                "pack_no": pack_numbers,
                "example_ids": pa.ListArray.from_arrays(offsets, ids),
                "seq_lengths": pa.ListArray.from_arrays(offsets, lengths),
                "input_ids": pa.ListArray.from_arrays(
                    tokens.offsets.take(offsets), tokens.values
                ),
                **{
                    name: pa.ListArray.from_arrays(
                        offsets, sorted_table[name].combine_chunks()
                    )
                    for name in carry
                },
            }
        )

    ship_package(examples.sparkSession)
    df = examples.select(
        split,
        col(key).cast("long").alias("id"),
        col("input_ids").cast("array<bigint>"),
        *carry,
    )
    grouped = assign_chunks(
        df, [split], ["id"], group_size, "group_no", max_tokens * TOKEN_BYTES
    )
    schema = (
        f"{split} string, group_no bigint, pack_no int, "
        "example_ids array<bigint>, seq_lengths array<int>, input_ids array<bigint>"
    )
    schema += "".join(
        f", {name} array<{df.schema[name].dataType.simpleString()}>" for name in carry
    )
    with_lengths = grouped.withColumn("length", array_size("input_ids"))
    return with_lengths.groupBy(split, SLICE_COLUMN, "group_no").applyInArrow(
        pack_group, schema
    )


def unpack_examples(
    packs: DataFrame, key: str, split: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Explode packs into one row per example, with its `input_ids`, `pack_id` and `pack_offset`.

    A pack's ID is the key of its first example, which makes it unique across groups and splits.
    """
    starts = aggregate(
        "seq_lengths",
        array(lit(0)),
        lambda acc, length: concat(acc, array(element_at(acc, -1) + length)),
    )
    exploded = packs.withColumn("_starts", starts).select(
        "*", posexplode("example_ids").alias("_at", key)
    )
    start = get("_starts", "_at")
    tokens = F.slice("input_ids", start + 1, get("seq_lengths", "_at"))
    return exploded.select(
        key,
        *[get(name, "_at").alias(name) for name in carry],
        tokens.alias("input_ids"),
        split,
        get("example_ids", 0).alias("pack_id"),
        start.alias("pack_offset"),
    )


def compare_with_padding(
    examples: DataFrame,
    key: str,
    split: str,
    max_tokens: int = MAX_TOKENS,
    group_size: int = PACK_GROUP_SIZE,
    batch_size: int = BATCH_SIZE,
    batches_per_step: int = BATCHES_PER_STEP,
) -> DataFrame:
    """Compare the fill ratio and optimizer step count of padding and packing for each split.

    Only lengths are shuffled. Token lists must already be truncated to `max_tokens`.
    """

    @arrow_udf("long")
    def count_packs(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                max(pack_best_fit(group.values.to_numpy().tolist(), max_tokens)) + 1
                for group in groups
            ]
        )

    def count_steps(count_column: str) -> Column:
        sequences_per_step = batch_size * batches_per_step
        return integer_divide(
            col(count_column) + (sequences_per_step - 1), sequences_per_step
        )

    ship_package(examples.sparkSession)
    lengths = checkpoint(
        examples.select(split, key, array_size("input_ids").alias("length"))
    )
    ranked = with_position(lengths, [split], [key])
    padded = (
        ranked.groupBy(split, integer_divide("position", batch_size))
        .agg(
            count("*").alias("n"),
            F.sum("length").alias("tokens"),
            F.max("length").alias("width"),
        )
        .groupBy(split)
        .agg(
            F.sum("n").alias("n_examples"),
            F.sum("tokens").alias("n_tokens"),
            F.sum(col("n") * col("width")).alias("padded_slots"),
        )
    )
    packed = (
        ranked.groupBy(split, integer_divide("position", group_size))
        .agg(sort_array(collect_list("length"), asc=False).alias("lengths"))
        .groupBy(split)
        .agg(F.sum(count_packs("lengths")).alias("n_packs"))
    )
    return padded.join(packed, split).withColumns(
        {
            "padded_fill": col("n_tokens") / col("padded_slots"),
            "packed_fill": col("n_tokens") / (col("n_packs") * max_tokens),
            "padded_steps": count_steps("n_examples"),
            "packed_steps": count_steps("n_packs"),
        }
    )
