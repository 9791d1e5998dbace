"""Shuffling, batching and padding of training examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from tuneloom.defaults import (
    BATCH_SIZE,
    BATCHES_PER_STEP,
    EPOCHS,
    IGNORED_LABEL,
    MASKED_BATCH_SIZE,
    MAX_TOKENS,
    PAD_ID,
    TOKEN_BYTES,
    TRAINING_SEED,
)
from tuneloom.functions.numbers import integer_divide
from tuneloom.functions.tokens import build_attention_mask, pad, truncate
from tuneloom.operators.ordering import SLICE_COLUMN, assign_chunks, with_position
from tuneloom.runtime.scratch import checkpoint
from tuneloom.validation import require_positive


def filter_and_truncate_examples(
    df: DataFrame, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Drop rows with no tokens and truncate `input_ids` to `max_tokens`."""
    return df.filter(array_size("input_ids") > 0).withColumn(
        "input_ids", truncate("input_ids", max_tokens)
    )


def shuffle_epochs(
    examples: DataFrame,
    key: str,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    batches_per_step: int = BATCHES_PER_STEP,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Reshuffle the examples for each epoch and assign their `position`, `batch_no` and optimizer `step`.

    Epochs and steps are 1-based, and step numbering continues across epochs. No batch or step spans two epochs.
    """
    require_positive(
        epochs=epochs, batch_size=batch_size, batches_per_step=batches_per_step
    )
    keys_df = checkpoint(examples.select(key))
    examples_per_step = batch_size * batches_per_step
    steps_per_epoch = -(-keys_df.count() // examples_per_step)
    epochs_df = keys_df.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    epochs_df = epochs_df.withColumn("_draw", xxhash64(lit(seed), "epoch", key))
    step_offset = (col("epoch") - 1).cast("long") * steps_per_epoch
    return with_position(epochs_df, ["epoch"], ["_draw", key]).select(
        "epoch",
        key,
        "position",
        integer_divide("position", batch_size).alias("batch_no"),
        (step_offset + integer_divide("position", examples_per_step) + 1).alias("step"),
    )


def pad_in_batches(
    examples: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
    pad_id: int = PAD_ID,
    side: str = "right",
) -> DataFrame:
    """Batch each group's examples, sorted by `order`, and pad `input_ids` to the longest sequence in the batch.

    Adds `batch_no`, `padded_ids` and `attention_mask`, and pads `labels`, if present, with `IGNORED_LABEL`.
    Use left padding for prompts so that their last tokens align.
    """
    batched_df = assign_chunks(
        examples, by, order, batch_size, "batch_no", MAX_TOKENS * TOKEN_BYTES
    )
    max_length = F.max(array_size("input_ids")).over(
        Window.partitionBy(*by, SLICE_COLUMN, "batch_no")
    )
    padded_cols = {
        "padded_ids": pad("input_ids", "_width", pad_id, side),
        "attention_mask": pad(build_attention_mask("input_ids"), "_width", 0, side),
    }
    if "labels" in examples.columns:
        padded_cols["labels"] = pad("labels", "_width", IGNORED_LABEL, side)
    return (
        batched_df.withColumn("_width", max_length)
        .withColumns(padded_cols)
        .drop("_width", SLICE_COLUMN)
    )


def build_training_batches(
    labelled_df: DataFrame,
    key: str,
    batch_size: int = MASKED_BATCH_SIZE,
    batches_per_step: int = BATCHES_PER_STEP,
    pad_id: int = PAD_ID,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Build padded batches of labelled rows for each `split`, in the order a trainer consumes them.

    The "train" split is shuffled and its batches get a 1-based optimizer `step`. Other splits are sorted by `key`.
    """
    require_positive(batches_per_step=batches_per_step)
    is_training = col("split") == "train"
    hashed_df = labelled_df.withColumn(
        "_draw", when(is_training, xxhash64(lit(seed), key)).otherwise(0)
    )
    padded_df = pad_in_batches(hashed_df, ["_draw", key], ["split"], batch_size, pad_id)
    return padded_df.sortWithinPartitions("split", "batch_no", "_draw", key).select(
        key,
        "split",
        "batch_no",
        when(is_training, integer_divide("batch_no", batches_per_step) + 1).alias(
            "step"
        ),
        "padded_ids",
        "attention_mask",
        "labels",
        array_size("input_ids").alias("n_tokens"),
        array_size(array_remove("labels", IGNORED_LABEL)).alias("n_labels"),
    )
