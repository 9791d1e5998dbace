"""Training jobs. Both log losses, support early stopping, resume after an interruption and publish the best model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tuneloom.models.adapters import AdapterLearner, AdapterSettings
from tuneloom.models.next_token import NextTokenLearner
from tuneloom.models.table_model import TableModel
from tuneloom.models.training import Schedule, TrainingResult, count_token_pairs, train
from tuneloom.operators.batching import filter_and_truncate_examples
from tuneloom.operators.packing import unpack_examples
from tuneloom.plans.datasets import DatasetSettings, build_packed_dataset
from tuneloom.runtime.scratch import checkpoint
from tuneloom.sources.versions import fingerprint
from tuneloom.validation import require_paths

NEXT_TOKEN_SCHEDULE = Schedule(max_steps=8, eval_steps=1)
ADAPTER_SCHEDULE = Schedule(max_steps=None, eval_steps=3)


def train_from_token_rows(
    examples: DataFrame,
    vocab: DataFrame,
    output: str,
    schedule: Schedule = NEXT_TOKEN_SCHEDULE,
) -> TrainingResult:
    """Train a table model on rows whose `split_name` is "train", selecting the best checkpoint on "validation" rows."""
    require_paths(output=output)
    counts = checkpoint(
        count_token_pairs(
            filter_and_truncate_examples(examples), "split_name", "train", "validation"
        )
    )
    learner = NextTokenLearner(counts, vocab, vocab.count())
    input_fingerprint = fingerprint(
        _digest(counts, vocab), learner.smoothing, learner.learning_rate
    )
    return train(examples.sparkSession, learner, output, schedule, input_fingerprint)


def finetune_on_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    base_model: TableModel,
    dataset_settings: DatasetSettings = DatasetSettings(),
    adapter_settings: AdapterSettings = AdapterSettings(),
    schedule: Schedule = ADAPTER_SCHEDULE,
) -> TrainingResult:
    """Build the packed dataset in ``output/dataset`` and fine-tune an adapter for `base_model` on its training split.

    Each step computes the gradient over all training packs, so one step is one epoch. By default, the run ends only
    by early stopping on validation loss. The best adapter is saved with the vocabulary, stored as ``tokenizer``.
    """
    require_paths(csv_path=csv_path, output=output)
    packs = build_packed_dataset(
        spark, csv_path, f"{output}/dataset", base_model.tokenizer, dataset_settings
    ).packs
    counts = checkpoint(
        count_token_pairs(
            unpack_examples(packs, "record_id", "split"), "split", "train", "val"
        )
    )
    learner = AdapterLearner(counts, base_model, schedule.max_steps, adapter_settings)
    input_fingerprint = fingerprint(
        _digest(counts, base_model.weights),
        base_model.tokenizer.fingerprint,
        adapter_settings,
    )
    return train(
        spark, learner, output, schedule, input_fingerprint, tokenizer=base_model.vocab
    )


def _digest(first_df: DataFrame, second_df: DataFrame) -> tuple[int, int]:
    """Return the combined row count and an order-independent hash of two DataFrames."""
    hashes = first_df.select(xxhash64("*").alias("hash")).union(
        second_df.select(xxhash64("*"))
    )
    return tuple(hashes.agg(count("*"), bit_xor("hash")).first())
