"""Build tokenized train, validation and test shards from cleaned pairs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    monotonically_increasing_id,
    xxhash64,
)

from tuneloom import __version__
from tuneloom.defaults import (
    MASKED_BATCH_SIZE,
    MAX_TOKENS,
    PAD_ID,
    SPLIT_SEED,
    SYSTEM_PROMPT,
    TRAINING_HOLDOUTS,
)
from tuneloom.functions.chat import DEFAULT_TEMPLATE, ChatTemplate
from tuneloom.functions.tokens import build_attention_mask
from tuneloom.models.tokenizers import Tokenizer
from tuneloom.operators.batching import build_training_batches
from tuneloom.operators.cleaning import cast_to_text, drop_incomplete
from tuneloom.operators.ordering import with_position
from tuneloom.operators.packing import pack_examples
from tuneloom.operators.rendering import render_pairs
from tuneloom.operators.splitting import Holdouts, assign_splits
from tuneloom.operators.tokenizing import label_answers, tokenize
from tuneloom.plans.recipes import run_main_recipe
from tuneloom.runtime.scratch import stage
from tuneloom.sources.csv import read_csv, write_csv
from tuneloom.sources.csv_records import (
    complete_pairs,
    read_parsed_records,
    rejected_records,
)
from tuneloom.sources.dataset_folder import read_dataset_folder
from tuneloom.sources.jsonl import write_jsonl
from tuneloom.sources.parquet import (
    read_raw_pairs,
    repartition_if_needed,
    write_parquet,
)
from tuneloom.sources.period_marks import resolve_period_columns
from tuneloom.sources.versions import VersionedOutput, files_fingerprint, fingerprint
from tuneloom.validation import require_paths

PACK_SCHEMA = (
    "group_no bigint, pack_no int, example_ids array<bigint>, seq_lengths array<int>, "
    "input_ids array<bigint>, split string"
)
MASKED_SCHEMA = (
    "pair_id bigint, input_ids array<bigint>, attention_mask array<int>, labels array<bigint>, "
    "has_labels boolean, split string"
)
BATCH_SCHEMA = (
    "pair_id bigint, batch_no bigint, step bigint, padded_ids array<bigint>, attention_mask array<int>, "
    "labels array<bigint>, n_tokens int, n_labels int, split string"
)


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for rendering, truncating and splitting pairs."""

    system_prompt: str = SYSTEM_PROMPT
    template: ChatTemplate = DEFAULT_TEMPLATE
    max_tokens: int = MAX_TOKENS
    holdouts: Holdouts = TRAINING_HOLDOUTS
    seed: int = SPLIT_SEED

    def render(self, pairs: DataFrame) -> DataFrame:
        return render_pairs(pairs, self.system_prompt, self.template)

    def split_and_render(self, pairs: DataFrame, key: str) -> DataFrame:
        return self.render(assign_splits(pairs, key, self.holdouts, self.seed))

    def pack(
        self,
        rendered: DataFrame,
        key: str,
        tokenizer: Tokenizer,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        tokens = tokenize(rendered, tokenizer, max_tokens=self.max_tokens)
        return pack_examples(tokens, key, "split", self.max_tokens, carry=carry)


class PackedDataset(NamedTuple):
    """The published output folder and a DataFrame of the packs it contains."""

    folder: str
    packs: DataFrame


def build_packed_dataset(
    spark: SparkSession,
    csv_path: str,
    output: str,
    tokenizer: Tokenizer,
    settings: DatasetSettings = DatasetSettings(),
    with_text: bool = False,
) -> PackedDataset:
    """Convert CSV pairs into rendered splits and packed token sequences.

    The published folder contains ``text`` (JSON Lines) and ``packs`` (Parquet), both partitioned by split,
    and ``quarantine`` for malformed and incomplete records. A rerun replaces all three together.
    If `with_text` is true, each pack also includes the `text` of its examples.
    """
    require_paths(csv_path=csv_path, output=output)
    records = read_parsed_records(spark, csv_path)
    examples = settings.split_and_render(complete_pairs(records), "record_id")
    examples = examples.select("record_id", "question", "answer", "text", "split")

    def write_outputs(folder: str) -> None:
        write_parquet(rejected_records(records), f"{folder}/quarantine")
        write_jsonl(examples.drop("record_id"), f"{folder}/text", partition_by="split")
        packs = settings.pack(
            examples, "record_id", tokenizer, ["text"] if with_text else []
        )
        write_parquet(packs, f"{folder}/packs", partition_by="split")

    folder = VersionedOutput(spark, output).publish(write_outputs)
    return PackedDataset(folder, read_packs(spark, f"{folder}/packs", with_text))


def build_labelled_dataset(
    spark: SparkSession,
    dataset_folder: str,
    output: str,
    tokenizer: Tokenizer,
    settings: DatasetSettings = DatasetSettings(),
    file_format: str = "json",
) -> str:
    """Re-split and tokenize all pairs in a dataset folder, masking labels outside the answer.

    Publishes Parquet in `MASKED_SCHEMA`, partitioned by split, and returns the folder. A rerun replaces the output.
    """
    require_paths(dataset_folder=dataset_folder, output=output)
    labelled = _load_labelled_pairs(
        spark, dataset_folder, tokenizer, settings, file_format
    )
    examples = labelled.select(
        "pair_id",
        "input_ids",
        build_attention_mask("input_ids").alias("attention_mask"),
        "labels",
        "has_labels",
        "split",
    )
    return VersionedOutput(spark, output).publish(
        lambda folder: write_parquet(examples, folder, "split")
    )


def build_labelled_batches(
    spark: SparkSession,
    dataset_folder: str,
    output: str,
    tokenizer: Tokenizer,
    settings: DatasetSettings = DatasetSettings(),
    file_format: str = "json",
    batch_size: int = MASKED_BATCH_SIZE,
    pad_id: int = PAD_ID,
) -> str:
    """Like `build_labelled_dataset`, but publish shuffled, padded training batches in `BATCH_SCHEMA`.

    Batches never span files. Within a split, they are ordered by file name and then by position in the file.
    """
    require_paths(dataset_folder=dataset_folder, output=output)
    labelled = _load_labelled_pairs(
        spark, dataset_folder, tokenizer, settings, file_format
    )
    batches = build_training_batches(labelled, "pair_id", batch_size, pad_id=pad_id)
    return VersionedOutput(spark, output).publish(
        lambda folder: write_parquet(batches, folder, "split")
    )


def build_shards_from_raw(
    spark: SparkSession,
    input_path: str,
    output: str,
    tokenizer: Tokenizer,
    settings: DatasetSettings = DatasetSettings(),
    periods: Mapping[str, str] | None = None,
) -> str:
    """Write the main recipe's result to ``output/clean`` (CSV), then pack it into ``output/shards``.

    The job is resumable: each stage is published under a fingerprint of its input and settings. A restart reuses
    stages whose fingerprints still match and ignores partial output from interrupted attempts. The CSV round trip
    converts empty strings to null, so pairs that are empty after cleaning are dropped. Returns the shard folder.
    """
    require_paths(input_path=input_path, output=output)
    raw, periods = read_raw_pairs(spark, input_path), resolve_period_columns(
        spark, input_path, periods
    )
    input_hash = fingerprint(
        __version__, files_fingerprint(spark, input_path), sorted(periods.items())
    )
    clean_output = VersionedOutput(spark, f"{output}/clean")
    clean_folder = clean_output.publish(
        lambda folder: write_csv(run_main_recipe(raw, periods), folder), input_hash
    )

    def write_shards(folder: str) -> None:
        cleaned = read_csv(spark, clean_folder, cast_to_text(raw).schema)
        pairs = stage(drop_incomplete(cleaned.select("row_id", "question", "answer")))
        packs = settings.pack(
            settings.split_and_render(pairs, "row_id"), "row_id", tokenizer
        )
        write_parquet(packs, folder, partition_by="split")

    shard_output = VersionedOutput(spark, f"{output}/shards")
    return shard_output.publish(
        write_shards, fingerprint(input_hash, tokenizer.fingerprint, settings)
    )


def read_packs(spark: SparkSession, folder: str, with_text: bool = False) -> DataFrame:
    return spark.read.schema(
        f"{PACK_SCHEMA}, text array<string>" if with_text else PACK_SCHEMA
    ).parquet(folder)


def _load_labelled_pairs(
    spark: SparkSession,
    dataset_folder: str,
    tokenizer: Tokenizer,
    settings: DatasetSettings,
    file_format: str,
) -> DataFrame:
    pairs = read_dataset_folder(spark, dataset_folder, file_format=file_format)
    pairs = pairs.select("pair_id", "question", "answer").dropna(
        subset=["question", "answer"]
    )
    pairs = _with_pair_ids(
        repartition_if_needed(pairs) if file_format == "parquet" else stage(pairs)
    )
    return label_answers(
        settings.split_and_render(pairs, "pair_id"), tokenizer, settings.max_tokens
    )


def _with_pair_ids(pairs: DataFrame) -> DataFrame:
    """Assign `pair_id` in content hash order if no pair has one, so that splits stay deterministic."""
    if pairs.filter(isnull("pair_id")).isEmpty():
        return pairs
    if not pairs.filter(isnotnull("pair_id")).isEmpty():
        raise ValueError("some pairs have a pair_id and others have none")
    keys = {
        "_digest": xxhash64("question", "answer"),
        "_copy": monotonically_increasing_id(),
    }
    return with_position(
        stage(pairs.drop("pair_id").withColumns(keys)), [], list(keys), "pair_id"
    ).drop(*keys)
