"""Preparation of input files for a fine-tuning service from a raw Parquet table of question-answer pairs."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.defaults import (
    CLEAN_FIRST_HOLDOUTS,
    MEASURE_FIRST_HOLDOUTS,
    SPLIT_SEED,
    SYSTEM_PROMPT,
)
from tuneloom.operators.splitting import assign_splits
from tuneloom.plans.recipes import run_main_recipe, run_second_recipe
from tuneloom.sources.csv import write_csv
from tuneloom.sources.jsonl import write_messages, write_prompt_response
from tuneloom.sources.parquet import read_raw_pairs
from tuneloom.sources.period_marks import resolve_period_columns
from tuneloom.sources.versions import publish_outputs
from tuneloom.validation import require_paths


class PreparedDataset(NamedTuple):
    """The retained pairs with their `split` column, and the output folders keyed by name."""

    pairs: DataFrame
    folders: dict[str, str]


def prepare_chat_files(
    spark: SparkSession,
    input_path: str,
    train_path: str,
    val_path: str,
    csv_path: str,
    periods: Mapping[str, str] | None = None,
    system_prompt: str = SYSTEM_PROMPT,
    seed: int = SPLIT_SEED,
) -> PreparedDataset:
    """Run the main recipe, then publish the cleaned table as CSV and an 80/20 split of it as chat messages.

    `periods` lists columns of period ordinals (periods since 1970), in addition to those marked in the file
    metadata. A successful rerun replaces all three outputs; a failed one leaves them unchanged.
    """
    require_paths(
        input_path=input_path,
        train_path=train_path,
        val_path=val_path,
        csv_path=csv_path,
    )
    cleaned = run_main_recipe(
        read_raw_pairs(spark, input_path),
        resolve_period_columns(spark, input_path, periods),
    )
    pairs = assign_splits(cleaned, "row_id", CLEAN_FIRST_HOLDOUTS, seed)
    split_paths = {"train": train_path, "val": val_path}
    writers = _split_writers(
        pairs, split_paths, partial(write_messages, system_prompt=system_prompt)
    )
    publish_outputs(spark, {csv_path: partial(write_csv, cleaned), **writers})
    return PreparedDataset(pairs, {"csv": csv_path, **split_paths})


def prepare_prompt_files(
    spark: SparkSession,
    input_path: str,
    train_path: str,
    val_path: str,
    periods: Mapping[str, str] | None = None,
    seed: int = SPLIT_SEED,
) -> PreparedDataset:
    """Run the second recipe and publish a 90/10 split as prompt/response JSONL. A rerun replaces both outputs."""
    require_paths(input_path=input_path, train_path=train_path, val_path=val_path)
    filtered = run_second_recipe(
        read_raw_pairs(spark, input_path),
        resolve_period_columns(spark, input_path, periods),
    )
    pairs = assign_splits(filtered, "row_id", MEASURE_FIRST_HOLDOUTS, seed)
    split_paths = {"train": train_path, "val": val_path}
    publish_outputs(spark, _split_writers(pairs, split_paths, write_prompt_response))
    return PreparedDataset(pairs, split_paths)


def _split_writers(
    pairs: DataFrame, paths: Mapping[str, str], write: Callable[[DataFrame, str], None]
) -> dict[str, Callable[[str], None]]:
    return {
        path: partial(write, pairs.filter(col("split") == name))
        for name, path in paths.items()
    }
