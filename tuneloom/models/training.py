"""Training loop with periodic evaluation, checkpointing, early stopping and best-model restoration."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tuneloom.defaults import PATIENCE
from tuneloom.models.table_model import adjacent_pairs
from tuneloom.runtime.files import ManagedFolders
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.versions import VersionedOutput, fingerprint
from tuneloom.validation import require_positive

_LOG_SCHEMA = pa.schema(
    {"step": pa.int64(), "loss": pa.float64(), "eval_loss": pa.float64()}
)
_logger = logging.getLogger(__name__)


class Losses(NamedTuple):
    """Mean training and validation loss per target. A loss is None if its split has no targets."""

    loss: float | None
    eval_loss: float | None


class Learner(Protocol):
    """A trainable model whose state is stored entirely in checkpoint folders."""

    def start(self, folder: str) -> Losses:
        """Write the initial, untrained checkpoint to `folder`."""

    def advance(self, previous_folder: str, folder: str, steps: range) -> Losses:
        """Resume from `previous_folder`, run the given optimizer steps and write a checkpoint to `folder`."""

    def export(self, folder: str) -> DataFrame:
        """Return the model stored in a checkpoint, without optimizer state."""


@dataclass(frozen=True)
class Schedule:
    """Evaluation and early stopping settings.

    Evaluate every `eval_steps` steps. Stop after `patience` evaluations without improvement, or at `max_steps` if set.
    """

    max_steps: int | None
    eval_steps: int
    patience: int = PATIENCE

    def __post_init__(self):
        require_positive(
            max_steps=self.last_step, eval_steps=self.eval_steps, patience=self.patience
        )

    @property
    def last_step(self) -> float:
        return math.inf if self.max_steps is None else self.max_steps


class TrainingResult(NamedTuple):
    """The best saved model, its step, and the training log with columns `step, loss, eval_loss, is_best`."""

    model: DataFrame
    best_step: int
    log: DataFrame


def count_token_pairs(
    examples: DataFrame, split_col: str, train_split: str, validation_split: str
) -> DataFrame:
    """Count token bigrams, returning `n_train` and `n_val` per `prev_id` and `next_id`.

    These counts are sufficient statistics for a bigram model, so training scans the examples only once
    and its steps do not slow down as the data grows.
    """
    filtered_df = examples.filter(col(split_col).isin(train_split, validation_split))
    pairs_df = adjacent_pairs(
        filtered_df.withColumn("_train", col(split_col) == train_split), ["_train"]
    )
    return (
        pairs_df.filter(col("next_id").isNotNull())
        .groupBy("prev_id", "next_id")
        .agg(
            count_if("_train").alias("n_train"), count_if(~col("_train")).alias("n_val")
        )
    )


def train(
    spark: SparkSession,
    learner: Learner,
    output: str,
    schedule: Schedule,
    input_hash: str,
    **artifacts: DataFrame,
) -> TrainingResult:
    """Train a model and publish the best checkpoint as ``model``, the ``log`` and any `artifacts` to ``output/result``.

    Each evaluation commits a checkpoint to ``output/checkpoints``. Of the checkpoints written by this call, only
    the best and the latest are retained. A later call resumes from the latest one if `input_hash`, a fingerprint
    of the data and the learner's settings, is unchanged. Checkpoints from earlier calls are never deleted.
    """
    checkpoints = VersionedOutput(spark, f"{output}/checkpoints")
    managed_folders = ManagedFolders(spark)
    run_hash, latest_version = fingerprint(input_hash, schedule), checkpoints.latest()
    log = (
        latest_version.notes["log"]
        if latest_version.notes.get("run") == run_hash
        else []
    )

    while not _is_finished(log, schedule):
        folder = checkpoints.new_folder(latest_version)
        path = managed_folders.claim(checkpoints.locate(folder))
        if log:
            step = min(log[-1]["step"] + schedule.eval_steps, schedule.last_step)
            steps = range(log[-1]["step"] + 1, step + 1)
            losses = learner.advance(checkpoints.locate(log[-1]["folder"]), path, steps)
        else:
            step, losses = 0, learner.start(path)
        _logger.info("step %d: loss %s, validation loss %s", step, *losses)
        log = [*log, {"step": step, "folder": folder, **losses._asdict()}]
        latest_version = checkpoints.commit(
            latest_version, [log[_best(log)]["folder"], folder], run=run_hash, log=log
        )
        managed_folders.keep_only(
            [checkpoints.locate(retained) for retained in latest_version.folders]
        )

    best_entry = log[_best(log)]
    losses = spark.createDataFrame(pa.Table.from_pylist(log, _LOG_SCHEMA)).coalesce(1)
    tables = {
        "model": learner.export(checkpoints.locate(best_entry["folder"])),
        "log": losses.withColumn("is_best", col("step") == best_entry["step"]),
        **artifacts,
    }

    def write_tables(folder: str) -> None:
        for name, df in tables.items():
            write_parquet(df, f"{folder}/{name}")

    result_path = VersionedOutput(spark, f"{output}/result").publish(
        write_tables, fingerprint(run_hash, log)
    )
    saved = {
        name: spark.read.schema(df.schema).parquet(f"{result_path}/{name}")
        for name, df in tables.items()
    }
    return TrainingResult(saved["model"], best_entry["step"], saved["log"])


def _best(log: Sequence[dict]) -> int:
    """Return the index of the lowest finite validation loss (earliest on ties), or 0 if none is finite."""
    losses = [entry["eval_loss"] for entry in log]
    losses = [
        loss if loss is not None and math.isfinite(loss) else math.inf
        for loss in losses
    ]
    return losses.index(min(losses))


def _is_finished(log: Sequence[dict], schedule: Schedule) -> bool:
    return bool(log) and (
        log[-1]["step"] >= schedule.last_step
        or len(log) - 1 - _best(log) >= schedule.patience
    )
