"""Fine-tune a frozen table model with a low-rank adapter (Hu et al., "LoRA", 2021).

The adapted logit of token b after token a is the base logit plus `down[a] . up[b]`. Each task computes a partial
gradient over its contexts and Spark sums them. Only the adapter, sized by the vocabulary, is sent to executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from tuneloom.defaults import TRAINING_SEED
from tuneloom.models.function_model import ForwardFn, FunctionModel
from tuneloom.models.lists import from_matrix, parent_indices, to_matrix
from tuneloom.models.table_model import TableModel
from tuneloom.models.tokenizers import collect_vocabulary
from tuneloom.models.training import Losses
from tuneloom.runtime.scratch import checkpoint, ship_package
from tuneloom.runtime.session import MAX_MODEL_BYTES, require_within_limit, unless_set
from tuneloom.runtime.task_table import TaskTable
from tuneloom.sources.parquet import write_parquet

# The maximum number of dense logits a task holds in memory, and the minimum that justifies a separate task.
_BLOCK_CELLS, _TASK_CELLS = 1 << 20, 1 << 22
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class AdapterSettings:
    """Adapter rank and AdamW optimizer hyperparameters."""

    rank: int = 16
    learning_rate: float = 0.1
    warmup_steps: int = 2
    weight_decay: float = 0.01
    seed: int = TRAINING_SEED

    def rate_at(self, step: int, max_steps: int | None) -> float:
        """Return the learning rate at `step`: linear warmup, then linear decay towards zero if `max_steps` is set."""
        warmup_factor = step / max(self.warmup_steps, 1)
        decay_factor = (
            (max_steps + 1 - step) / max(max_steps + 1 - self.warmup_steps, 1)
            if max_steps
            else 1
        )
        return self.learning_rate * min(warmup_factor, decay_factor)


class _AdapterState(NamedTuple):
    """Per-token training state: concatenated `down` and `up` weights, their gradient, and Adam's moment estimates."""

    adapter: np.ndarray
    gradient: np.ndarray
    mean: np.ndarray
    square: np.ndarray


class AdapterLearner:
    """Trains an adapter on token pair `counts`, excluding pairs with an out-of-vocabulary id."""

    def __init__(
        self,
        counts: DataFrame,
        base: TableModel,
        max_steps: int | None,
        settings: AdapterSettings,
    ):
        self.spark = counts.sparkSession
        require_within_limit(
            self.spark,
            MAX_MODEL_BYTES,
            base.token_ids.nbytes * 2 * settings.rank,
            "the adapter",
        )
        self.token_ids = base.token_ids
        self.max_steps = max_steps
        self.settings = settings
        self.contexts = checkpoint(_group_by_context(counts, base))
        self._last_saved: dict[str, _AdapterState] = {}
        ship_package(self.spark)

    def start(self, folder: str) -> Losses:
        shape = len(self.token_ids), self.settings.rank
        down = np.random.default_rng(self.settings.seed).normal(
            0, self.settings.rank**-0.5, shape
        )
        # Zero-initialize `up` so the adapted model starts out identical to the base model.
        adapter = np.hstack([down, np.zeros(shape)])
        gradient, losses = self._gradient(adapter)
        self._save(
            _AdapterState(
                adapter, gradient, np.zeros_like(adapter), np.zeros_like(adapter)
            ),
            folder,
        )
        return losses

    def advance(self, previous: str, folder: str, steps: range) -> Losses:
        adapter, gradient, exp_avg, exp_avg_sq = self._last_saved.get(
            previous
        ) or self._load(previous)
        for step in steps:
            exp_avg = _BETA_1 * exp_avg + (1 - _BETA_1) * gradient
            exp_avg_sq = _BETA_2 * exp_avg_sq + (1 - _BETA_2) * gradient**2
            update = (
                exp_avg
                / (1 - _BETA_1**step)
                / (np.sqrt(exp_avg_sq / (1 - _BETA_2**step)) + _EPSILON)
            )
            learning_rate = self.settings.rate_at(step, self.max_steps)
            adapter = adapter - learning_rate * (
                update + self.settings.weight_decay * adapter
            )
            gradient, losses = self._gradient(adapter)
        self._save(_AdapterState(adapter, gradient, exp_avg, exp_avg_sq), folder)
        return losses

    def export(self, folder: str) -> DataFrame:
        rank = self.settings.rank
        down = F.slice("adapter", 1, rank)
        up = F.slice("adapter", rank + 1, rank)
        return self._read(folder).select("token_id", down.alias("down"), up.alias("up"))

    def _gradient(self, adapter: np.ndarray) -> tuple[np.ndarray, Losses]:
        """Compute the gradient of the mean training loss, plus the training and validation losses, in one pass."""
        parts = self.contexts.mapInArrow(
            partial(_task_sums, self.token_ids, adapter),
            "place long, sums array<double>",
        )
        sums = np.zeros((len(adapter), adapter.shape[1] + 4))
        elementwise_sum = expr(
            f"array({', '.join(f'sum(sums[{i}])' for i in range(sums.shape[1]))})"
        )
        # Each context's `followers` array grows with the data, so send workers one block at a time, not a partition.
        with unless_set(
            self.spark, {_BATCH_ROWS: str(_rows_per_block(self.token_ids))}
        ):
            aggregated = (
                parts.groupBy("place").agg(elementwise_sum.alias("sums")).toArrow()
            )
        sums[aggregated["place"].to_numpy()] = to_matrix(
            aggregated["sums"], sums.shape[1]
        )
        train_nll, n_train, val_nll, n_val = sums[:, -4:].sum(axis=0).tolist()
        losses = Losses(
            train_nll / n_train if n_train else None, val_nll / n_val if n_val else None
        )
        return sums[:, :-4] / max(n_train, 1), losses

    def _save(self, state: _AdapterState, folder: str) -> None:
        columns = {
            name: from_matrix(matrix) for name, matrix in state._asdict().items()
        }
        write_parquet(
            self.spark.createDataFrame(
                pa.table({"token_id": self.token_ids, **columns})
            ).coalesce(1),
            folder,
        )
        self._last_saved = {folder: state}

    def _read(self, folder: str) -> DataFrame:
        schema = ", ".join(
            [
                "token_id bigint",
                *[f"{name} array<double>" for name in _AdapterState._fields],
            ]
        )
        return self.spark.read.schema(schema).parquet(folder)

    def _load(self, folder: str) -> _AdapterState:
        state_table = collect_vocabulary(self._read(folder))
        return _AdapterState(
            *[
                to_matrix(state_table[name], 2 * self.settings.rank)
                for name in _AdapterState._fields
            ]
        )


def apply_adapter(
    base: TableModel, adapter: DataFrame, name: str = "adapted"
) -> FunctionModel:
    """Apply a saved adapter (`token_id, down, up`) to `base`, returning a model for evaluation and generation."""
    adapter_table = collect_vocabulary(adapter)
    if (
        not adapter_table["token_id"].to_pylist()
        == base.token_ids.tolist()
        == list(range(len(adapter_table)))
    ):
        raise ValueError(
            "the adapter and its base model need the same token ids, numbered from 0 without gaps"
        )
    down, up = (
        to_matrix(adapter_table[column], len(adapter_table[column][0]))
        for column in ("down", "up")
    )
    weights = TaskTable.of(
        base.logits().filter(col("next_id").between(0, len(adapter_table) - 1))
    )

    def load() -> ForwardFn:
        prev_ids, next_ids, base_logits = (
            column.to_numpy() for column in weights.read().sort_by("prev_id").columns
        )
        offsets = np.searchsorted(prev_ids, np.arange(len(down) + 1))

        def forward(
            ids: np.ndarray, mask: np.ndarray, output_mask: np.ndarray
        ) -> np.ndarray:
            logits = down[ids[output_mask]] @ up.T
            for row, token_id in zip(logits, ids[output_mask]):
                context_slice = slice(offsets[token_id], offsets[token_id + 1])
                row[next_ids[context_slice]] += base_logits[context_slice]
            return logits

        return forward

    return FunctionModel(name, load)


def _group_by_context(counts: DataFrame, base: TableModel) -> DataFrame:
    """Group pairs into one row per observed context token, with at most one entry per vocabulary token."""
    pairs = counts.join(base.logits(), ["prev_id", "next_id"], "full").fillna(0)
    for join_key in ("prev_id", "next_id"):
        pairs = pairs.join(
            base.vocab.select(col("token_id").alias(join_key)), join_key, "semi"
        )
    # These rows are few but compute-heavy, so set the partition count explicitly instead of relying on byte size.
    n_tasks = min(
        len(base.token_ids) ** 2 // _TASK_CELLS + 1,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        pairs.repartition(n_tasks, "prev_id")
        .groupBy("prev_id")
        .agg(
            sort_array(
                collect_list(struct("next_id", "logit", "n_train", "n_val"))
            ).alias("followers"),
            F.sum(col("n_train") + col("n_val")).alias("n"),
        )
        .filter(col("n") > 0)
        .sortWithinPartitions("prev_id")
    )


def _rows_per_block(token_ids: np.ndarray) -> int:
    return max(_BLOCK_CELLS // len(token_ids), 1)


def _task_sums(
    token_ids: np.ndarray, adapter: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-token sums: the gradient, then the loss and target count for training and validation."""
    rank = adapter.shape[1] // 2
    down, up = np.hsplit(adapter.astype(np.float32), 2)
    sums = np.zeros((len(token_ids), 2 * rank + 4))
    block_rows = _rows_per_block(token_ids)
    for block in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        context_indices = np.searchsorted(token_ids, block["prev_id"].to_numpy())
        rows = parent_indices(block["followers"])
        next_ids, base_logits, n_train, n_val = (
            field.to_numpy() for field in block["followers"].flatten().flatten()
        )
        pair_indices = rows, np.searchsorted(token_ids, next_ids)

        logits = down[context_indices] @ up.T
        logits[pair_indices] += base_logits
        logits -= logits.max(axis=1, keepdims=True)
        weights = np.exp(logits)
        normalizers = weights.sum(axis=1)
        nll = np.log(normalizers)[rows] - logits[pair_indices]
        context_sums = [
            np.bincount(rows, values)
            for values in (n_train * nll, n_train, n_val * nll, n_val)
        ]
        sums[context_indices, -4:] = np.column_stack(context_sums)

        # The loss gradient with respect to a logit is the pair's expected count minus its observed count.
        weights *= (context_sums[1] / normalizers).astype(np.float32)[:, None]
        weights[pair_indices] -= n_train
        sums[context_indices, :rank] = weights @ up
        sums[:, rank : 2 * rank] += weights.T @ down[context_indices]
    # Round to multiples of 2**-20 so the total does not depend on the order in which partial sums are added.
    yield pa.record_batch(
        {
            "place": np.arange(len(sums)),
            "sums": from_matrix(np.round(sums * 2**20) / 2**20),
        }
    )
