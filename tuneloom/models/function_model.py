"""Wrapper for any causal language model that can be loaded in Python, such as a Torch or ONNX model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, zeroifnull

from tuneloom.defaults import IGNORED_LABEL, MODEL_BATCH_SIZE, PAD_ID
from tuneloom.models.base import TOP_P_TOLERANCE, SampleFn, Sampler
from tuneloom.models.lists import list_lengths, pad_lists
from tuneloom.runtime.scratch import ship_package
from tuneloom.runtime.task_table import WorkerCachedValue
from tuneloom.validation import require_positive

#: A forward pass over a padded batch. Takes three matrices of the same shape: token ids, the attention mask and
#: an output mask. Returns next-token logits for each position selected by the output mask, in row-major order.
#:
#: To keep state such as a key-value cache during generation, it may also define `begin(ids, mask)`,
#: which takes a batch of left-padded prompts and returns a `StepFn`.
ForwardFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
#: Returns next-token logits, given the indices of a batch's unfinished rows and their last tokens. On the
#: first step, these are the last tokens of the prompts.
StepFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class FunctionModel:
    """Wraps a forward function. `load` runs on executors, once per Python worker, so Spark never ships the weights."""

    def __init__(
        self,
        name: str,
        load: Callable[[], ForwardFn],
        batch_size: int = MODEL_BATCH_SIZE,
    ):
        require_positive(batch_size=batch_size)
        self.name = name
        self.forward = WorkerCachedValue(load)
        self.batch_size = batch_size

    def total_losses(self, examples: DataFrame, by: Sequence[str]) -> DataFrame:
        @arrow_udf("n_targets long, nll double")
        def score(ids: pa.Array, labels: pa.Array) -> pa.Array:
            n_targets = np.zeros(len(ids), np.int64)
            nll = np.zeros(len(ids))
            # Batch examples of similar length together to minimize padding.
            length_order = np.argsort(list_lengths(ids), kind="stable")
            for rows in np.split(
                length_order, range(self.batch_size, len(ids), self.batch_size)
            ):
                n_targets[rows], nll[rows] = _score(
                    self.forward.get(), ids.take(rows), labels.take(rows)
                )
            return pa.StructArray.from_arrays([n_targets, nll], ["n_targets", "nll"])

        ship_package(examples.sparkSession)
        label_column = "labels" if "labels" in examples.columns else "input_ids"
        scored = examples.withColumn("_score", score("input_ids", label_column))
        return scored.groupBy(*by).agg(
            lit(self.name).alias("model_name"),
            count("*").alias("n_examples"),
            zeroifnull(F.sum("_score.n_targets")).alias("n_targets"),
            zeroifnull(F.sum("_score.nll")).alias("nll"),
        )

    def sampler(self, temperature: float, top_p: float) -> Sampler:
        return _FunctionSampler(self.forward, self.batch_size, temperature, top_p)


@dataclass(frozen=True)
class _FunctionSampler:
    forward: WorkerCachedValue[ForwardFn]
    batch_size: int
    temperature: float
    top_p: float

    def begin(self, prompts: pa.ListArray) -> SampleFn:
        forward, (ids, mask) = self.forward.get(), pad_lists(prompts, PAD_ID, "left")
        step = (
            forward.begin(ids, mask)
            if hasattr(forward, "begin")
            else _make_stateless_step(forward, ids, mask)
        )
        return lambda rows, last_ids, draws: self._draw(
            step(rows, last_ids).astype(np.float64), draws
        )

    def _draw(self, logits: np.ndarray, draws: np.ndarray) -> np.ndarray:
        weights = np.exp(
            (logits - logits.max(axis=1, keepdims=True)) / self.temperature
        )
        totals = weights.sum(axis=1, keepdims=True)
        rows = np.arange(len(logits))[:, None]
        # Tokens below this threshold have a combined probability under 1 - top_p, so skip sorting them.
        n_candidates = (
            (weights >= (1 - self.top_p) * totals / logits.shape[1]).sum(axis=1).max()
        )
        candidates = np.sort(
            np.argpartition(-logits, n_candidates - 1)[:, :n_candidates]
        )
        sorted_ids = candidates[
            rows, np.argsort(-logits[rows, candidates], kind="stable")
        ]
        cumsum = np.cumsum(weights[rows, sorted_ids], axis=1)
        cutoff = (cumsum < (self.top_p - TOP_P_TOLERANCE) * totals).sum(
            axis=1, keepdims=True
        )
        return sorted_ids[
            rows,
            (cumsum <= draws[:, None] * cumsum[rows, cutoff]).sum(
                axis=1, keepdims=True
            ),
        ].ravel()


def _make_stateless_step(
    forward: ForwardFn, ids: np.ndarray, mask: np.ndarray
) -> StepFn:
    """Return a step function that reruns the forward pass on the full sequence of each unfinished row."""
    ids, mask, active_rows = ids[:, :-1], mask[:, :-1], np.arange(len(ids))

    def step(rows: np.ndarray, last_ids: np.ndarray) -> np.ndarray:
        nonlocal ids, mask, active_rows
        keep, active_rows = np.isin(active_rows, rows), rows
        ids, mask = np.column_stack([ids[keep], last_ids]), np.column_stack(
            [mask[keep], np.ones(len(rows), bool)]
        )
        output_mask = np.zeros_like(mask)
        output_mask[:, -1] = True
        return forward(ids, mask, output_mask)

    return step


def _score(
    forward: ForwardFn, ids: pa.ListArray, labels: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target count and total loss for each example."""
    targets = np.roll(pad_lists(labels, IGNORED_LABEL)[0], -1, axis=1)
    targets[:, -1:] = IGNORED_LABEL
    target_mask = targets != IGNORED_LABEL
    losses = np.zeros(target_mask.shape)
    if target_mask.any():
        logits = forward(*pad_lists(ids, PAD_ID), target_mask).astype(np.float64)
        logits -= logits.max(axis=1, keepdims=True)
        losses[target_mask] = (
            np.log(np.exp(logits).sum(axis=1))
            - logits[np.arange(len(logits)), targets[target_mask]]
        )
    return target_mask.sum(axis=1), losses.sum(axis=1)
