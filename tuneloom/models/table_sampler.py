"""Top-p sampling from a table model. Spark precomputes the candidates, so each sample is a lookup."""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    exp,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tuneloom.models.base import TOP_P_TOLERANCE, SampleFn
from tuneloom.runtime.task_table import WorkerCachedValue, TaskTable


def build_token_runs(weights: DataFrame, token_ids: np.ndarray) -> DataFrame:
    """Run-length encode the vocabulary's logits per `prev_id`: `size` tokens from index `first` share one `logit`.

    Each token in `weights` is a run of length 1, and each gap between them is a single zero-logit run, so
    the result stays as sparse as the weights.
    """
    indices = weights.sparkSession.createDataFrame(
        pa.table({"next_id": token_ids, "place": np.arange(len(token_ids))})
    )
    index = col("place")
    window = Window.partitionBy("prev_id").orderBy("place")

    def make_run(start: Column, end: Column, logit: Column) -> Column:
        return struct(
            start.alias("first"), (end - start).alias("size"), logit.alias("logit")
        )

    leading_gap = make_run(
        when(lag(index).over(window).isNull(), 0).otherwise(index), index, lit(0.0)
    )
    token_run = make_run(index, index + 1, col("logit"))
    next_gap = make_run(
        index + 1, lead(index, default=len(token_ids)).over(window), lit(0.0)
    )
    runs = weights.join(indices, "next_id").select(
        "prev_id", array(leading_gap, token_run, next_gap).alias("runs")
    )
    return runs.select("prev_id", inline("runs")).filter(col("size") > 0)


def filter_top_p_runs(runs: DataFrame, temperature: float, top_p: float) -> DataFrame:
    """Keep each context's most likely tokens until their probability reaches `top_p`, breaking ties by lowest id.

    In the result, `share` is a run's per-token probability and `low` is the cumulative probability of earlier runs.
    """
    context_window = Window.partitionBy("prev_id")
    preceding_window = context_window.orderBy(desc("logit"), "first").rowsBetween(
        Window.unboundedPreceding, -1
    )
    size = col("size")
    weight = col("weight")
    lower_bound = col("low")
    total = F.sum(size * weight).over(context_window)
    remaining_weight = col("wanted") - lower_bound
    return (
        runs.withColumn(
            "weight",
            exp((col("logit") - F.max("logit").over(context_window)) / temperature),
        )
        .withColumn("low", zeroifnull(F.sum(size * weight).over(preceding_window)))
        .withColumn("wanted", (top_p - TOP_P_TOLERANCE) * total)
        .filter(remaining_weight > 0)
        .withColumn("size", ceil(least(size, remaining_weight / weight)))
        .select(
            "prev_id",
            "first",
            "size",
            (lower_bound / total).alias("low"),
            (weight / total).alias("share"),
        )
    )


class _Line(NamedTuple):
    """The concatenated cumulative distributions (CDFs) of all contexts, where context i spans [i, i + 1)."""

    contexts: np.ndarray
    low: np.ndarray
    first: np.ndarray
    size: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, table: TaskTable, n_fallback_tokens: int) -> "_Line":
        runs = table.read().sort_by([("prev_id", "ascending"), ("low", "ascending")])
        contexts, context_indices = np.unique(
            runs["prev_id"].to_numpy(), return_inverse=True
        )
        # Append a fallback context with a single uniform run, for tokens that have no next-token entries.
        return cls(
            contexts,
            np.append(context_indices + runs["low"].to_numpy(), len(contexts)),
            np.append(runs["first"].to_numpy(), 0),
            np.append(runs["size"].to_numpy(), n_fallback_tokens),
            np.append(runs["share"].to_numpy(), 1 / n_fallback_tokens),
        )


@dataclass(frozen=True)
class TableSampler:
    """Samples from the last token's runs, or uniformly from the lowest ids if it has none."""

    line: WorkerCachedValue[_Line]
    token_ids: np.ndarray
    batch_size: int = 100_000

    @classmethod
    def of(
        cls, weights: DataFrame, token_ids: np.ndarray, temperature: float, top_p: float
    ) -> "TableSampler":
        runs = TaskTable.of(
            filter_top_p_runs(build_token_runs(weights, token_ids), temperature, top_p)
        )
        n_fallback_tokens = math.ceil((top_p - TOP_P_TOLERANCE) * len(token_ids))
        return cls(
            WorkerCachedValue(partial(_Line.of, runs, n_fallback_tokens)), token_ids
        )

    def begin(self, prompts: pa.ListArray) -> SampleFn:
        return self._pick

    def _pick(
        self, rows: np.ndarray, last_ids: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        cdf = self.line.get()
        context_indices = np.searchsorted(cdf.contexts, last_ids)
        has_runs = (
            np.searchsorted(cdf.contexts, last_ids, side="right") > context_indices
        )
        search_keys = np.where(has_runs, context_indices, len(cdf.contexts)) + draws
        run_indices = np.searchsorted(cdf.low, search_keys, side="right") - 1
        offsets = np.minimum(
            (search_keys - cdf.low[run_indices]) / cdf.share[run_indices],
            cdf.size[run_indices] - 1,
        )
        return self.token_ids[cdf.first[run_indices] + offsets.astype(np.int64)]
