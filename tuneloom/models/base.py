"""Model interfaces used by the evaluation and inference jobs."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Samples next tokens, given batch row indices, each row's last token and one random value in [0, 1) per row.
SampleFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Sampler(Protocol):
    """A model with fixed sampling settings. It is pickled and runs inside Spark tasks."""

    #: The maximum number of prompts per call to `begin`.
    batch_size: int

    def begin(self, prompts: pa.ListArray) -> SampleFn:
        """Return a sampling function for a batch of tokenized prompts."""


class Model(Protocol):
    """One or more named next-token models. See `TableModel` and `FunctionModel`."""

    def total_losses(self, examples: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return `n_examples`, `n_targets` and `nll` (total negative log-likelihood) per group and `model_name`.

        Every id in `input_ids` except the first is a target, unless a `labels` column marks it as ignored.
        """

    def sampler(self, temperature: float, top_p: float) -> Sampler:
        """Return a nucleus sampler over the most likely tokens whose cumulative probability reaches `top_p`."""


#: Floating-point tolerance when checking whether the cumulative probability has reached `top_p`.
TOP_P_TOLERANCE = 1e-9
