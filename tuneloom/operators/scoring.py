"""Model loss on tokenized examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from tuneloom.models.base import Model


def score_examples(examples: DataFrame, model: Model, key: str) -> DataFrame:
    """Compute `n_targets`, their summed loss `nll`, and `mean_loss` (null without targets) per example and model."""
    return model.total_losses(examples, [key]).select(
        key,
        "model_name",
        col("n_targets").cast("int"),
        "nll",
        try_divide("nll", "n_targets").alias("mean_loss"),
    )


def mean_loss(examples: DataFrame, model: Model, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_examples`, `n_targets` and `eval_loss` per model and group.

    All target tokens are weighted equally, so the result does not depend on how examples are batched.
    """
    return model.total_losses(examples, by).select(
        "model_name",
        *by,
        "n_examples",
        "n_targets",
        try_divide("nll", "n_targets").alias("eval_loss")
    )
