"""Train a table model on token pair counts, storing the parameters in a DataFrame."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tuneloom.models.table_model import with_log_normalizer, with_vocabulary_flag
from tuneloom.models.training import Losses
from tuneloom.sources.parquet import write_parquet

_STATE_SCHEMA = (
    "prev_id bigint, next_id bigint, n_train bigint, n_val bigint, "
    "known boolean, observed double, logit double, log_z double"
)


@dataclass(frozen=True)
class NextTokenLearner:
    """Fits one logit per pair seen in training, using iterative scaling (Darroch and Ratcliff, 1972).

    Logits are initialized from the counts with additive `smoothing`. Each step moves a pair's log-probability
    towards its observed log-frequency by `learning_rate` times the difference. This shifts probability mass away
    from unseen pairs, which helps at first but eventually overfits, so use the validation loss for early stopping.
    """

    counts: DataFrame
    vocab: DataFrame
    vocabulary_size: int
    smoothing: float = 0.01
    learning_rate: float = 1.0

    def start(self, folder: str) -> Losses:
        n_train = col("n_train")
        frequency = try_divide(
            n_train,
            F.sum(when(col("known"), n_train)).over(Window.partitionBy("prev_id")),
        )
        state = with_vocabulary_flag(self.counts, self.vocab).withColumns(
            {
                "observed": when(n_train > 0, log(frequency)),
                "logit": log1p(n_train / self.smoothing),
            }
        )
        return self._save(self._normalized(state), folder)

    def advance(self, previous: str, folder: str, steps: range) -> Losses:
        state = self._load(previous)
        residual = zeroifnull(col("observed") - (col("logit") - col("log_z")))
        # Contexts are independent, so all steps up to the next evaluation share one shuffle.
        for _ in steps:
            state = self._normalized(
                state.withColumn("logit", col("logit") + self.learning_rate * residual)
            )
        return self._save(state, folder)

    def export(self, folder: str) -> DataFrame:
        # Floating-point sums vary slightly with summation order, so round the logits to keep
        # the saved model reproducible across runs.
        train_pairs = self._load(folder).filter(col("n_train") > 0)
        return train_pairs.select(
            "prev_id", "next_id", F.round("logit", 6).alias("logit")
        )

    def _normalized(self, state: DataFrame) -> DataFrame:
        # Out-of-vocabulary next tokens are excluded from the normalizer, so pin them to their observed frequency.
        oov_logit = when(~col("known"), col("observed") + col("log_z"))
        normalized = with_log_normalizer(state, ["prev_id"], self.vocabulary_size)
        return normalized.withColumn("logit", coalesce(oov_logit, "logit"))

    def _load(self, folder: str) -> DataFrame:
        return self.counts.sparkSession.read.schema(_STATE_SCHEMA).parquet(folder)

    def _save(self, state: DataFrame, folder: str) -> Losses:
        write_parquet(state, folder)
        return Losses(
            *self._load(folder).agg(_mean_loss("n_train"), _mean_loss("n_val")).first()
        )


def _mean_loss(count_column: str) -> Column:
    return F.round(
        try_divide(
            F.sum(col(count_column) * (col("log_z") - col("logit"))),
            F.sum(count_column),
        ),
        9,
    )
