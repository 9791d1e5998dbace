"""Next-token models stored as a table of `model_name, prev_id, next_id, logit`.

The probability that token b follows token a is the softmax of logit(a, b) over the whole vocabulary.
The table is sparse: missing pairs have logit 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    nullif,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tuneloom.defaults import IGNORED_LABEL
from tuneloom.models.base import Sampler
from tuneloom.models.table_sampler import TableSampler
from tuneloom.models.tokenizers import VocabularyTokenizer
from tuneloom.operators.joins import skew_aware_join
from tuneloom.runtime.scratch import checkpoint
from tuneloom.runtime.session import broadcast_rows

_PAIR_COLUMNS = ["prev_id", "next_id"]


def adjacent_pairs(
    examples: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode examples into one row per token (`prev_id`), with the next token as `next_id` if it is a target.

    `place` is the zero-based token position. An example with no tokens still produces one row of nulls.
    """
    next_position = col("place") + 1
    if "labels" in examples.columns:
        target = nullif(get("labels", next_position), lit(IGNORED_LABEL))
    else:
        target = get("input_ids", next_position)
    tokens = examples.select(
        "*", posexplode_outer("input_ids").alias("place", "prev_id")
    )
    return tokens.select(
        *passthrough_columns, "place", "prev_id", target.alias("next_id")
    )


def with_vocabulary_flag(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add a `known` column indicating whether `next_id` is in the vocabulary."""
    vocab_ids = vocab.select(col("token_id").alias("next_id"), lit(True).alias("known"))
    return pairs.join(vocab_ids, "next_id", "left").fillna({"known": False})


def with_log_normalizer(
    weights: DataFrame, context_columns: Sequence[str], vocabulary_size: int
) -> DataFrame:
    """Add `log_z`, the log-sum-exp of the logits of all vocabulary tokens in the row's context.

    Each context has one row per possible next token, so window partitions do not grow with the training data.
    """
    window = Window.partitionBy(*context_columns)
    logit = when(col("known"), col("logit"))
    n_missing = col("_unlisted")
    max_logit = col("_top")
    missing_sum = when(n_missing > 0, n_missing * exp(-max_logit)).otherwise(0.0)
    return (
        weights.withColumns(
            {
                "_unlisted": vocabulary_size - count(logit).over(window),
                "_top": F.max(logit).over(window),
            }
        )
        .withColumn("_top", greatest(max_logit, when(n_missing > 0, 0.0)))
        .withColumn(
            "log_z",
            max_logit
            + log(zeroifnull(F.sum(exp(logit - max_logit)).over(window)) + missing_sum),
        )
        .drop("_unlisted", "_top")
    )


@dataclass(frozen=True)
class TableModel:
    """The models in a `weights` table, sharing one `vocab` table. `name` is set when a single model is selected."""

    weights: DataFrame
    vocab: DataFrame
    name: str | None = None

    def named(self, name: str) -> "TableModel":
        """Select the model with the given name."""
        return TableModel(
            self.weights.filter(col("model_name") == name), self.vocab, name
        )

    @cached_property
    def tokenizer(self) -> VocabularyTokenizer:
        return VocabularyTokenizer.from_table(self.vocab)

    @cached_property
    def token_ids(self) -> np.ndarray:
        """Vocabulary token ids in ascending order."""
        return np.array(sorted(self.tokenizer.ids.values()), np.int64)

    def logits(self) -> DataFrame:
        """Return `prev_id, next_id, logit` for a single model. Raises `ValueError` if there are several."""
        if (
            self.name is None
            and self.weights.select("model_name").distinct().count() > 1
        ):
            raise ValueError("the weights hold several models; choose one with named()")
        return self.weights.select(*_PAIR_COLUMNS, "logit")

    def sampler(self, temperature: float, top_p: float) -> Sampler:
        return TableSampler.of(self.logits(), self.token_ids, temperature, top_p)

    def total_losses(self, examples: DataFrame, by: Sequence[str]) -> DataFrame:
        """Score examples with every model in one pass by joining token pairs to an array of per-model logits."""
        is_int32 = (F.min(least(*_PAIR_COLUMNS)) >= -(2**31)) & (
            F.max(greatest(*_PAIR_COLUMNS)) < 2**31
        )
        models = (
            self.weights.groupBy("model_name")
            .agg(count("*").alias("size"), is_int32.alias("narrow"))
            .collect()
        )
        names = [model.model_name for model in models]
        # Spark packs two 32-bit join keys into one long, halving the lookup cost. Ids that overflow never match.
        key_type = "int" if all(model.narrow for model in models) else "bigint"
        join_keys = {name: col(name).try_cast(key_type) for name in _PAIR_COLUMNS}
        weights = self.weights.withColumns(join_keys)

        counts = {
            "n_examples": zeroifnull("place") == 0,
            "n_targets": col("next_id").isNotNull(),
        }
        totals = [zeroifnull(F.sum(name)).alias(name) for name in counts]
        flags = {name: flag.cast("long") for name, flag in counts.items()}
        pairs = adjacent_pairs(examples, by).withColumns(flags | join_keys)
        if len(names) * sum(model.size for model in models) <= broadcast_rows(
            examples.sparkSession
        ):
            scored = self._look_up(pairs, weights, names, hint="broadcast")
        else:
            # Look up each distinct pair once, then salt the most frequent pairs when joining back to avoid skew.
            pairs = checkpoint(
                pairs.groupBy(*by, struct(*_PAIR_COLUMNS).alias("pair")).agg(*totals)
            )
            distinct_pairs = pairs.groupBy("pair").count().select("*", "pair.*")
            pair_scores = checkpoint(
                self._look_up(distinct_pairs, weights, names, hint="merge")
            )
            scored = skew_aware_join(
                pairs, pair_scores, "pair", "count", spread_by=struct(*by, "pair")
            )

        def aggregate_loss(model_index: int) -> Column:
            log_z = coalesce(get("log_z", model_index), log(lit(len(self.token_ids))))
            nll = F.sum(
                col("n_targets") * (log_z - zeroifnull(get("logit", model_index)))
            )
            return struct(lit(names[model_index]), zeroifnull(nll))

        losses = array(*map(aggregate_loss, range(len(names)))).cast(
            "array<struct<model_name string, nll double>>"
        )
        return (
            scored.groupBy(*by)
            .agg(*totals, losses.alias("losses"))
            .select(*by, *counts, inline("losses"))
        )

    def _look_up(
        self,
        pairs: DataFrame,
        weights: DataFrame,
        model_names: Sequence[str],
        hint: str,
    ) -> DataFrame:
        """Join per-model `logit` and `log_z` arrays onto each pair. Each is null where the weights have no match."""
        flagged = with_vocabulary_flag(weights, self.vocab).repartition("prev_id")
        normalized = with_log_normalizer(
            flagged, ["model_name", "prev_id"], len(self.token_ids)
        )
        normalizers = _collect_by_model(normalized, ["prev_id"], "log_z", model_names)
        logits = _collect_by_model(weights, _PAIR_COLUMNS, "logit", model_names)
        return pairs.join(logits.hint(hint), _PAIR_COLUMNS, "left").join(
            normalizers.hint(hint), "prev_id", "left"
        )


def _collect_by_model(
    df: DataFrame, keys: Sequence[str], value_column: str, model_names: Sequence[str]
) -> DataFrame:
    """Group by `keys` and pivot `value_column` into an array with one entry per model, in `model_names` order."""
    entries = [
        F.max(when(col("model_name") == name, col(value_column)))
        for name in model_names
    ]
    return df.groupBy(*keys).agg(array(*entries).alias(value_column))
