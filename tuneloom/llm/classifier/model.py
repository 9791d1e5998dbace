"""The trained classifier and shuffle-free DataFrame scoring.

Scores depend only on the text, so identical texts get the same score. Null and blank texts have no features and
are scored by the bias alone. A Python worker needs about 20 times the size of the largest text in memory.
"""

from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp

from tuneloom.llm.arrays import chunk_texts
from tuneloom.llm.classifier.features import NGrams
from tuneloom.llm.corpus import wrap_in_struct, field, unwrap_struct
from tuneloom.llm.model_files import load_arrays, save_arrays
from tuneloom.runtime.scratch import ship_package

#: Set below 0.5 because dropping a good document is assumed to cost more than keeping a bad one.
THRESHOLD = 0.3

_SCORE_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True, eq=False)
class Classifier:
    """A linear model over n-gram indicators that are scaled by `ratios` and L2-normalized."""

    ngrams: NGrams
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        matrix, (squared_ratios, scaled_weights) = (
            self.ngrams.indicators(texts),
            self._lookups,
        )
        return matrix.dot(scaled_weights) / matrix.lengths(squared_ratios) + self.bias

    def margin_of(self, spark: SparkSession, text: Column) -> Column:
        """Return `margins` as a column expression. The broadcast model holds two values per feature."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def compute_margins(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.margins(texts[c])
                        for c in chunk_texts(texts, _SCORE_CHUNK_BYTES)
                    ]
                )
            )

        # Mark the UDF nondeterministic so Spark does not duplicate it when pushing down a filter on its result.
        return compute_margins.asNondeterministic()(text)

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the model to `path`, replacing any existing model."""
        params = {"ratios": self.ratios, "weights": self.weights, "bias": self.bias}
        return save_arrays(spark, path, ngrams=astuple(self.ngrams), **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        arrays = load_arrays(spark, path)
        return cls(
            NGrams(*arrays["ngrams"].tolist()),
            arrays["ratios"],
            arrays["weights"],
            arrays["bias"].item(),
        )

    @cached_property
    def _lookups(self) -> tuple[np.ndarray, np.ndarray]:
        return self.ratios**2, self.ratios * self.weights


def score_documents(
    docs: DataFrame, model: Classifier, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column with the estimated probability of label 1, replacing any existing `score` column."""
    return unwrap_struct(_add_scores(docs, model, text_column), score=col("score"))


def drop_low_scores(
    docs: DataFrame,
    model: Classifier,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving the input columns."""
    return unwrap_struct(
        _add_scores(docs, model, text_column).filter(col("score") >= threshold)
    )


def _add_scores(docs: DataFrame, model: Classifier, text_column: str) -> DataFrame:
    return wrap_in_struct(docs).withColumn(
        "score", 1 / (1 + exp(-model.margin_of(docs.sparkSession, field(text_column))))
    )
