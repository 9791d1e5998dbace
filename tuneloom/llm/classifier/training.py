"""Train the classifier on all labelled rows in three distributed passes.

1. Count each n-gram's document frequency per class to compute the log-count ratios.
2. Partition the texts into blocks of bounded size, minimize each block's hinge loss in a task, and average the
   solutions (Zhang, Duchi and Wainwright, 2013). The solution is exact if all texts fit in one block.
3. Score the 10% of texts held out from the first two passes, and calibrate the margins to log-odds.

Tasks pre-aggregate their vectors before the shuffle, so the driver only collects model-sized aggregates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    isnotnull,
    octet_length,
    pmod,
    xxhash64,
)

from tuneloom.functions.columns import ColumnOrName, column
from tuneloom.llm.arrays import chunk_texts
from tuneloom.llm.classifier.features import NGrams
from tuneloom.llm.classifier.model import Classifier
from tuneloom.llm.classifier.solvers import fit_hinge, fit_sigmoid
from tuneloom.llm.expressions import null_to_empty
from tuneloom.llm.workspace import workspace
from tuneloom.operators.joins import broadcast_if_small, join_sparse_lookup
from tuneloom.runtime.scratch import ship_package, stage
from tuneloom.validation import require_positive

_CALIBRATION_FOLDS = 10
_MARGIN_DIGITS = 2
_COUNT_CHUNK_BYTES = 4 << 20
# Per-example memory overhead in a task, excluding the text.
_EXAMPLE_BYTES = 64
# Weights are summed in fixed point with this unit, so the result does not depend on task completion order.
_WEIGHT_UNIT = 2.0**-30
_SPARSE_VECTOR_SCHEMA = "place int, value long"


@dataclass(frozen=True)
class Training:
    """Training settings. `smoothing` is added to every count, and `cost` is the inverse regularization strength.

    Each task trains on about `block_bytes` of text until it converges to `tolerance` or reaches `max_epochs`.
    """

    ngrams: NGrams = NGrams()
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.01
    max_epochs: int = 200
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        require_positive(
            **{name: value for name, value in vars(self).items() if name != "ngrams"}
        )


def is_held_out(doc_id: ColumnOrName, n_folds: int = 5) -> Column:
    """Flag one in `n_folds` ids for the holdout set, using the CRC-32 of the id string. Null ids are held out."""
    return (
        crc32(null_to_empty(column(doc_id).cast("string")).cast("binary")) % n_folds
        == 0
    )


def with_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `text` and `label` of each labelled document. A document with both labels produces two rows."""
    labels_df = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("label"),
    )
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return join_sparse_lookup(
        texts_df, broadcast_if_small(stage(labels_df.dropna().distinct())), "id"
    ).drop("id")


def train_classifier(
    labelled_df: DataFrame,
    settings: Training = Training(),
    label_column: str = "label",
    text_column: str = "text",
) -> Classifier:
    """Train a binary classifier with label 0 or false as the negative class. Unlabelled rows are skipped.

    Null text is treated as empty. Rows are deduplicated by text and label so that duplicates cannot dominate
    training. With no rows, every score is 0.5; with only one class, all scores are biased toward it. The model is
    independent of row order and partitioning.
    """
    spark = labelled_df.sparkSession
    ship_package(spark)
    label = column(label_column).cast("boolean").alias("label")
    examples = labelled_df.select(
        null_to_empty(column(text_column)).alias("text"), label
    ).filter(isnotnull("label"))
    with workspace(spark) as materialize:
        examples = materialize(examples.distinct().withColumn("key", xxhash64("text")))
        is_calibration = pmod("key", _CALIBRATION_FOLDS) == 0
        ratios = compute_log_count_ratios(examples.filter(~is_calibration), settings)
        weights, bias = _fit_averaged_weights(
            examples.filter(~is_calibration), ratios, settings
        )
        slope, intercept = _fit_calibration(
            examples.filter(is_calibration),
            Classifier(settings.ngrams, ratios, weights, bias),
        )
    return Classifier(
        settings.ngrams, ratios, slope * weights, slope * bias + intercept
    )


def compute_log_count_ratios(examples: DataFrame, settings: Training) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in positive versus negative texts.

    Unseen features carry no information and get a ratio of 0.
    """
    n_features = settings.ngrams.n_features
    counts_df = examples.select("text", "label").mapInArrow(
        partial(_count_features_by_class, ngrams=settings.ngrams), _SPARSE_VECTOR_SCHEMA
    )
    counts = _sum_sparse_vectors(counts_df, 2 * n_features).reshape(2, n_features)
    seen = counts.any(axis=0)
    ratios = np.zeros(n_features, np.float32)
    negative, positive = counts[:, seen] + settings.smoothing
    ratios[seen] = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    return ratios


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch], ngrams: NGrams
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts as one sparse vector: negative class first, then positive."""
    counts = np.zeros(2 * ngrams.n_features, np.int64)
    for examples in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES)
    ):
        matrix = ngrams.indicators(examples["text"])
        labels = examples["label"].to_numpy(zero_copy_only=False)
        np.add.at(
            counts,
            matrix.features
            + np.repeat(labels * ngrams.n_features, np.diff(matrix.offsets)),
            1,
        )
    yield from _to_sparse_table(counts).to_batches()


def _fit_averaged_weights(
    examples: DataFrame, ratios: np.ndarray, settings: Training
) -> tuple[np.ndarray, float]:
    n_bytes = (
        examples.agg(F.sum(octet_length("text").cast("long") + _EXAMPLE_BYTES)).first()[
            0
        ]
        or 1
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

    def fit_block(block: pa.Table) -> pa.Table:
        """Return a sparse vector of the block's weights, its bias, and a 1 that counts blocks for averaging."""
        block = block.sort_by([("key", "ascending"), ("label", "ascending")])
        matrix = settings.ngrams.indicators(block["text"].combine_chunks())
        signs = 2 * block["label"].to_numpy() - 1
        weights, bias = fit_hinge(
            matrix,
            broadcast_ratios.value,
            signs,
            settings.cost,
            settings.tolerance,
            settings.max_epochs,
        )
        return _to_sparse_table(
            np.rint(np.append(weights, [bias, 1]) / _WEIGHT_UNIT).astype(np.int64)
        )

    blocks_df = examples.withColumn(
        "block", pmod(xxhash64("key"), n_blocks).cast("int")
    )
    solutions_df = (
        blocks_df.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(fit_block, _SPARSE_VECTOR_SCHEMA)
    )
    sums = _sum_sparse_vectors(solutions_df, len(ratios) + 2)
    means = sums[:-1] / max(sums[-1], 1)
    return means[:-1].astype(np.float32), float(means[-1])


def _fit_calibration(examples: DataFrame, model: Classifier) -> tuple[float, float]:
    """Fit the sigmoid to counts grouped by rounded margin. Margins are bounded, which bounds the number of groups."""
    margin = F.round(
        model.margin_of(examples.sparkSession, col("text")), _MARGIN_DIGITS
    )
    counts_df = (
        examples.select(margin.alias("margin"), "label")
        .groupBy("margin")
        .agg(count_if("label"), count("*"))
    )
    return fit_sigmoid(
        *[values.to_numpy() for values in counts_df.toArrow().sort_by("margin").columns]
    )


def _to_sparse_table(vector: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(vector)
    return pa.table({"place": indices.astype(np.int32), "value": vector[indices]})


def _sum_sparse_vectors(vectors_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse vectors into a dense array of length `size`."""
    sums = vectors_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
