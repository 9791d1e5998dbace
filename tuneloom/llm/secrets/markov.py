"""Second-order character Markov models that distinguish random strings from ordinary identifiers."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tuneloom.llm.arrays import get_text_buffers
from tuneloom.runtime.scratch import ship_package

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Symbol 0 represents both the start of a string and any byte outside the alphabet.
_N_SYMBOLS = len(ALPHABET) + 1
_SYMBOLS = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])


@dataclass(frozen=True)
class RandomnessModel:
    """Natural-log likelihood ratio (random vs. ordinary) of each trigram's last character given the first two."""

    log_ratios: np.ndarray

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 30) -> "RandomnessModel":
        """Fit both models on the `text` and `is_random` columns, skipping rows where either is null.

        Trigrams are counted in Spark, so only a fixed-size table is collected to the driver. Each context backs
        off to the next lower order, weighted as `smoothing` pseudo-counts.
        """
        ship_package(samples.sparkSession)
        labelled = samples.select("text", col("is_random").cast("long")).dropna()
        totals = (
            labelled.mapInArrow(_count_trigrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
        )
        table = totals.toArrow()
        counts = np.zeros(2 * _N_SYMBOLS**3)
        counts[table["cell"].to_numpy()] = table["n"].to_numpy()
        p_ordinary, p_random = (
            _estimate_probabilities(c, smoothing)
            for c in counts.reshape(2, *[_N_SYMBOLS] * 3)
        )
        return cls(np.log(p_random / p_ordinary).astype(np.float32).ravel())

    def scores(self, texts: Sequence[str], window: int = 16) -> np.ndarray:
        """Return each text's log-likelihood ratio. Positive scores favor the random-string model.

        The score is the maximum over the full text and every sliding window of `window` characters, so a key
        embedded in a long path is still detected.
        """
        trigrams, text_ids = _extract_trigrams(pa.array(texts, pa.large_string()))
        ratios = self.log_ratios[trigrams].astype(np.float64)
        scores = np.bincount(text_ids, ratios, len(texts))
        prefix_sums = np.append(0, np.cumsum(ratios))
        starts = np.flatnonzero(
            text_ids[: max(len(text_ids) - window + 1, 0)] == text_ids[window - 1 :]
        )
        np.maximum.at(
            scores, text_ids[starts], prefix_sums[starts + window] - prefix_sums[starts]
        )
        return scores


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the id of the trigram ending at it and the index of its source text."""
    data, offsets = get_text_buffers(texts)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    symbols = _SYMBOLS[data]
    positions = np.arange(len(data)) - offsets[text_ids]
    prev1 = np.roll(symbols, 1) * (positions >= 1)
    prev2 = np.roll(symbols, 2) * (positions >= 2)
    return (prev2 * _N_SYMBOLS + prev1) * _N_SYMBOLS + symbols, text_ids


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trigrams, text_ids = _extract_trigrams(batch["text"])
        bins, counts = np.unique(
            batch["is_random"].to_numpy()[text_ids] * _N_SYMBOLS**3 + trigrams,
            return_counts=True,
        )
        yield pa.record_batch({"cell": bins, "n": counts})


def _estimate_probabilities(trigram_counts: np.ndarray, smoothing: float) -> np.ndarray:
    estimate = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        estimate = (counts + smoothing * estimate) / (
            counts.sum(axis=-1, keepdims=True) + smoothing
        )
    return estimate
