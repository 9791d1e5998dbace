"""Tokenization and BM25 scoring. Integer arithmetic keeps scores and ties deterministic across machines.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms are identified by a
64-bit hash: with ten billion distinct terms, a query term's collision probability is about one in two billion.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, log

from tuneloom.llm.arrays import (
    Words,
    sizes_to_offsets,
    find_run_offsets,
    sort_segments,
    build_translation_table,
)

#: Upper bound on a term's impact in any document.
MAX_IMPACT = 1_000_000

_ALPHABET = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class TermVectors:
    """Sparse vectors in CSR layout: vector `v` has the sorted `terms[offsets[v]:offsets[v + 1]]` and their `values`."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counted(cls, texts: pa.Array) -> "TermVectors":
        """Build a term frequency vector for each text. Null texts produce empty vectors."""
        words = Words.of(texts, _ALPHABET)
        terms = words.hashes().view(np.int64)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        sort_segments(terms, words.offsets)
        run_offsets = find_run_offsets(text_idx, terms)
        return cls(
            terms[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, words.offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values_at(self, vector_idx: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the value for each (vector, term) pair, or 0 if the term is absent.

        Uses a vectorized binary search. The selected vectors must be non-empty.
        """
        low = self.offsets[vector_idx]
        high = self.offsets[vector_idx + 1] - 1
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            is_greater = self.terms[middle] > terms
            low = np.where(is_greater, low, middle)
            high = np.where(is_greater, middle - 1, high)
        return np.where(self.terms[low] == terms, self.values[low], 0)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation `k1` in tenths, and length normalization `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )

    def impacts(self, counts: TermVectors, n_docs: int, n_terms: int) -> TermVectors:
        """Compute ``1e9 * tf // (1000 * tf + k1_tenths * m)``, where `m` is the length normalization in percent.

        `n_docs` is the number of documents with at least one term, and `n_terms` is their total term occurrences.
        """
        # Use Python integers because document length times document count can overflow int64.
        doc_lengths = np.diff(sizes_to_offsets(counts.values)[counts.offsets]).astype(
            object
        )
        length_norms = (
            100
            - self.b_percent
            + self.b_percent * n_docs * doc_lengths // max(n_terms, 1)
        ).astype(np.int64)
        saturation = 1000 * counts.values + np.repeat(
            self.k1_tenths * length_norms, counts.sizes
        )
        return TermVectors(
            counts.terms,
            1000 * MAX_IMPACT * counts.values // saturation,
            counts.offsets,
        )


def idf_weight(doc_freq: Column, n_docs: int) -> Column:
    """Return a term's inverse document frequency in thousandths, rounded down. The result is never negative."""
    return floor(1000 * log(lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))
