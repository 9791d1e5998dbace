"""Binary hashed n-gram features for text.

Each text is tokenized three ways: lowercased words, which capture its topic; runs of punctuation between words;
and word shapes such as "Aaaa," or "AAA!!". The last two capture style and generalize to out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tuneloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    mix,
    sizes_to_offsets,
    find_run_offsets,
    chunk_texts,
    build_translation_table,
)
from tuneloom.llm.expressions import ASCII_WHITESPACE
from tuneloom.validation import require_positive

_BLANKS = ASCII_WHITESPACE.encode()
_PUNCTUATION = string.punctuation.encode()
_SHAPE_CLASSES = {
    b" ": _BLANKS,
    b"A": string.ascii_uppercase.encode(),
    b"a": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    b"0": string.digits.encode(),
}
_NOT_PUNCTUATION = bytes(byte for byte in range(256) if byte not in _PUNCTUATION)
_TRANSLATION_TABLES = (
    build_translation_table(_BLANKS + _PUNCTUATION),
    bytes.maketrans(_NOT_PUNCTUATION, b" " * len(_NOT_PUNCTUATION)),
    bytes.maketrans(
        b"".join(_SHAPE_CLASSES.values()),
        b"".join(symbol * len(chars) for symbol, chars in _SHAPE_CLASSES.items()),
    ),
)
# Hash texts in chunks small enough for the intermediate arrays to fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 18
_MAX_BITS = 24


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format: row `r` has ones in columns `features[offsets[r]:offsets[r + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. Each row's result, including rounding, is independent of other rows."""
        sums = np.zeros(len(self))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            vector.take(self.features), self.offsets[nonempty_rows], dtype=np.float64
        )
        return sums

    def lengths(self, squared_scales: np.ndarray) -> np.ndarray:
        """Return each row's L2 norm after column scaling, or 1 for all-zero rows to avoid division by zero."""
        norms = np.sqrt(self.dot(squared_scales))
        return np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class NGrams:
    """N-grams of up to `longest` tokens, hashed into `2 ** bits` features to bound the model size."""

    longest: int = 2
    bits: int = 20

    def __post_init__(self) -> None:
        require_positive(longest=self.longest, bits=self.bits)
        if self.bits > _MAX_BITS:
            raise ValueError(f"bits must be at most {_MAX_BITS}, not {self.bits}")

    @property
    def n_features(self) -> int:
        return 1 << self.bits

    def indicators(self, texts: pa.Array) -> SparseBinaryMatrix:
        """Return one feature row per text in a non-empty batch. Null and blank texts have no features."""
        features, sizes = zip(
            *[
                self._distinct(texts[chunk])
                for chunk in chunk_texts(texts, _HASH_CHUNK_BYTES)
            ]
        )
        return SparseBinaryMatrix(
            np.concatenate(features), sizes_to_offsets(np.concatenate(sizes))
        )

    def _distinct(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        key_type = np.min_scalar_type(len(texts) << self.bits)
        keys = []
        for table_index, translation_table in enumerate(_TRANSLATION_TABLES):
            words = Words.of(texts, translation_table)
            row_prefixes = np.repeat(
                np.arange(len(texts), dtype=key_type) << self.bits,
                np.diff(words.offsets),
            )
            ngram_hashes = token_hashes = mix(words.hashes() + np.uint64(table_index))
            for length in range(1, self.longest + 1):
                if length > 1:
                    ngram_hashes = (
                        ngram_hashes[:-1] * GOLDEN_RATIO_64 + token_hashes[length - 1 :]
                    )
                start_rows = row_prefixes[: len(ngram_hashes)]
                end_rows = row_prefixes[length - 1 :]
                keys.append(
                    (start_rows | (ngram_hashes >> (64 - self.bits)).astype(key_type))[
                        start_rows == end_rows
                    ]
                )
        sorted_keys = np.sort(np.concatenate(keys))
        unique_keys = sorted_keys[find_run_offsets(sorted_keys)[:-1]]
        sizes = np.bincount(
            (unique_keys >> self.bits).astype(np.intp), minlength=len(texts)
        )
        return (unique_keys & (self.n_features - 1)).astype(np.int32), sizes
