"""NumPy views of Arrow text batches for byte- and word-level processing in Spark tasks."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LIMB_BYTES + 1)], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each segment of `values` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark stores much faster than a numeric array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps any other bytes in `separators` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text `t` spans the batch-wide word indices `offsets[t]:offsets[t + 1]`."""

    data: bytes
    #: Interleaved start and end byte offsets of each word in `data`.
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, text_offsets = get_text_buffers(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        )
        normalized = data.tobytes().translate(translation_table) + b" " * _LIMB_BYTES
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(
            normalized, edges, np.searchsorted(edges, text_offsets, "right") // 2
        )

    def __len__(self) -> int:
        return len(self.edges) // 2

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, indices, "right") - 1

    def strings(self, indices: np.ndarray) -> pa.Array:
        if not len(self):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        return words_and_gaps.take(2 * indices)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, reading eight bytes at a time."""
        starts = self.edges[0::2][indices]
        lengths = self.edges[1::2][indices] - starts
        limb_view = np.ndarray(
            len(self.data) - _LIMB_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        hashes = (
            mix(limb_view[starts] & _LIMB_MASKS[np.minimum(lengths, _LIMB_BYTES)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )

        long_words = np.flatnonzero(lengths > _LIMB_BYTES)
        n_extra_limbs = (lengths[long_words] - 1) // _LIMB_BYTES
        word_ids = np.repeat(long_words, n_extra_limbs)
        offsets = concat_ranges(1, n_extra_limbs) * _LIMB_BYTES
        limbs = (
            limb_view[starts[word_ids] + offsets]
            & _LIMB_MASKS[np.minimum(lengths[word_ids] - offsets, _LIMB_BYTES)]
        )
        np.add.at(hashes, word_ids, mix(mix(limbs) + offsets.view(np.uint64)))
        return hashes
