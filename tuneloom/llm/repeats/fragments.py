"""Executor-side processing of fragments: text ranges whose suffixes all belong to the same sort bucket.

A suffix's window is its first `length` bytes. Its anchor (minimizer) is the minimum hash of the substrings starting
at the first `reach` positions of that window. Identical windows have the same anchor, as do most adjacent windows.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from tuneloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    binary_array,
    concat_ranges,
    find_run_offsets,
    get_text_buffers,
    chunk_texts,
    build_translation_table,
)
from tuneloom.llm.expressions import ASCII_WHITESPACE
from tuneloom.llm.repeats.difference_cover import mark_repeated_prefixes

#: The suffixes of text `row` that start at byte offsets from `start` (inclusive) to `stop` (exclusive).
SUFFIX_RANGE_SCHEMA = "row long, start int, stop int"
FRAGMENT_SCHEMA = f"{SUFFIX_RANGE_SCHEMA}, anchor long, digest binary"
#: Size in bytes of an encoded word.
WORD_BYTES = 4

_HASH_CHUNK_BYTES = 1 << 16
_ENCODE_CHUNK_BYTES = 1 << 20
_ALPHABET = build_translation_table(ASCII_WHITESPACE.encode())


def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `data` on whitespace, lowercase A-Z, and replace each word with a fixed-width hash."""
    for texts in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["data"], _ENCODE_CHUNK_BYTES)
    ):
        words = Words.of(texts["data"], _ALPHABET)
        codes = (words.hashes() >> 64 - 8 * WORD_BYTES).astype(f"<u{WORD_BYTES}")
        yield pa.record_batch(
            {"row": texts["row"], "data": binary_array(codes, words.offsets)}
        )


def cut_fragments(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split (`row`, `data`) records into fragments that cover each suffix of at least `length` bytes exactly once."""
    for batch in batches:
        fragment_batches = [
            fragments
            for chunk in chunk_texts(batch["data"], _HASH_CHUNK_BYTES)
            for fragments in _generate_fragments(batch[chunk], length, reach)
        ]
        if fragment_batches:
            yield from pa.Table.from_batches(
                fragment_batches
            ).combine_chunks().to_batches()


def find_duplicate_windows(fragments: pa.Table, length: int) -> pa.Table:
    """Return the ranges of suffixes whose window occurs more than once in `fragments`."""
    data, offsets = get_text_buffers(fragments["data"].combine_chunks())
    eligible = np.zeros(len(data), bool)
    eligible[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    positions = np.flatnonzero(mark_repeated_prefixes(data, eligible, length))
    fragment_idx = np.searchsorted(offsets, positions, "right") - 1
    run_offsets = find_run_offsets(fragment_idx, positions - np.arange(len(positions)))
    positions = positions[run_offsets[:-1]]
    fragment_idx = fragment_idx[run_offsets[:-1]]
    starts = (
        positions - offsets[fragment_idx] + fragments["start"].to_numpy()[fragment_idx]
    )
    return pa.table(
        _suffix_ranges(
            fragments["row"].to_numpy()[fragment_idx], starts, np.diff(run_offsets)
        )
    )


def _generate_fragments(
    texts: pa.RecordBatch, length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = get_text_buffers(texts["data"])
    limits = offsets[1:] - length + 1
    view = memoryview(data)
    for chunk_start in range(0, len(data) - length + 1, _HASH_CHUNK_BYTES):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _HASH_CHUNK_BYTES + length - 1],
            length - reach + 1,
        )
        anchors = _sliding_minima(hashes, reach)
        boundaries = (
            _find_fragment_boundaries(
                hashes, anchors, np.concatenate([offsets, limits]) - chunk_start, reach
            )
            + chunk_start
        )
        text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        has_full_window = boundaries[:-1] < limits[text_idx]
        starts, stops, text_idx = (
            boundaries[:-1][has_full_window],
            boundaries[1:][has_full_window],
            text_idx[has_full_window],
        )
        digests = [
            xxhash.xxh3_128_digest(view[a : b + length - 1])
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
        yield pa.record_batch(
            _suffix_ranges(
                texts["row"].to_numpy()[text_idx],
                starts - offsets[text_idx],
                stops - starts,
            )
            | {
                "anchor": anchors[starts - chunk_start].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_fragment_boundaries(
    hashes: np.ndarray, anchors: np.ndarray, text_boundaries: np.ndarray, reach: int
) -> np.ndarray:
    """Return fragment boundaries such that an anchor with only one fragment has no duplicate windows."""
    boundaries = np.union1d(
        find_run_offsets(anchors), text_boundaries.clip(0, len(anchors))
    )
    # Only in periodic text does the anchor stay the same after its substring slides out of the window. In that case,
    # split long runs into parts of bounded size, then split each part again, since it may contain duplicate windows.
    recurrences = (
        np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[1:]) & (anchors[:-1] == anchors[1:])
        )
        + 1
    )
    if not len(recurrences):
        return boundaries
    n_parts = -(-np.diff(boundaries) // reach)
    boundaries = np.append(
        np.repeat(boundaries[:-1], n_parts) + concat_ranges(0, n_parts) * reach,
        boundaries[-1],
    )
    return np.union1d(
        boundaries,
        recurrences.take(
            np.searchsorted(recurrences, boundaries, "right"), mode="clip"
        ),
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    powers, inverses = _hash_powers(1 << (len(data) + 2).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[2 : len(data) + 2], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(prefix_sums) - width
    ]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return values


@cache
def _hash_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(n, GOLDEN_RATIO_64)), np.cumprod(np.full(n, inverse))


def _suffix_ranges(
    row_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "row": row_ids,
        "start": starts.astype(np.int32),
        "stop": (starts + sizes).astype(np.int32),
    }
