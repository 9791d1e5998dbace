"""Word-level Wu-Manber (1994) multi-pattern search, using n-grams from benchmark items as patterns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tuneloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    list_array,
    mix,
    sizes_to_offsets,
    concat_ranges,
    build_translation_table,
)

MATCHES_TYPE = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_BLOCK_WORDS = 3
# The scan is vectorized across cursors, each covering a lane of this many words.
_LANE_WORDS = 64


@dataclass(frozen=True)
class PatternTable:
    """Shift table and hash index for the distinct patterns of a given `length`.

    `shifts` maps the hash of a block of words to the distance to the next possible pattern end. `keys` are sorted
    and prefixed with the hash of the pattern's last block, so patterns sharing a suffix form a contiguous bucket.
    Pattern `i` starts at benchmark word `starts[i]` and occurs in `items[item_offsets[i] : item_offsets[i + 1]]`.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(
        cls, words: Words, word_ids: np.ndarray, starts: np.ndarray, length: int
    ) -> "PatternTable":
        block_size = min(_BLOCK_WORDS, length)
        shifts = np.full(
            max(16 * len(words), 1 << 16),
            min(length - block_size + 1, _LANE_WORDS),
            np.uint8,
        )
        slots = _hash_ngrams(
            words, np.arange(len(words) - block_size + 1), block_size
        ) % len(shifts)
        for shift in reversed(range(shifts[0])):
            shifts[slots[starts + length - block_size - shift]] = shift

        ngrams = (
            sliding_window_view(word_ids, length)[starts]
            .view(f"V{word_ids.itemsize * length}")
            .ravel()
        )
        _, first_idx, pattern_ids = np.unique(
            ngrams, return_index=True, return_inverse=True
        )
        keys = _compute_bucket_keys(words, starts[first_idx], length)
        order = np.argsort(keys)
        pattern_ids = np.argsort(order)[pattern_ids]
        items = words.text_of(starts[np.argsort(pattern_ids)])
        return cls(
            length,
            shifts,
            keys[order],
            starts[first_idx][order],
            items,
            sizes_to_offsets(np.bincount(pattern_ids)),
        )

    def possible_starts(self, words: Words) -> np.ndarray:
        """Return candidate match starts: n-grams within a single text whose last block hashes to a zero shift."""
        block_size = min(_BLOCK_WORDS, self.length)
        cursors = np.arange(0, len(words) - self.length + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) - self.length + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_ngrams(words, cursors + self.length - block_size, block_size)
                % len(self.shifts)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts = np.concatenate(candidates)
        return starts[words.text_of(starts) == words.text_of(starts + self.length - 1)]

    def occurrences(
        self, words: Words, benchmark_words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and pattern index of each match, verified word by word to rule out hash collisions."""
        starts = self.possible_starts(words)
        keys = _compute_bucket_keys(words, starts, self.length)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = concat_ranges(bucket_starts, bucket_sizes)
        for offset in range(self.length):
            is_match = pc.equal(
                words.strings(starts + offset),
                benchmark_words.take(self.starts[pattern_ids] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids


@dataclass(frozen=True)
class Searcher:
    """Benchmark n-gram matcher. Uses one table per pattern length so short items do not limit shifts for the rest."""

    item_ids: pa.Array
    words: pa.Array
    tables: list[PatternTable]

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_words: int) -> "Searcher":
        words = Words.of(texts, _TRANSLATION_TABLE)
        strings = words.strings(np.arange(len(words)))
        n_words = np.diff(words.offsets)
        word_ids = strings.dictionary_encode().indices.to_numpy()
        lengths = np.minimum(n_words, window_words)
        tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.offsets[:-1][lengths == length],
                n_words[lengths == length] - length + 1,
            )
            tables.append(PatternTable.of(words, word_ids, starts, length))
        return cls(item_ids, strings, tables)

    @property
    def n_bytes(self) -> int:
        """Total size of the searcher's arrays in bytes."""
        arrays = [
            array
            for table in self.tables
            for name, array in vars(table).items()
            if name != "length"
        ]
        return sum(array.nbytes for array in [self.item_ids, self.words, *arrays])

    def search(self, texts: pa.Array, *others: "Searcher") -> pa.StructArray:
        """Return the word count, matched word positions and matched benchmark item IDs for each text.

        Matches from `others` are included. The texts are tokenized once and shared across all searchers.
        """
        words = Words.of(texts, _TRANSLATION_TABLE)
        is_hit = np.zeros(len(words), bool)
        text_idx, item_ids = zip(
            *[searcher.mark(words, is_hit) for searcher in (self, *others)]
        )
        text_idx = np.concatenate(text_idx)
        item_ids = pa.concat_arrays(item_ids)
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[words.text_of(hits)]).astype(np.int32)
        order = np.argsort(text_idx, kind="stable")
        fields = {
            "n_words": pa.array(np.diff(words.offsets)),
            "hit_words": list_array(np.searchsorted(hits, words.offsets), positions),
            "item_ids": list_array(
                sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))),
                item_ids.take(order),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def mark(self, words: Words, is_hit: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Flag matched words in `is_hit` in place, and return the matching (text index, item ID) pairs."""
        n_items = max(len(self.item_ids), 1)
        text_item_pairs = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, pattern_ids = table.occurrences(words, self.words)
            for offset in range(table.length):
                is_hit[starts + offset] = True
            text_idx, pattern_ids = np.divmod(
                np.unique(words.text_of(starts) * len(table.keys) + pattern_ids),
                len(table.keys),
            )
            item_starts = table.item_offsets[pattern_ids]
            sizes = (
                table.item_offsets[pattern_ids + 1] - table.item_offsets[pattern_ids]
            )
            text_item_pairs.append(
                np.repeat(text_idx, sizes) * n_items
                + table.items[concat_ranges(item_starts, sizes)]
            )
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), n_items
        )
        return text_idx, self.item_ids.take(item_idx)


def _hash_ngrams(words: Words, starts: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        hashes = hashes * GOLDEN_RATIO_64 + words.hashes(starts + offset)
    return mix(hashes)


def _compute_bucket_keys(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """Pack the hash of the last block into the high 32 bits and the hash of the prefix into the low 32 bits."""
    prefix_length = max(length - _BLOCK_WORDS, 0)
    suffix_hashes = _hash_ngrams(words, starts + prefix_length, length - prefix_length)
    return suffix_hashes << 32 | _hash_ngrams(words, starts, prefix_length) >> 32
