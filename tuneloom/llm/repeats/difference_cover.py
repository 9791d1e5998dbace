"""Suffix sorting with the difference cover {1, 2} modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_CHUNK_BYTES = 1 << 19


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first `depth` symbols. All `symbols` must be positive."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    # The first half of the sample must end in a padded triple so that comparisons do not continue into the second.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    order, ranks = _rank_triples(text, sample)
    if depth > 3 and ranks[order[-1]] < len(sample):
        order = suffix_array(ranks, -(-depth // 3))
    sample = sample[order]
    return _merge_unsampled_suffixes(text, sample[sample < n])


def mark_repeated_prefixes(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of eligible positions whose next `length` bytes also occur at another eligible position."""
    suffixes = suffix_array(data.astype(np.int64) + 1, length)
    suffixes = suffixes[eligible[suffixes]]
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    chunk_size = max(_COMPARE_CHUNK_BYTES // length, 1)
    for chunk_start in range(0, len(suffixes), chunk_size):
        positions = suffixes[chunk_start : chunk_start + chunk_size + 1]
        prefixes = windows[positions]
        matches = np.flatnonzero((prefixes[1:] == prefixes[:-1]).all(axis=1))
        is_repeated[positions[matches]] = is_repeated[positions[matches + 1]] = True
    return is_repeated


def _rank_triples(
    text: np.ndarray, sample: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and 1-based dense ranks of the triples starting at the `sample` positions."""
    base = int(text.max()) + 1
    pairs = text[sample] * base + text[1:][sample]
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs * base + text[2:][sample]
    order = _fast_argsort(triples)
    triples = triples[order]
    ranks = np.ones(len(sample), np.int64)
    ranks[order[1:]] = np.cumsum(triples[1:] != triples[:-1]) + 1
    return order, ranks


def _merge_unsampled_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes at multiples of 3, and merge them into the sorted `sample`.

    Advancing one or two symbols puts both an unsampled and a sampled suffix at sampled positions with known ranks.
    """
    n, base = len(text) - 3, len(sample) + 1
    ranks = np.zeros(len(text), np.int64)
    ranks[sample] = np.arange(1, base)
    one_step_keys = text[:-1] * base + ranks[1:]
    unsampled = 3 * _fast_argsort(one_step_keys[0:n:3])
    # A position just before a sampled one may have no rank yet, so compare such positions by their one-step keys.
    next_keys = one_step_keys[1:]
    if int(text.max() + 1) ** 2 * base >= 1 << 63:
        next_keys = np.unique(next_keys, return_inverse=True)[1]
    two_step_keys = text[:-2] * (next_keys.max() + 1) + next_keys

    insert_positions = np.searchsorted(
        np.sort(one_step_keys[1:n:3]), one_step_keys[unsampled]
    )
    insert_positions += np.searchsorted(
        np.sort(two_step_keys[2:n:3]), two_step_keys[unsampled]
    )
    # Suffixes that tie up to the sort depth may compare inconsistently; any order among them is valid.
    return np.insert(sample, np.maximum.accumulate(insert_positions), unsampled)


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort `keys`, packing indices into the low bits when they fit, since a plain sort is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
