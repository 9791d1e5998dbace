"""Filter and verify candidate pairs within a tile, a bounded group of token sets compared by one task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tuneloom.llm.arrays import GOLDEN_RATIO_64, mix, sizes_to_offsets
from tuneloom.validation import require_positive

HASH_BITS = 56
PAIRS_SCHEMA = "row long, other long"
SCORED_PAIRS_SCHEMA = f"{PAIRS_SCHEMA}, jaccard double"


@dataclass(frozen=True)
class Similarity:
    """Settings for matching documents whose `shingle_words`-word shingles have at least `percent` Jaccard similarity.

    The other settings only affect performance: prefix filtering uses `n_orders` token orderings, a tile holds up to
    two blocks of about `block_tokens` tokens, and each shuffle step writes shingles to at most `fan_out` buckets.
    """

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3
    block_tokens: int = 500_000
    fan_out: int = 4096

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.percent > 100:
            raise ValueError(f"percent must be at most 100, not {self.percent}")
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {self.fan_out}")


def all_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return every matching pair in the tile, with the larger row id first."""
    rows = tile["row"].to_numpy()
    pairs = [(rows[:0], rows[:0], np.zeros(0))]
    for index, matches, scores in _verify_candidates(
        tile, np.arange(len(tile)), similarity
    ):
        pairs.append(
            (
                np.maximum(rows[matches], rows[index]),
                np.minimum(rows[matches], rows[index]),
                scores,
            )
        )
    return pa.table(
        [np.concatenate(values) for values in zip(*pairs)], ["row", "other", "jaccard"]
    )


def spanning_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Link rows to the lowest-`rank` row of their connected component. Rows sharing a `label` are already connected."""
    tile = tile.sort_by("rank")
    _, label_roots, inverse = np.unique(
        tile["label"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = label_roots[inverse]
    for index, matches, _ in _verify_candidates(tile, roots, similarity):
        merged_roots = np.append(roots[matches], roots[index])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    rows = tile["row"].to_numpy()
    reparented = label_roots[roots[label_roots] != label_roots]
    return pa.table({"row": rows[reparented], "other": rows[roots[reparented]]})


def build_candidate_matrix(
    tokens: np.ndarray, n_shared: np.ndarray, sizes: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return an upper-triangular mask of the pairs that pass the size filter and every ordering's prefix filter."""
    percent = similarity.percent
    candidates = (100 + percent) * np.minimum.outer(
        n_shared, n_shared
    ) >= percent * np.add.outer(sizes, sizes)
    for prefixes in iter_prefixes_by_order(tokens, n_shared, sizes, similarity):
        candidates &= build_prefix_overlap_matrix(prefixes)
    return np.triu(candidates, 1)


def iter_prefixes_by_order(
    tokens: np.ndarray, n_shared: np.ndarray, sizes: np.ndarray, similarity: Similarity
) -> Iterator[list[np.ndarray]]:
    """Yield the set prefixes for each token ordering. Each prefix is long enough to overlap any matching set."""
    # Unshared shingles sort first in every ordering and count towards the prefix length.
    prefix_sizes = n_shared - (similarity.percent * sizes + 99) // 100 + 1
    for order in range(similarity.n_orders):
        keys_by_set = np.split(
            _compute_sort_keys(tokens, order), np.cumsum(n_shared[:-1])
        )
        yield [
            np.partition(keys, n - 1)[:n] for keys, n in zip(keys_by_set, prefix_sizes)
        ]


def build_prefix_overlap_matrix(prefixes: Sequence[np.ndarray]) -> np.ndarray:
    """Return a square mask of the prefixes that share a token, using an inverted index with bitset postings."""
    n = len(prefixes)
    sizes = [len(prefix) for prefix in prefixes]
    distinct_tokens, token_ids = np.unique(
        np.concatenate(prefixes), return_inverse=True
    )
    prefix_ids = np.repeat(np.arange(n), sizes)
    postings = np.zeros((len(distinct_tokens), -(-n // 64)), "<u8")
    np.bitwise_or.at(
        postings,
        (token_ids, prefix_ids // 64),
        np.uint64(1) << (prefix_ids % 64).astype(np.uint64),
    )
    overlap_bits = np.bitwise_or.reduceat(
        postings[token_ids], sizes_to_offsets(sizes)[:-1]
    )
    return np.unpackbits(
        overlap_bits.view(np.uint8), axis=1, count=n, bitorder="little"
    ).view(bool)


def _verify_candidates(
    tile: pa.Table, groups: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index, later matches, Jaccard scores), skipping same-group pairs. Callers may merge `groups` in place."""
    token_lists = tile["tokens"].combine_chunks()
    sizes = tile["size"].to_numpy()
    tokens = token_lists.flatten().to_numpy()
    n_shared = token_lists.value_lengths().to_numpy().astype(np.int64)
    candidates = build_candidate_matrix(tokens, n_shared, sizes, similarity)
    encoded = token_lists.flatten().dictionary_encode()
    token_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), np.cumsum(n_shared[:-1])
    )
    in_probe_set = np.zeros(len(encoded.dictionary), bool)
    for index in np.flatnonzero(candidates.any(axis=1)):
        candidate_indices = np.flatnonzero(
            candidates[index] & (groups != groups[index])
        )
        if not len(candidate_indices):
            continue
        in_probe_set[token_sets[index]] = True
        token_hits = in_probe_set[
            np.concatenate(
                [token_sets[candidate] for candidate in candidate_indices.tolist()]
            )
        ]
        in_probe_set[token_sets[index]] = False
        overlaps = np.add.reduceat(
            token_hits,
            sizes_to_offsets(n_shared[candidate_indices])[:-1],
            dtype=np.int64,
        )
        union_sizes = sizes[index] + sizes[candidate_indices] - overlaps
        is_match = 100 * overlaps >= similarity.percent * union_sizes
        if is_match.any():
            yield index, candidate_indices[is_match], overlaps[is_match] / union_sizes[
                is_match
            ]


def _compute_sort_keys(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return keys that sort tokens by ascending frequency class, then by a hash specific to this ordering."""
    if order == 0:
        return tokens
    rehashed = mix((tokens + order).view(np.uint64) * GOLDEN_RATIO_64) >> (
        64 - HASH_BITS
    )
    return tokens >> HASH_BITS << HASH_BITS | rehashed.view(np.int64)
