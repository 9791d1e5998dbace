"""Prune candidate pairs with compact signatures, so that a token set is shuffled only to tiles where it may match.

A signature has two parts, and neither causes false negatives. Its `prefixes` are 16-bit codes of the set's prefix
under each token order, and similar sets share a code under all of them. Its `parity` has one bit flipped per token, so
the Hamming distance of two parities is a lower bound on the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tuneloom.llm.arrays import mix
from tuneloom.llm.jaccard.tiles import (
    Similarity,
    iter_prefixes_by_order,
    build_prefix_overlap_matrix,
)

_SIGNATURES_SCHEMA = (
    "row long, size long, n_shared long, prefixes binary, parity binary"
)
_TILE_ASSIGNMENTS_SCHEMA = "row long, tile long, label long"
_PARITY_BITS_PER_TOKEN = 2


def screen_seats(
    assignments: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the `assignments` whose set may match one with another label in the same tile. Only signatures are shuffled."""
    set_signatures = sets.select("row", "size", "tokens").mapInArrow(
        partial(_compute_batch_signatures, similarity=similarity), _SIGNATURES_SCHEMA
    )
    return (
        assignments.join(set_signatures, "row")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: filter_tile_candidates(tile, similarity),
            _TILE_ASSIGNMENTS_SCHEMA,
        )
    )


def signatures(sets: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Compute the signature of each set in a non-empty batch. Every set must have enough shared tokens for a prefix."""
    tokens = sets["tokens"].flatten().to_numpy()
    sizes = sets["size"].to_numpy()
    n_shared = sets["tokens"].value_lengths().to_numpy().astype(np.int64)
    prefixes_by_set = zip(*iter_prefixes_by_order(tokens, n_shared, sizes, similarity))
    prefixes = [
        np.concatenate(set_prefixes).astype("<u2").tobytes()
        for set_prefixes in prefixes_by_set
    ]
    parity = [
        _build_parity_bitmap(hashes)
        for hashes in np.split(mix(tokens.view(np.uint64)), np.cumsum(n_shared[:-1]))
    ]
    columns = {
        "row": sets["row"],
        "size": sizes,
        "n_shared": n_shared,
        "prefixes": prefixes,
        "parity": parity,
    }
    return pa.record_batch(columns)


def filter_tile_candidates(tile: pa.Table, similarity: Similarity) -> pa.Table:
    labels = tile["label"].to_numpy()
    has_candidate = (
        screen_candidate_pairs(tile, similarity) & np.not_equal.outer(labels, labels)
    ).any(axis=1)
    return tile.select(["row", "tile", "label"]).filter(has_candidate)


def screen_candidate_pairs(
    set_signatures: pa.Table, similarity: Similarity
) -> np.ndarray:
    """Return a symmetric boolean matrix of candidate pairs, with no false negatives and few false positives."""
    sizes = set_signatures["size"].to_numpy()
    n_shared = set_signatures["n_shared"].to_numpy()
    percent = similarity.percent
    distances = _compute_hamming_distances(
        [
            np.frombuffer(bitmap, "<u8")
            for bitmap in set_signatures["parity"].to_pylist()
        ]
    )
    max_overlaps = np.minimum(
        (np.add.outer(n_shared, n_shared) - distances) // 2,
        np.minimum.outer(n_shared, n_shared),
    )
    is_candidate = (100 + percent) * max_overlaps >= percent * np.add.outer(
        sizes, sizes
    )
    codes = [
        np.frombuffer(packed, "<u2").reshape(similarity.n_orders, -1)
        for packed in set_signatures["prefixes"].to_pylist()
    ]
    for prefixes in zip(*codes):
        is_candidate &= build_prefix_overlap_matrix(prefixes)
    return is_candidate


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    return (signatures(batch, similarity) for batch in batches if len(batch))


def _build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap whose power-of-two width grows with the set, so it is as selective for long texts as for short."""
    n_bits = max(1 << (_PARITY_BITS_PER_TOKEN * len(hashes) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount((hashes % n_bits).astype(np.intp), minlength=n_bits) & 1
    ).tobytes()


def _compute_hamming_distances(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Hamming distances, XOR-folding the wider bitmap of each pair to the width of the other."""
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    distances = np.zeros((len(bitmaps),) * 2, np.int32)
    for width in np.unique(widths).tolist():
        wide_indices = np.flatnonzero(widths >= width)
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width))
                for i in wide_indices.tolist()
            ]
        )
        for i in np.flatnonzero(widths[wide_indices] == width).tolist():
            distances[wide_indices[i], wide_indices] = np.bitwise_count(
                folded ^ folded[i]
            ).sum(axis=1)
    return np.maximum(distances, distances.T)
