"""Encode documents as token sets sorted by ascending frequency class.

A token packs a shingle's 56-bit hash with its frequency class in the high byte. The frequency class is the bit
length of the document frequency. Shingles unique to one document cannot be in an intersection, so they are only counted.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline

from tuneloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    list_array,
    mix,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    sort_segments,
    chunk_texts,
    build_translation_table,
)
from tuneloom.llm.expressions import ASCII_WHITESPACE
from tuneloom.llm.jaccard.parcels import PACKED_PAIRS_SCHEMA, ShuffleRoute, unpack_pairs
from tuneloom.llm.jaccard.tiles import HASH_BITS, Similarity
from tuneloom.llm.workspace import Materializer

_TRANSLATION_TABLE = build_translation_table(ASCII_WHITESPACE.encode())
_HASH_CHUNK_BYTES = 1 << 18
_BLOCK_BYTES = 8 << 20
_BUCKET_TOKENS = 1 << 20
# A shingle is hot if it occurs in at least this many documents of a block. The top _MAX_HOT_SHINGLES are salted.
_HOT_SHINGLE_THRESHOLD = 16
_MAX_HOT_SHINGLES = 1 << 20

_SUMMARIES_SCHEMA = (
    "row long, n_shingles long, digest binary, hot array<long>, hot_counts array<long>"
)
_TOKEN_SETS_SCHEMA = "row long, size long, commonness double, tokens array<long>"


def summarize_shingles(
    texts: DataFrame, shingle_words: int, materialize: Materializer
) -> DataFrame:
    """Compute each row's `n_shingles` and shingle set `digest`. Each block's first row also lists its hot shingles."""
    return materialize(
        texts.mapInArrow(
            partial(_summarize_batches, shingle_words=shingle_words), _SUMMARIES_SCHEMA
        )
    )


def build_token_sets(
    texts: DataFrame,
    summaries: DataFrame,
    selected_rows: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Build token sets for the `selected_rows` (`row`, `n_shingles`) with enough shared shingles to have a match.

    `size` counts all shingles, `tokens` lists the shared ones in ascending order, and `commonness` is the mean
    frequency class.
    """
    sc = texts.sparkSession.sparkContext
    n_tokens = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(n_tokens // _BUCKET_TOKENS + 1, 2 * sc.defaultParallelism)
    hot = sc.broadcast(_collect_hot_tokens(summaries))
    shingle_route = ShuffleRoute(
        partial(_bucket_by_shingle, n_buckets=n_buckets), n_buckets, similarity.fan_out
    )
    row_route = ShuffleRoute(
        lambda rows, _: _bucket_by_row(rows, n_buckets), n_buckets, similarity.fan_out
    )
    partition_fn = partial(
        _partition_shingles,
        shingle_words=similarity.shingle_words,
        hot=hot,
        route=shingle_route,
    )
    by_shingle = shingle_route.deliver(
        texts.mapInArrow(partition_fn, PACKED_PAIRS_SCHEMA)
    )
    by_row = row_route.deliver(
        by_shingle.applyInArrow(
            lambda packed: _emit_shared_tokens(packed, row_route), PACKED_PAIRS_SCHEMA
        )
    )
    sizes = selected_rows.select(
        _bucket_by_row(col("row"), n_buckets).alias("bucket"), "row", "n_shingles"
    ).groupBy("bucket")
    return by_row.cogroup(sizes).applyInArrow(
        lambda packed, rows: _assemble_token_sets(packed, rows, similarity),
        _TOKEN_SETS_SCHEMA,
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text."""
    chunk_results = [
        _build_chunk_shingle_sets(texts[chunk], shingle_words)
        for chunk in chunk_texts(texts, _HASH_CHUNK_BYTES)
    ]
    hashes, sizes = zip(*chunk_results)
    return np.concatenate(hashes), np.concatenate(sizes)


def _build_chunk_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, _TRANSLATION_TABLE)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `shingle_words` words still yields a single shingle.
    padded_offsets = sizes_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = mix(words.hashes())
    rolling_hashes = padded
    for shift in range(1, shingle_words):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = (
        mix(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
        >> (64 - HASH_BITS)
    ).view(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    sort_segments(hashes, sizes_to_offsets(n_shingles))
    distinct_indices = find_run_offsets(text_indices, hashes)[:-1]
    return hashes[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(texts)
    )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in _split_into_blocks(batches):
        hashes, sizes = build_shingle_sets(block["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(sizes_to_offsets(sizes).tolist())
        ]
        distinct_hashes, counts = np.unique(hashes, return_counts=True)
        is_hot = counts >= _HOT_SHINGLE_THRESHOLD
        hot_offsets = np.append(0, np.full(len(block), is_hot.sum()))
        yield pa.record_batch(
            {
                "row": block["row"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "hot": list_array(hot_offsets, distinct_hashes[is_hot]),
                "hot_counts": list_array(hot_offsets, counts[is_hot]),
            }
        )


def _collect_hot_tokens(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the hashes and tokens of the top `_MAX_HOT_SHINGLES` hot shingles, sorted by hash."""
    by_shingle = summaries.select(inline(arrays_zip("hot", "hot_counts"))).groupBy(
        "hot"
    )
    top_shingles = (
        by_shingle.agg(F.sum("hot_counts").alias("n"))
        .orderBy(desc("n"), "hot")
        .limit(_MAX_HOT_SHINGLES)
    )
    table = top_shingles.toArrow().sort_by("hot")
    return table["hot"].to_numpy(), _encode_tokens(
        table["hot"].to_numpy(), table["n"].to_numpy()
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    hot: Broadcast,
    route: ShuffleRoute,
) -> Iterator[pa.RecordBatch]:
    """Partition (row, shingle hash) pairs for the shuffle, replacing hot shingle hashes with their tokens."""
    hot_hashes, hot_tokens = hot.value
    hot_prefilter = np.zeros(16 * len(hot_hashes) + 1, bool)
    hot_prefilter[hot_hashes % len(hot_prefilter)] = True
    for block in _split_into_blocks(batches):
        hashes, sizes = build_shingle_sets(block["text"], shingle_words)
        candidates = np.flatnonzero(hot_prefilter[hashes % len(hot_prefilter)])
        hot_indices = np.searchsorted(hot_hashes, hashes[candidates], "right") - 1
        is_hot = hot_hashes[hot_indices] == hashes[candidates]
        hashes[candidates[is_hot]], rows = (
            hot_tokens[hot_indices[is_hot]],
            block["row"].to_numpy(),
        )
        yield route.send(
            np.repeat(rows, sizes), hashes, sender=xxhash.xxh32_intdigest(rows)
        )


def _emit_shared_tokens(packed: pa.Table, route: ShuffleRoute) -> pa.Table:
    """Count the shingles in one bucket and emit (row, token) pairs for those in more than one document."""
    rows, hashes = unpack_pairs(packed)
    order = np.argsort(hashes)
    run_lengths = np.diff(find_run_offsets(hashes[order]))
    counts = np.empty(len(hashes), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    is_shared = (counts > 1) | (hashes >> HASH_BITS > 0)
    rows = rows[is_shared]
    hashes = hashes[is_shared]
    counts = counts[is_shared]
    tokens = np.where(hashes >> HASH_BITS > 0, hashes, _encode_tokens(hashes, counts))
    return pa.Table.from_batches(
        [route.send(rows, tokens, sender=packed["bucket"][0].as_py())]
    )


def _assemble_token_sets(
    packed: pa.Table, selected_rows: pa.Table, similarity: Similarity
) -> pa.Table:
    token_rows, tokens = unpack_pairs(packed)
    order = np.argsort(token_rows, kind="stable")
    token_rows = token_rows[order]
    rows = selected_rows["row"].to_numpy()
    sizes = selected_rows["n_shingles"].to_numpy()
    starts = np.searchsorted(token_rows, rows)
    n_shared = np.searchsorted(token_rows, rows, "right") - starts
    can_match = 100 * n_shared >= similarity.percent * sizes
    tokens = tokens[order[concat_ranges(starts[can_match], n_shared[can_match])]]
    offsets = sizes_to_offsets(n_shared[can_match])
    sort_segments(tokens, offsets)
    mean_freq_class = (
        np.diff(sizes_to_offsets(tokens >> HASH_BITS)[offsets]) / sizes[can_match]
    )
    return pa.table(
        {
            "row": rows[can_match],
            "size": sizes[can_match],
            "commonness": mean_freq_class,
            "tokens": list_array(offsets, tokens),
        }
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], _BLOCK_BYTES)
    )


def _encode_tokens(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.int64) << HASH_BITS | hashes


def _bucket_by_row[Rows: (Column, np.ndarray)](rows: Rows, n_buckets: int) -> Rows:
    """Hash row ids to buckets with one Lehmer generator step, giving identical results in Spark and NumPy."""
    prime = (1 << 31) - 1
    return (rows % prime + prime) % prime * 48271 % prime % n_buckets


def _bucket_by_shingle(
    rows: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Bucket shingles by hash for counting. Hot shingles already have a frequency class and are salted by row."""
    buckets = hashes % n_buckets
    hot_indices = np.flatnonzero(hashes >> HASH_BITS)
    buckets[hot_indices] = _bucket_by_row(rows[hot_indices], n_buckets)
    return buckets
