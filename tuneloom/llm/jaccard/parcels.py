"""Shuffle (row number, token) pairs in packed binary batches, which is far cheaper than one shuffle row per pair."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tuneloom.llm.arrays import sizes_to_offsets, find_run_offsets

PACKED_PAIRS_SCHEMA = "bucket long, parcel binary"


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes each pair to its `destination`, one of `n_buckets`, in one or more shuffles.

    The bucket count grows with the corpus, so writing to every bucket would soon shrink batches to single pairs. Each
    sender therefore emits at most `fan_out` batches. With more buckets than that, a batch goes to an intermediate
    bucket among its `stride` destinations, which merges many senders' batches and repartitions with a smaller stride.
    """

    destination: Callable[[np.ndarray, np.ndarray], np.ndarray]
    n_buckets: int
    fan_out: int

    @property
    def strides(self) -> list[int]:
        """The stride of each hop: decreasing powers of two ending in 1, so that each divides the previous one."""
        bucket_bits = (self.n_buckets - 1).bit_length()
        bits_per_hop = self.fan_out.bit_length() - 1
        return [
            1 << shift for shift in range(bucket_bits - bits_per_hop, 0, -bits_per_hop)
        ] + [1]

    def send(
        self, rows: np.ndarray, tokens: np.ndarray, sender: int, hop: int = 0
    ) -> pa.RecordBatch:
        buckets = self.destination(rows, tokens)
        stride = self.strides[hop]
        return _pack_pairs(buckets // stride * stride + sender % stride, rows, tokens)

    def deliver(self, packed_pairs: DataFrame) -> GroupedData:
        """Run the remaining shuffle hops, and group the packed pairs by their final bucket."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: pa.table(
                self.send(*unpack_pairs(table), table["bucket"][0].as_py(), hop)
            )

        for hop in range(1, len(self.strides)):
            packed_pairs = packed_pairs.groupBy("bucket").applyInArrow(
                make_relay(hop), PACKED_PAIRS_SCHEMA
            )
        return packed_pairs.groupBy("bucket")


def _pack_pairs(
    buckets: np.ndarray, rows: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    """Pack the pairs into one shuffle row per bucket, transposed into byte planes so that row numbers compress well."""
    keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    order, buckets = keys & 0xFFFFFFFF, keys >> 32
    pairs = np.column_stack([rows[order], tokens[order]]).view(np.uint8)
    offsets = find_run_offsets(buckets)
    payloads = [
        pairs[start:stop].T.tobytes() for start, stop in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]], "parcel": pa.array(payloads, pa.binary())}
    )


def unpack_pairs(packed_pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(16, -1)
        for payload in packed_pairs["parcel"]
    ]
    offsets = sizes_to_offsets([payload.shape[1] for payload in planes])
    pairs = np.empty((offsets[-1], 16), np.uint8)
    for payload, (start, stop) in zip(planes, pairwise(offsets.tolist())):
        pairs[start:stop] = payload.T
    rows, tokens = pairs.view(np.int64).T
    return rows, tokens.copy()
