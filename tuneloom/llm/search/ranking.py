"""Per-partition top-k ranking: prune documents by score upper bound and score the remaining candidates exactly."""

import numpy as np
import pyarrow as pa

from tuneloom.llm.arrays import (
    chunk_by_size,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    get_text_buffers,
)
from tuneloom.llm.search.scoring import TermVectors
from tuneloom.llm.search.sketches import Sketching

_RANK_ORDER = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
_LOOKUP_BATCH_SIZE = 1 << 18


class TopKCollector:
    """Track the running top `k` documents per query. Each query must be a non-empty vector of term weights."""

    def __init__(self, queries: TermVectors, k: int, sketching: Sketching):
        self.queries = queries
        self.k = k
        self.sketching = sketching
        #: Rows of `query`, `doc_id` and `score` in rank order; None until a document has been scored.
        self.table: pa.Table | None = None
        #: Minimum competitive score per query: its k-th highest score, or 1 until it has k results.
        self.thresholds = np.ones(len(queries), np.int64)
        self.n_rescored = 0

    def consider(self, docs: pa.RecordBatch) -> None:
        """Score index rows in growing batches by descending upper bound, until no remaining bound meets the threshold.

        Candidates whose bound equals the threshold are still scored, since ties are broken by ascending id.
        """
        all_bounds = self.sketching.upper_bounds(
            *get_text_buffers(docs["sketch"]), self.queries
        )
        query_idx, doc_idx = np.nonzero(all_bounds >= self.thresholds[:, None])
        doc_idx = doc_idx[np.lexsort((-all_bounds[query_idx, doc_idx], query_idx))]
        bounds = all_bounds[query_idx, doc_idx]
        bound_ranks = concat_ranges(0, np.bincount(query_idx))
        impacts = _decode_impacts(docs)
        pending = np.arange(len(query_idx))
        rank_limit = self.k
        while len(pending):
            in_batch = bound_ranks[pending] < rank_limit
            batch = pending[in_batch]
            pending = pending[~in_batch]
            rank_limit = 2 * rank_limit
            self._admit(
                query_idx[batch],
                docs["doc_id"].take(doc_idx[batch]),
                self._scores(impacts, query_idx[batch], doc_idx[batch]),
            )
            pending = pending[bounds[pending] >= self.thresholds[query_idx[pending]]]

    def _scores(
        self, impacts: TermVectors, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        self.n_rescored += len(query_idx)
        sizes = self.queries.sizes[query_idx]
        scores = np.empty(len(query_idx), np.int64)
        for chunk in chunk_by_size(sizes, _LOOKUP_BATCH_SIZE):
            term_idx = concat_ranges(
                self.queries.offsets[query_idx[chunk]], sizes[chunk]
            )
            term_impacts = impacts.values_at(
                np.repeat(doc_idx[chunk], sizes[chunk]), self.queries.terms[term_idx]
            )
            scores[chunk] = np.add.reduceat(
                self.queries.values[term_idx] * term_impacts,
                sizes_to_offsets(sizes[chunk])[:-1],
            )
        return scores

    def _admit(
        self, query_idx: np.ndarray, doc_ids: pa.Array, scores: np.ndarray
    ) -> None:
        new_hits = pa.table(
            {"query": query_idx, "doc_id": doc_ids, "score": scores}
        ).filter(scores >= self.thresholds[query_idx])
        ranked = (
            new_hits if self.table is None else pa.concat_tables([self.table, new_hits])
        ).sort_by(_RANK_ORDER)
        query_idx = ranked["query"].to_numpy()
        scores = ranked["score"].to_numpy()
        ranks = concat_ranges(1, np.diff(find_run_offsets(query_idx)))
        self.table = ranked.filter(ranks <= self.k)
        self.thresholds[query_idx[ranks == self.k]] = scores[ranks == self.k]


def _decode_impacts(docs: pa.RecordBatch) -> TermVectors:
    (terms, offsets), (values, _) = get_text_buffers(docs["terms"]), get_text_buffers(
        docs["impacts"]
    )
    return TermVectors(terms.view("<i8"), values.view("<i4"), offsets // 8)
