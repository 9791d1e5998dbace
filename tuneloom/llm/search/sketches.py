"""Max-sketches: byte arrays that give a constant-time upper bound on any term's impact in a document.

Each term is hashed to a few cells, and each cell stores the maximum impact hashed to it, rounded up. The minimum
over a term's cells is therefore never below its true impact, and is usually 0 for terms absent from the document.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tuneloom.llm.arrays import GOLDEN_RATIO_64, mix, sizes_to_offsets
from tuneloom.llm.search.scoring import MAX_IMPACT, TermVectors
from tuneloom.validation import require_positive

# Impacts are quantized with this step size so that each cell fits in a byte.
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
_MIN_CELLS = 64


@dataclass(frozen=True)
class Sketching:
    """Sketch settings: allocate at least `cells_per_term` cells per distinct term, and hash each to `n_hashes` cells.

    Sketch size scales with the document, so bounds are equally tight for long and short documents. These settings
    only affect how many documents are scored exactly, never the result.
    """

    cells_per_term: int = 6
    n_hashes: int = 3

    def __post_init__(self) -> None:
        require_positive(**vars(self))

    def fold(self, impacts: TermVectors) -> tuple[np.ndarray, np.ndarray]:
        """Build a sketch per document and return the concatenated cells and offsets. Each width is a power of two."""
        min_widths = np.maximum(self.cells_per_term * impacts.sizes, _MIN_CELLS)
        widths = np.int64(1) << np.frexp(min_widths - 1)[1]
        offsets = sizes_to_offsets(widths)
        quantized_impacts = (-(-impacts.values // _QUANTIZATION_STEP)).astype(np.uint8)
        starts = np.repeat(offsets[:-1], impacts.sizes)
        masks = np.repeat(widths - 1, impacts.sizes)
        cells = np.zeros(offsets[-1], np.uint8)
        for hashes in self._hashes(impacts.terms):
            np.maximum.at(cells, starts + (hashes & masks), quantized_impacts)
        return cells, offsets

    def upper_bounds(
        self, cells: np.ndarray, offsets: np.ndarray, queries: TermVectors
    ) -> np.ndarray:
        """Return an upper bound on the score of each (query, document) pair.

        Sketches of equal width are stacked into a matrix, so each term is looked up once for all queries and documents.
        """
        terms, term_idx = np.unique(queries.terms, return_inverse=True)
        all_hashes = self._hashes(terms)
        widths = np.diff(offsets)
        order = np.argsort(widths, kind="stable")
        estimates = []
        for width in np.unique(widths).tolist():
            matrix = np.stack(
                [
                    cells[start : start + width]
                    for start in offsets[:-1][widths == width].tolist()
                ],
                1,
            )
            estimates.append(
                np.minimum.reduce(
                    [matrix[hashes & (width - 1)] for hashes in all_hashes]
                )
            )
        quantized_impacts = np.hstack(estimates)
        bounds = np.empty((len(queries), len(widths)), np.int64)
        for query_idx, (start, stop) in enumerate(pairwise(queries.offsets.tolist())):
            bounds[query_idx, order] = np.einsum(
                "t,td->d",
                queries.values[start:stop],
                quantized_impacts[term_idx[start:stop]],
            )
        return bounds * _QUANTIZATION_STEP

    def _hashes(self, terms: np.ndarray) -> list[np.ndarray]:
        salts = np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        return [mix(terms.view(np.uint64) + salt).view(np.int64) for salt in salts]
