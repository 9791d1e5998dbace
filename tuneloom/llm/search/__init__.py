"""Exact BM25 top-k search over an index of hashed max-sketches (after Bruch et al., 2023)."""

from tuneloom.llm.search.index import SearchIndex
from tuneloom.llm.search.scoring import Bm25
from tuneloom.llm.search.sketches import Sketching

__all__ = ["Bm25", "SearchIndex", "Sketching"]
