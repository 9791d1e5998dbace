"""An exact Jaccard self-join on word shingles, using prefix filtering under several global token orders."""

from tuneloom.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tuneloom.llm.jaccard.tiles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
