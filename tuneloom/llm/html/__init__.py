"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes."""

from tuneloom.llm.html.boosting import BoostedTrees
from tuneloom.llm.html.extraction import (
    extract_main_text,
    starter_model,
    train_extractor,
)

__all__ = ["BoostedTrees", "extract_main_text", "starter_model", "train_extractor"]
