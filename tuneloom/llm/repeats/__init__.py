"""Exact substring deduplication: remove long repeated byte strings using difference-cover suffix sorting."""

from tuneloom.llm.repeats.removal import (
    MIN_REPEAT_BYTES,
    MIN_REPEAT_WORDS,
    drop_repeats,
    remove_repeats,
)

__all__ = ["MIN_REPEAT_BYTES", "MIN_REPEAT_WORDS", "drop_repeats", "remove_repeats"]
