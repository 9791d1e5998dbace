"""Detect and drop documents contaminated with benchmark text, using Wu-Manber multi-pattern search."""

from tuneloom.llm.decontamination.scan import (
    Contamination,
    benchmark_overlap,
    drop_contaminated,
)

__all__ = ["Contamination", "benchmark_overlap", "drop_contaminated"]
