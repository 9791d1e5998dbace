"""Detect credentials in text using fixed patterns and character-level Markov models for random-looking strings."""

from tuneloom.llm.secrets.markov import RandomnessModel
from tuneloom.llm.secrets.samples import labelled_samples

__all__ = ["RandomnessModel", "labelled_samples"]
