"""Tokenizers and models for batch inference on DataFrames, and training for small next-token models."""
