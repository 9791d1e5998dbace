"""Spark jobs that turn question/answer tables into chat-model training data and analyse training runs."""

__version__ = "0.3.0"
