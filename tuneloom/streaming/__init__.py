"""Structured Streaming jobs. All keep late-arriving rows and resume after a restart without data loss or duplicates."""
