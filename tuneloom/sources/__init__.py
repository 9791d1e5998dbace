"""Readers, writers and stored tables. Paths may be on any file system that Spark can access."""
