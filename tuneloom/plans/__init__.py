"""Data preparation recipes and batch jobs that read input paths, apply operators and write outputs."""
