"""Profile a raw table and publish the results as a set of report tables."""

from pyspark.sql import SparkSession

from tuneloom.operators.clipping import fit_length_fences, outliers
from tuneloom.operators.distributions import (
    box_plots,
    density,
    histogram,
    length_counts,
)
from tuneloom.operators.profiling import (
    LENGTH_COLUMNS,
    first_row_lengths,
    longest,
    profile_columns,
    profile_pairs,
)
from tuneloom.runtime.scratch import checkpoint
from tuneloom.sources.parquet import read_raw_pairs, write_parquet
from tuneloom.sources.versions import VersionedOutput
from tuneloom.validation import require_paths


def analyse_pairs(spark: SparkSession, input_path: str, output: str) -> str:
    """Publish profiles, chart data and outliers for raw pairs as Parquet tables, and return the output folder."""
    require_paths(input_path=input_path, output=output)
    pairs = read_raw_pairs(spark, input_path)
    lengths = checkpoint(first_row_lengths(pairs))
    counts = checkpoint(length_counts(lengths, LENGTH_COLUMNS))
    reports = {
        "columns": profile_columns(pairs),
        "texts": profile_pairs(pairs),
        "histogram": histogram(counts),
        "density": density(counts),
        "box_plots": box_plots(counts),
        "outliers": outliers(lengths, fit_length_fences(lengths, LENGTH_COLUMNS)),
        "longest": longest(pairs, lengths, LENGTH_COLUMNS),
    }

    def write_reports(folder: str) -> None:
        for name, report in reports.items():
            write_parquet(report, f"{folder}/{name}")

    return VersionedOutput(spark, output).publish(write_reports)
