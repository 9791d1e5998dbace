"""Parquet I/O, including raw question/answer tables whose row order is defined only by file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.functions.columns import column
from tuneloom.functions.paths import percent_decode
from tuneloom.operators.joins import broadcast_if_small
from tuneloom.operators.ordering import Ordering, sum_before
from tuneloom.runtime import files
from tuneloom.runtime.scratch import checkpoint
from tuneloom.runtime.session import (
    CONCURRENT_WRITER_SETTINGS,
    shuffle_partitions,
    unless_set,
)
from tuneloom.validation import require_columns

# Spark numbers part files with five digits; more files than this would not sort by name.
_MAX_ORDERED_FILES = 100_000
_FILE_COUNT_THRESHOLD = 16
_MIN_BYTES_PER_TASK = 1 << 20


def write_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Parquet files to a new folder, optionally partitioned by `partition_by`."""
    with unless_set(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
        rows.write.parquet(folder, partitionBy=partition_by)


def repartition_if_needed(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition Parquet input before expensive per-row work if its file layout limits parallelism.

    Spark cannot split a row group across tasks. Large tables have enough row groups and tiny ones do not benefit,
    so both are returned unchanged. For a stream, pass a batch read of the same files as `scan`.
    """
    spark = rows.sparkSession
    paths = (
        files.list_input_files_if_few(
            rows if scan is None else scan, _FILE_COUNT_THRESHOLD
        )
        or []
    )
    total_bytes = sum(files.file_size(spark, path) for path in paths)
    n_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    if (
        not paths
        or n_tasks < 2 * len(paths)
        or n_tasks < 2 * sum(files.count_row_groups(spark, p) for p in paths)
    ):
        return rows
    return rows.repartition(n_tasks)


def write_in_order(rows: DataFrame, folder: str, order_col: str) -> None:
    """Write Parquet sorted by `order_col` ascending, both within each file and across files in name order."""
    spark = rows.sparkSession
    n_files = max(
        min(
            shuffle_partitions(spark),
            4 * spark.sparkContext.defaultParallelism,
            _MAX_ORDERED_FILES,
        ),
        2,
    )
    write_parquet(
        rows.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col),
        folder,
    )


def read_in_order(
    spark: SparkSession, path: str, position_col: str = "position"
) -> DataFrame:
    """Read Parquet files and add a zero-based row number, ordered by file name and then by row index.

    A row's number is its index within its file plus the row count of all preceding files. Only the per-file
    counts are shuffled, and the result is independent of how Spark splits the files across tasks.
    """
    scan = spark.read.parquet(path)
    indexed_df = scan.withColumns(
        {"_file": col("_metadata.file_path"), "_index": col("_metadata.row_index")}
    )
    row_counts = checkpoint(
        indexed_df.groupBy("_file").count().withColumn("name", percent_decode("_file"))
    )
    offsets = Ordering.of(row_counts, [], ["name"]).measure(
        row_counts, _offset=sum_before("count")
    )
    offsets = broadcast_if_small(offsets.select("_file", "_offset"), at_most=row_counts)
    return indexed_df.join(offsets, "_file").select(
        *map(column, scan.columns), (col("_offset") + col("_index")).alias(position_col)
    )


def read_raw_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read raw question/answer pairs with all their columns, deriving `row_id` from file order if it is missing."""
    pairs = require_columns(spark.read.parquet(path), "question", "answer")
    return pairs if "row_id" in pairs.columns else read_in_order(spark, path, "row_id")
