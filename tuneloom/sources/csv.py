"""Spreadsheet-friendly CSV: UTF-8 with a byte-order mark (BOM), a header, and quotes escaped by doubling."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif
from pyspark.sql.types import StringType, StructType

from tuneloom.functions.columns import column
from tuneloom.runtime import files
from tuneloom.sources.whole_files import range_partition_and_sort, list_part_files

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Spark's defaults would escape with backslashes, trim values and end a record at a quoted line break.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# If `charToEscapeQuoteEscaping` is unset, the reader defaults it to NUL and drops NULs from quoted values.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(rows: DataFrame, folder: str, header: bool = True) -> None:
    """Write CSV files to a new folder. With `header`, each file starts with a BOM and the column names."""
    values = [
        (
            nullif(column(field.name), lit(""))
            if field.dataType == StringType()
            else column(field.name)
        )
        for field in rows.schema
    ]
    first_col, *other_cols = rows.columns
    if not other_cols:
        # A single-column null row would be a blank line and get dropped. Use an empty string, which is quoted.
        values = [coalesce(column(first_col).cast("string"), lit(""))]
    # Spark has no encoding that writes the BOM, so prepend it to the first column name.
    output_df = rows.select(*values).toDF(BYTE_ORDER_MARK + first_col, *other_cols)
    output_df.write.csv(folder, lineSep="\n", **_DIALECT | {"header": header})


def write_csv_file(rows: DataFrame, path: str, sort_col: str) -> None:
    """Write a single new CSV file sorted by `sort_col`, which is dropped. Range partitions are written in parallel."""
    spark = rows.sparkSession
    sorted_df = range_partition_and_sort(rows, sort_col).drop(sort_col)
    with files.temporary_folder(spark, posixpath.dirname(path) or ".") as temp_dir:
        write_csv(sorted_df.limit(0), f"{temp_dir}/header")
        write_csv(sorted_df, f"{temp_dir}/ranges", header=False)
        [header_file], part_files = list_part_files(
            spark, f"{temp_dir}/header"
        ), list_part_files(spark, f"{temp_dir}/ranges")
        files.move(spark, header_file, f"{temp_dir}/ranges/header")
        files.join_files(spark, [f"{temp_dir}/ranges/header", *part_files], path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`. Values round-trip unchanged, except that empty strings become null."""
    return spark.read.csv(path, schema=schema, **READ_OPTIONS)
