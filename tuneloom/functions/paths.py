"""Expressions for encoding and decoding file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    try_url_decode,
    url_encode,
)

from tuneloom.functions.columns import ColumnOrName, column


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text as ASCII that is safe to use in a path segment."""
    return replace(url_encode(column(text)), lit("+"), lit("%20"))


def percent_decode(text: ColumnOrName) -> Column:
    """Decode percent escapes, preserving plus signs. Malformed input is returned unchanged."""
    text = column(text)
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def source_file_path() -> Column:
    """Return each row's source file path, normalized across Spark's file sources."""
    return percent_decode(col("_metadata.file_path"))
