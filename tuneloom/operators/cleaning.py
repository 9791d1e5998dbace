"""Row-level cleaning transformations."""

import operator
from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from tuneloom.defaults import SHORT_ANSWER_WORDS
from tuneloom.functions.columns import column
from tuneloom.functions.periods import format_period, format_utc_timestamp


def is_present(field: StructField) -> Column:
    """Return a predicate that is true where the column is not null and, for floating-point types, not NaN."""
    value = column(field.name)
    is_float = isinstance(field.dataType, FloatType | DoubleType)
    return value.isNotNull() & ~isnan(value) if is_float else value.isNotNull()


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null or NaN in any column of `df`."""
    return reduce(operator.and_, map(is_present, df.schema))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Unlike `dropna`, this filter is pushed down to a Parquet scan."""
    return df.filter(is_complete(df))


def periods_to_text(df: DataFrame, frequencies: Mapping[str, str]) -> DataFrame:
    """Format period columns as strings. `frequencies` maps each column name to its frequency."""
    return df.withColumns(
        {
            name: format_period(name, frequency)
            for name, frequency in frequencies.items()
        }
    )


def cast_to_text(df: DataFrame, exclude: Collection[str] = ("row_id",)) -> DataFrame:
    """Cast all columns to string, except the sort keys in `exclude`, which must keep their native ordering.

    Timestamps are formatted in UTC regardless of the session time zone.
    """

    def to_string(field: StructField) -> Column:
        return (
            format_utc_timestamp(field.name)
            if field.dataType == TimestampType()
            else column(field.name).cast("string")
        )

    return df.withColumns(
        {
            field.name: to_string(field)
            for field in df.schema
            if field.name not in exclude
        }
    )


def map_text_columns(
    df: DataFrame,
    clean_fn: Callable[[str], Column],
    exclude: Collection[str] = ("row_id",),
) -> DataFrame:
    """Apply `clean_fn` to every string column not listed in `exclude`."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: clean_fn(name) for name in string_cols if name not in exclude}
    )


def filter_longer_than(
    df: DataFrame, length: str = "a_len", threshold: float = SHORT_ANSWER_WORDS
) -> DataFrame:
    """Keep rows whose `length` column is strictly above `threshold`."""
    return df.filter(col(length) > threshold)


def filter_shorter_than(
    df: DataFrame, length: str = "a_len", threshold: float = SHORT_ANSWER_WORDS
) -> DataFrame:
    """Keep rows whose `length` column is strictly below `threshold`.

    Rows exactly at the threshold are dropped by both this filter and `filter_longer_than`.
    """
    return df.filter(col(length) < threshold)
