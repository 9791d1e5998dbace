"""Export of any Parquet table to human-readable CSV for spreadsheets and other CSV readers."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tuneloom.functions.columns import column
from tuneloom.functions.periods import format_utc_timestamp
from tuneloom.operators.cleaning import periods_to_text
from tuneloom.sources.csv import read_csv, write_csv, write_csv_file
from tuneloom.sources.parquet import read_in_order
from tuneloom.sources.period_marks import resolve_period_columns
from tuneloom.sources.versions import publish
from tuneloom.validation import require_columns, require_paths

_POSITION_COLUMN = "_position_in_source"


class ExportResult(NamedTuple):
    """The exported rows as read back from CSV, and the frequency of each period column."""

    rows: DataFrame
    periods: dict[str, str]


def export_as_csv(
    spark: SparkSession,
    source: str,
    output: str,
    periods: Mapping[str, str] | None = None,
    file_name: str | None = None,
) -> ExportResult:
    """Publish all rows of `source` as CSV with a byte-order mark and a header, replacing any previous export.

    Period columns, whether marked in the file metadata or listed in `periods`, are formatted as calendar strings.
    Timestamps are written in UTC, nested values as JSON and binary values as hex. No shuffle is needed unless
    `file_name` is set, which writes a single file in source order.
    """
    require_paths(source=source, output=output)
    periods = resolve_period_columns(spark, source, periods)
    df = (
        read_in_order(spark, source, _POSITION_COLUMN)
        if file_name
        else spark.read.parquet(source)
    )
    df = periods_to_text(require_columns(df, *periods), periods)
    df = df.select(*[_format_for_csv(field).alias(field.name) for field in df.schema])
    if file_name:
        folder = publish(
            df,
            output,
            lambda df, staging_dir: write_csv_file(
                df, f"{staging_dir}/{file_name}", _POSITION_COLUMN
            ),
        )
    else:
        folder = publish(df, output, write_csv)
    return ExportResult(
        read_csv(spark, folder, df.drop(_POSITION_COLUMN).schema), periods
    )


def _format_for_csv(field: StructField) -> Column:
    match field.dataType:
        case TimestampType():
            return format_utc_timestamp(field.name)
        case ArrayType() | MapType() | StructType():
            return to_json(column(field.name), {"timeZone": "UTC"})
        case BinaryType():
            return F.hex(column(field.name))
        case NumericType() | BooleanType():
            return column(field.name)
        case _:
            return column(field.name).cast("string")
