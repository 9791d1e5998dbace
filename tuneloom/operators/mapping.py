"""Apply user-defined Python functions to a DataFrame in Arrow batches.

Functions receive plain Python values, with None for null. Prefer native column expressions where
possible, as they are several times faster.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tuneloom.functions.columns import column
from tuneloom.runtime.scratch import ship_package


def apply_to_values(
    df: DataFrame,
    col_name: str,
    func: Callable[[Any], Any],
    return_ddl: str,
    skip_nulls: bool = True,
) -> DataFrame:
    """Replace each value in a column with `func(value)`, whose SQL type is given by `return_ddl`.

    If `skip_nulls` is true, nulls pass through without calling `func`.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def map_values(values: pa.Array) -> pa.Array:
        results = [
            None if value is None and skip_nulls else func(value)
            for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    ship_package(df.sparkSession)
    return df.withColumn(col_name, map_values(column(col_name)))


def apply_to_rows(
    df: DataFrame, func: Callable[[dict], Mapping[str, Any]], return_ddl: str
) -> DataFrame:
    """Call `func` with each row as a dict, and add or replace the columns declared in `return_ddl`.

    Declared columns missing from the returned mapping are set to null.
    """
    return_schema = StructType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_schema)
    output_schema = StructType(
        list({field.name: field for field in [*df.schema, *return_schema]}.values())
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array([func(row) for row in batch.to_pylist()], arrow_type)
            columns = dict(zip(batch.schema.names, batch.columns)) | dict(
                zip(return_schema.names, results.flatten())
            )
            yield pa.record_batch(columns)

    ship_package(df.sparkSession)
    return df.mapInArrow(map_batches, output_schema)
