"""Helpers for column references and predicates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Resolve a name to a top-level column, quoting any dots or backticks. A Column is returned unchanged."""
    return (
        col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def isin_integers(col_name: str, values: Collection[int]) -> Column:
    """Build the equivalent of `Column.isin` for integers in a single JVM call, regardless of the number of values."""
    return (
        expr(f"`{col_name}` IN ({', '.join(f'{value:d}' for value in values)})")
        if values
        else lit(False)
    )
