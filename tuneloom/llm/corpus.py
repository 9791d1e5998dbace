"""Assign unique row ids so results can be computed on narrow projections and joined back to the input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import IntegralType

from tuneloom.functions.columns import column
from tuneloom.operators.joins import broadcast_if_small
from tuneloom.runtime.scratch import stage


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique `row` id. Input columns are nested in the `doc` struct to avoid name collisions."""

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, id_column: str) -> "Corpus":
        """Use `id_column` if it is a unique integer key; otherwise materialize a copy with surrogate keys."""
        if _is_integer_key(docs.select(column(id_column).alias("id"))):
            return cls(
                docs.select(
                    column(id_column).cast("long").alias("row"),
                    struct("*").alias("doc"),
                )
            )
        return cls(
            stage(
                docs.select(
                    monotonically_increasing_id().alias("row"), struct("*").alias("doc")
                )
            )
        )

    def select(self, **columns: str) -> DataFrame:
        """Select `row` and the given input columns, each aliased to its keyword."""
        return self.rows.select(
            "row", *[field(name).alias(alias) for alias, name in columns.items()]
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti-join against `excluded_df` on `row` and return the remaining rows with their input columns."""
        return unwrap_struct(
            self.rows.join(broadcast_if_small(excluded_df.select("row")), "row", "anti")
        )


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all input columns in the `doc` struct, for operators that do not need row ids."""
    return docs.select(struct("*").alias("doc"))


def unwrap_struct(df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the `doc` struct. Each entry in `updates` replaces the column of the same name or is appended."""
    doc = col("doc")
    for name, value in updates.items():
        doc = doc.withField("`" + name.replace("`", "``") + "`", value)
    return df.select(doc.alias("doc")).select("doc.*")


def field(name: str) -> Column:
    """Return an input column from the `doc` struct."""
    return col("doc").getField(name)


def _is_integer_key(ids_df: DataFrame) -> bool:
    if not isinstance(ids_df.schema["id"].dataType, IntegralType):
        return False
    return (
        ids_df.groupBy("id")
        .count()
        .filter(col("id").isNull() | (col("count") > 1))
        .count()
        == 0
    )
