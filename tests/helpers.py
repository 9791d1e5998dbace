"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneloom.models.tokenizers import VocabularyTokenizer

#: Physical operators that compare all row pairs, reduce a stage's parallelism, or run row-at-a-time Python UDFs.
UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|Coalesce|BatchEvalPython"
)


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_file(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in an in-process DuckDB, with a view for each referenced Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET threads = 2")
        for table in Path(data_dir).glob("*.parquet"):
            if table.stem in sql:
                connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        column_names = [column[0] for column in connection.execute(sql).description]
        return [dict(zip(column_names, row)) for row in connection.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = actual.toArrow().to_pylist() if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> str:
        return repr([row[name] for name in sorted(row) if name not in float_columns])

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        for name in row:
            assert _values_match(
                row[name], expected_row[name]
            ), f"{name}: {row!r:.600} instead of {expected_row!r:.600}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    renamed_df = df.toDF(*map(str, range(len(df.columns))))
    return renamed_df.mapInArrow(inject_failure, renamed_df.schema).toDF(*df.columns)


def make_memory_limited_tokenizer(
    vocabulary: dict[str, int], max_bytes: int = 1 << 20
) -> VocabularyTokenizer:
    """Return a tokenizer that raises `MemoryError` if a batch of texts exceeds `max_bytes`."""

    def check_batch_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > max_bytes:
            raise MemoryError(f"{texts.nbytes} bytes of text at once")
        return texts

    class MemoryLimitedTokenizer(VocabularyTokenizer):
        def encode(self, texts: pa.Array) -> pa.ListArray:
            return super().encode(check_batch_size(texts))

        def encode_with_starts(
            self, texts: pa.Array
        ) -> tuple[pa.ListArray, pa.ListArray]:
            return super().encode_with_starts(check_batch_size(texts))

    return MemoryLimitedTokenizer(vocabulary)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt Parquet files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        original_stat = file.stat()
        file.write_bytes(bytes(len(content)))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def find_files_without_values(folder: Path, column: str, *values: object) -> list[Path]:
    files = [
        file
        for file in folder.rglob("key_bucket=*/*.parquet")
        if column in pq.read_schema(file).names
    ]
    return [
        file
        for file in files
        if not set(values) & set(pq.ParquetFile(file).read()[column].to_pylist())
    ]
