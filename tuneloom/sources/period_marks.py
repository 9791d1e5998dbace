"""Read and write period columns in Parquet files.

Parquet has no period type, so Spark reads these columns as plain integers. DataFrame libraries record the type in
the file footer: in the pandas metadata, the Arrow schema, or both. Period columns are detected only from that
metadata, never from a column's name or values.
"""

import base64
import json
import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, map_entries, map_filter
from pyspark.sql.pandas.types import to_arrow_schema

from tuneloom.functions.columns import column
from tuneloom.functions.paths import percent_decode
from tuneloom.functions.periods import frequency_code
from tuneloom.operators.cleaning import periods_to_text
from tuneloom.runtime import files
from tuneloom.runtime.scratch import ship_package
from tuneloom.sources.footers import read_footer_metadata
from tuneloom.sources.whole_files import write_binary_files
from tuneloom.validation import require_columns, require_positive

# Below this file count, reading the footers on the driver is faster than starting a Spark job.
_FILE_COUNT_THRESHOLD = 17
_METADATA_KEYS = ("pandas", "ARROW:schema")
_PARQUET_MAGIC = "PAR1"
# Arrow's field metadata keys for extension types, and the extension name that pandas registers for periods.
_EXTENSION_NAME = b"ARROW:extension:name"
_EXTENSION_SETTINGS = b"ARROW:extension:metadata"
_PERIOD_EXTENSION = "pandas.period"
_logger = logging.getLogger(__name__)


def resolve_period_columns(
    spark: SparkSession, path: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the frequency of each period column, combining file metadata with `overrides`.

    All files are checked. Raises ValueError if they disagree on a column that has no override, since the same
    integer would mean different things across files. Use `read_period_metadata_by_file` to see which files differ.
    """
    overrides = dict(overrides or {})
    periods_by_file = _collect_distinct_period_metadata(spark, path, overrides)
    first_file, periods = next(iter(periods_by_file.items()), (None, overrides))
    for file, file_periods in periods_by_file.items():
        if file_periods != periods:
            raise ValueError(
                f"{first_file} has the periods {periods}, but {file} has {file_periods}"
            )
    for name, frequency in periods.items():
        _logger.info(
            "column %s of %s holds periods of frequency %s", name, path, frequency
        )
    return periods


def read_period_metadata_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty `file`, with `periods` mapping its period columns to their frequencies."""

    @arrow_udf("map<string, string>")
    def parse_periods(metadata: pa.Array) -> pa.Array:
        return pa.array(
            [
                sorted(_parse_period_metadata(*values).items())
                for values in metadata.to_pylist()
            ],
            pa.map_(pa.string(), pa.string()),
        )

    footers = read_footer_metadata(
        spark.read.format("binaryFile").load(path), _METADATA_KEYS
    )
    return footers.select(
        percent_decode("uri").alias("file"), parse_periods("notes").alias("periods")
    )


def read_with_periods(
    spark: SparkSession, path: str, overrides: Mapping[str, str] | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Read Parquet with period columns formatted as text. Return the DataFrame and those columns' frequencies."""
    periods = resolve_period_columns(spark, path, overrides)
    return periods_to_text(spark.read.parquet(path), periods), periods


def write_with_periods(
    df: DataFrame, folder: str, periods: Mapping[str, str], file_bytes: int = 32 << 20
) -> None:
    """Write Parquet files to a new folder, with period metadata for the integer columns named in `periods`.

    pandas reads them back as period columns. Spark's Parquet writer cannot add this metadata, so tasks serialize
    files of about `file_bytes` with Arrow. A zero-row file is always written so that an empty table has a schema.
    """
    require_positive(file_bytes=file_bytes)
    df = require_columns(df, *periods).withColumns(
        {name: column(name).cast("long") for name in periods}
    )
    arrow_schema = to_arrow_schema(df.schema)
    freq_codes = {name: frequency_code(freq) for name, freq in periods.items()}

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield pa.record_batch(
                {
                    "content": [
                        _serialize_to_parquet(
                            chain([first_batch], batches),
                            _add_period_metadata(arrow_schema, freq_codes),
                            file_bytes,
                        )
                    ]
                }
            )

    ship_package(df.sparkSession)
    contents_df = df.toDF(*map(str, range(len(arrow_schema)))).mapInArrow(
        serialize_batches, "content binary"
    )
    write_binary_files(contents_df, folder, "parquet", _PARQUET_MAGIC)
    files.create_file(
        df.sparkSession,
        f"{folder}/empty.parquet",
        _serialize_to_parquet(
            [], _add_period_metadata(arrow_schema, freq_codes), file_bytes
        ),
    )


def _collect_distinct_period_metadata(
    spark: SparkSession, path: str, overrides: dict[str, str]
) -> dict[str, dict[str, str]]:
    """Return period metadata for a few files, with `overrides` applied. Includes a conflicting pair if one exists."""
    input_files = files.list_input_files_if_few(
        spark.read.format("binaryFile").load(path), _FILE_COUNT_THRESHOLD
    )
    if input_files is not None:
        non_empty_files = [file for file in input_files if files.file_size(spark, file)]
        return {
            file: _parse_period_metadata(
                *files.footer_notes(spark, file, _METADATA_KEYS)
            )
            | overrides
            for file in non_empty_files
        }
    detected_periods = map_entries(
        map_filter("periods", lambda name, _: ~name.isin(*overrides))
    )
    distinct_df = (
        read_period_metadata_by_file(spark, path)
        .groupBy(detected_periods)
        .agg(F.min("file").alias("file"))
    )
    return {
        file: dict(entries) | overrides
        for entries, file in distinct_df.orderBy("file").take(2)
    }


def _parse_period_metadata(
    pandas_metadata: str | None, arrow_schema: str | None
) -> dict[str, str]:
    """Parse the frequency of each period column from footer metadata.

    The Arrow schema takes precedence because tools that drop or cast a column often leave the pandas metadata stale.
    """
    column_metadata = json.loads(pandas_metadata or "{}").get("columns", [])
    dtypes = {
        entry.get("field_name", entry["name"]): entry["numpy_type"]
        for entry in column_metadata
    }
    periods = {
        name: match[1]
        for name, dtype in dtypes.items()
        if (match := re.fullmatch(r"period\[(.+)]", dtype or ""))
    }
    if arrow_schema:
        fields = pa.ipc.read_schema(pa.py_buffer(base64.b64decode(arrow_schema)))
        periods = {
            f.name: _get_extension_frequency(f)
            or (pa.types.is_integer(f.type) and periods.get(f.name))
            for f in fields
        }
    return {
        name: frequency_code(frequency)
        for name, frequency in periods.items()
        if frequency
    }


def _get_extension_frequency(field: pa.Field) -> str | None:
    """Return the frequency of a period extension field, or None for any other field.

    Once pandas has registered the extension type in this process, Arrow exposes that type instead of field metadata.
    """
    if getattr(field.type, "extension_name", None) == _PERIOD_EXTENSION:
        return field.type.freq
    is_period = (field.metadata or {}).get(
        _EXTENSION_NAME
    ) == _PERIOD_EXTENSION.encode()
    return (
        json.loads(field.metadata[_EXTENSION_SETTINGS])["freq"] if is_period else None
    )


def _add_period_metadata(schema: pa.Schema, freq_codes: Mapping[str, str]) -> pa.Schema:
    pandas_metadata = pa.Schema.from_pandas(
        schema.empty_table().to_pandas(), preserve_index=False
    ).pandas_metadata
    for name, code in freq_codes.items():
        field_index = schema.get_field_index(name)
        pandas_metadata["columns"][field_index] |= {
            "pandas_type": "object",
            "numpy_type": f"period[{code}]",
        }
        extension_metadata = {
            _EXTENSION_NAME: _PERIOD_EXTENSION,
            _EXTENSION_SETTINGS: json.dumps({"freq": code}),
        }
        schema = schema.set(
            field_index, schema[field_index].with_metadata(extension_metadata)
        )
    return schema.with_metadata({"pandas": json.dumps(pandas_metadata)})


def _serialize_to_parquet(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, file_bytes: int
) -> bytes:
    """Serialize batches to an in-memory Parquet file, stopping once its size reaches `file_bytes`."""
    buffer = pa.BufferOutputStream()
    with pq.ParquetWriter(buffer, schema) as writer:
        for batch in batches:
            writer.write_batch(batch.rename_columns(schema.names).cast(schema))
            if buffer.tell() >= file_bytes:
                break
    return buffer.getvalue().to_pybytes()
