"""Read and write published dataset folders, where the split is encoded only in the file path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tuneloom.functions.columns import column
from tuneloom.functions.paths import percent_decode, percent_encode
from tuneloom.runtime import files
from tuneloom.sources.csv import READ_OPTIONS as CSV_OPTIONS
from tuneloom.sources.jsonl import write_jsonl

PAIR_SCHEMA = "pair_id bigint, question string, answer string"

# Reader options for each file format, including the glob that selects data files.
_FORMATS = {
    "json": {"pathGlobFilter": "*.{json,jsonl,json.gz,jsonl.gz}", "mode": "FAILFAST"},
    "csv": {"pathGlobFilter": "*.{csv,csv.gz}", "enforceSchema": False, **CSV_OPTIONS},
    "parquet": {"pathGlobFilter": "*.parquet"},
}
# The folder name that Spark uses for an empty partition value.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_README = "# Question/answer pairs\n\nEach `split=NAME` folder holds the JSON lines of one split.\n"


def write_dataset_folder(pairs: DataFrame, folder: str) -> None:
    """Write JSON Lines partitioned by `split_name`, plus a README. Split names are escaped to allow any value."""
    escaped_name = replace(percent_encode("split_name"), lit("__"), lit("%5F%5F"))
    write_jsonl(
        pairs.withColumn("split", escaped_name).drop("split_name"),
        folder,
        partition_by="split",
    )
    files.create_file(pairs.sparkSession, f"{folder}/README.md", _README.encode())


def read_dataset_folder(
    spark: SparkSession,
    folder: str,
    schema: str = PAIR_SCHEMA,
    file_format: str = "json",
) -> DataFrame:
    """Read the data files of all splits into one DataFrame and add `split_name`.

    Supports the layouts ``split=train/any.json``, ``train/any.json``, ``train.jsonl`` and
    ``train-00000-of-00002.jsonl``, each optionally under ``data/``. Columns of `schema`
    that are missing from the files are null.
    """
    if file_format not in _FORMATS:
        raise ValueError(
            f"file_format must be one of {', '.join(_FORMATS)}, not {file_format!r}"
        )
    reader = spark.read.format(file_format).options(
        recursiveFileLookup=True, **_FORMATS[file_format]
    )
    target_schema = StructType.fromDDL(schema)
    # Spark applies a schema to CSV by position, so read CSV by its header and cast afterwards.
    df = (reader if file_format == "csv" else reader.schema(target_schema)).load(folder)
    columns = [
        (column(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in target_schema
    ]
    depth = len(
        [part for part in files.absolute_path(spark, folder).split("/") if part]
    )
    entry_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(?:data/)?([^/]+/?)"
    df = df.select(
        *columns,
        percent_decode(regexp_extract("_metadata.file_path", entry_pattern, 1)).alias(
            "_entry"
        ),
    )
    return df.withColumn("split_name", _extract_split_name(col("_entry"))).drop(
        "_entry"
    )


def _extract_split_name(entry: Column) -> Column:
    """Extract the split name from a file name, or from a folder name with a trailing slash."""
    escaped_name = substring(entry, len("split=") + 1, length(entry) - len("split=/"))
    return (
        when(
            ~entry.endswith("/"),
            regexp_replace(entry, r"(-\d+(-of-\d+)?)?\.\w+?(\.gz)?$", ""),
        )
        .when(entry == f"split={_DEFAULT_PARTITION_NAME}/", "")
        .when(entry.startswith("split="), percent_decode(percent_decode(escaped_name)))
        .otherwise(substring_index(entry, "/", 1))
    )
