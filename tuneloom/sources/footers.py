"""Read key-value metadata from Parquet footers, which Spark's reader does not expose."""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tuneloom.runtime import files
from tuneloom.runtime.scratch import scratch_path, ship_package, stage
from tuneloom.runtime.session import shuffle_partitions

_METADATA_SCHEMA = "uri string, notes array<string>"
_METADATA_ARROW_SCHEMA = pa.schema({"uri": pa.string(), "notes": pa.list_(pa.string())})
_FOOTER_BATCH_SIZE = 1000


def read_footer_metadata(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `uri` and footer metadata (`notes`) of each non-empty file in a ``binaryFile`` scan.

    `notes` holds one value per key in `keys`, or null for a missing key. Only footers are read, using Arrow on the
    executors. Files on a filesystem that only Hadoop can open are read on the driver instead, in bounded batches.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    uris = files_df.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("uri")
    )
    metadata_df = stage(
        uris.coalesce(shuffle_partitions(spark)).mapInArrow(
            partial(_read_footers_with_arrow, keys=keys), _METADATA_SCHEMA
        )
    )
    failed_df = metadata_df.filter(isnull("notes"))
    fallback_path = scratch_path(spark, "footers")
    if failed_df.isEmpty():
        return metadata_df
    for uri_batch in batched(
        (row.uri for row in failed_df.toLocalIterator()), _FOOTER_BATCH_SIZE
    ):
        metadata = files.map_concurrently(
            lambda uri: files.footer_notes(spark, unquote(uri), keys), uri_batch
        )
        spark.createDataFrame(
            pa.table([uri_batch, metadata], _METADATA_ARROW_SCHEMA)
        ).write.parquet(fallback_path, mode="append")
    return metadata_df.filter(isnotnull("notes")).union(
        spark.read.schema(_METADATA_SCHEMA).parquet(fallback_path)
    )


def _read_footers_with_arrow(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield footer metadata, or null on failure. Failures can be slow, so the task then skips that filesystem."""
    failed_filesystems = set()

    def read_metadata(uri: str) -> list[bytes | None] | None:
        if (filesystem_key := urlsplit(uri)[:2]) in failed_filesystems:
            return None
        try:
            # Spark leaves non-ASCII characters unescaped.
            filesystem, path = FileSystem.from_uri(quote(uri, safe=string.punctuation))
            metadata = pq.read_metadata(path, filesystem=filesystem).metadata or {}
        except (OSError, pa.ArrowException):
            failed_filesystems.add(filesystem_key)
            return None
        return [metadata.get(key.encode()) for key in keys]

    for uris in batched(
        (uri for batch in batches for uri in batch["uri"].to_pylist()),
        _FOOTER_BATCH_SIZE,
    ):
        yield pa.record_batch(
            [uris, list(map(read_metadata, uris))], _METADATA_ARROW_SCHEMA
        )
