"""Read and write WARC files through Spark's built-in file sources, so any storage Spark supports will work.

A Python worker must have enough memory for several copies of a single record.
"""

import gzip
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit

from tuneloom.llm.warc.parsing import BLANK_LINE, CorruptRecord, Record, parse_file
from tuneloom.runtime import files
from tuneloom.runtime.scratch import ship_package, stage
from tuneloom.runtime.session import unless_set
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.versions import publish
from tuneloom.sources.whole_files import list_part_files
from tuneloom.validation import require_positive

#: The file size recommended by the WARC standard.
FILE_BYTES = 10**9

_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_BATCH_BYTES = 4 << 20
# Each task writes its files sequentially, but Spark still sorts rows by file unless concurrent writers are enabled.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "256"}
# Hadoop cannot recover from a corrupt gzip member. These options bypass its codec so we can decompress in Python.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The shaded Hadoop client bundled with Spark only recognizes the option under this name.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
# Any given two-byte sequence occurs about once per 64 KiB of compressed data.
_COMPRESSED_DELIMITER = b"\r\n"
_PARSED_SCHEMA = "head binary, payload binary, file string, offset long, reason string"
_PARSED_ARROW_SCHEMA = pa.schema(
    {
        "head": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "reason": pa.string(),
    }
)


def write_warc(
    records: DataFrame, folder: str, max_file_bytes: int = FILE_BYTES
) -> None:
    """Write records to a new folder of ``.warc.gz`` files. A null head or payload is written as empty bytes.

    Each record is a separate gzip member, so replay tools can seek to it and decompress it independently. Only
    single-record files can exceed `max_file_bytes`.
    """
    require_positive(max_file_bytes=max_file_bytes)
    spark = records.sparkSession
    ship_package(spark)
    contents = records.select(
        concat(*[coalesce(name, lit(b"")) for name in ("head", "payload")]).alias(
            "record"
        )
    )
    members = contents.mapInArrow(
        partial(_compress_records, max_file_bytes=max_file_bytes),
        "file long, member binary",
    )
    with files.temporary_folder(spark, folder) as temp_dir, unless_set(
        spark, _CONCURRENT_WRITER_CONF
    ):
        # The text writer passes arbitrary bytes through, but requires a line separator after each row.
        writer = members.withColumn(
            "member", col("member").cast("string")
        ).write.partitionBy("file")
        writer.text(f"{temp_dir}/files", compression="none", lineSep="\0")
        subfolders = [
            name
            for name in files.list_names(spark, f"{temp_dir}/files")
            if name.startswith("file=")
        ]
        parts = [
            part
            for name in subfolders
            for part in list_part_files(spark, f"{temp_dir}/files/{name}")
        ]
        files.move_all(
            spark,
            {
                part: f"{folder}/part-{index:07d}.warc.gz"
                for index, part in enumerate(parts)
            },
        )


def read_warc(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read records from all files at `path`, whether uncompressed, gzipped per file or gzipped per record.

    Files named ``*.gz`` are streamed in chunks and can be any size; other files must be under 2 GB. Blank
    lines between records are skipped.

    A malformed or truncated record or a corrupt gzip member fails the job unless `quarantine` is set. If it is,
    the `file`, `offset`, `reason` and `first_bytes` of each corrupt range are written to that path, and reading
    resumes at the next record or member. Record offsets refer to decompressed bytes, member offsets to the raw file.
    A member that fails its checksum yields no records, except any already emitted because it exceeds 32 MiB.
    """
    ship_package(spark)
    is_gzip = col("_metadata.file_name").endswith(".gz")
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzip)
        .select("path", "content")
    )
    # Spark never splits these files across tasks, so their chunks arrive in order.
    options, delimiter = (
        ({}, BLANK_LINE)
        if quarantine is None
        else (_PASSTHROUGH_CODEC_OPTIONS, _COMPRESSED_DELIMITER)
    )
    chunks = (
        spark.read.options(**options)
        .text(path, lineSep=delimiter.decode())
        .filter(is_gzip)
    )
    chunks = chunks.select(
        "_metadata.file_path", concat(col("value").cast("binary"), lit(delimiter))
    )
    parsed = whole_files.union(chunks).mapInArrow(
        partial(_parse_files, strict=quarantine is None), _PARSED_SCHEMA
    )
    if quarantine is not None:
        parsed = stage(parsed)
        corrupt_records = parsed.filter(isnotnull("reason")).withColumnRenamed(
            "head", "first_bytes"
        )
        publish(
            corrupt_records.select("file", "offset", "reason", "first_bytes"),
            quarantine,
            write_parquet,
        )
    return parsed.filter(isnull("reason")).select("head", "payload")


def _compress_records(
    batches: Iterator[pa.RecordBatch], max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Gzip each record, strip its trailing zero byte and assign a per-task file index that rolls over by size."""
    file_index, n_bytes = 0, 0
    for batch in batches:
        file_indices, members = [], []
        for record in batch["record"]:
            member = gzip.compress(
                record.as_py() + BLANK_LINE, compresslevel=1, mtime=0
            )
            # A member ends with the high byte of its uncompressed size, which is nonzero from 16 MiB up.
            # In that case, append an empty member so the last byte is still zero.
            member += _EMPTY_MEMBER if member[-1] else b""
            if n_bytes + len(member) > max_file_bytes:
                file_index, n_bytes = file_index + 1, 0
            n_bytes += len(member)
            file_indices.append(file_index)
            members.append(member[:-1])
        yield pa.record_batch(
            {
                "file": pa.array(file_indices, pa.int64()),
                "member": pa.array(members, pa.binary()),
            }
        )


def _parse_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"].to_pylist())
    )
    rows, n_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for record in parse_file(
            map(itemgetter(1), file_chunks), packed=path.endswith(".gz") and not strict
        ):
            rows.append(_to_row(record, path, strict))
            n_bytes += len(rows[-1]["head"]) + len(rows[-1]["payload"])
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW_SCHEMA)


def _to_row(record: Record | CorruptRecord, path: str, strict: bool) -> dict:
    if isinstance(record, Record):
        return record._asdict()
    if strict:
        raise ValueError(
            f"{record.reason} at byte {record.offset} of {path}: {record.first_bytes[:200]!r}"
        )
    return {
        "head": record.first_bytes,
        "payload": b"",
        "file": path,
        "offset": record.offset,
        "reason": record.reason,
    }
