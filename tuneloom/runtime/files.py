"""Utilities for small metadata files, using the same Hadoop file systems that Spark reads data from."""

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Remote storage calls are I/O-bound, so run this many concurrently.
_CONCURRENT_CALLS = 32
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, as it appears in file listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. An existing target is never overwritten."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"cannot move {source} to {target}")


def map_concurrently[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent file system calls in a thread pool. Small batches run sequentially to avoid thread overhead."""
    items = list(items)
    if len(items) <= _CONCURRENT_CALLS:
        return [func(item) for item in items]
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each source to its target, in no particular order."""
    map_concurrently(lambda source: move(spark, source, targets[source]), targets)


def join_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate non-empty part files from a single temporary folder, creating `target` atomically.

    File systems with native concat support, such as HDFS, copy no data. On others, the parts are streamed.
    """
    if len(parts) == 1:
        return move(spark, parts[0], target)
    (fs, merged_path), part_paths = _get_filesystem_and_path(
        spark, f"{parts[0]}.joined"
    ), [_get_filesystem_and_path(spark, p)[1] for p in parts]
    supports_concat = fs.hasPathCapability(merged_path, _CONCAT_CAPABILITY)
    with closing(fs.create(merged_path, False)) as output:
        for part_path in [] if supports_concat else part_paths:
            with closing(fs.open(part_path)) as stream:
                stream.transferTo(output)
    if supports_concat:
        sources = spark.sparkContext._gateway.new_array(
            _get_java_class(spark, "org.apache.hadoop.fs.Path"), len(parts)
        )
        sources[:] = part_paths
        fs.concat(merged_path, sources)
    return move(spark, merged_path.toString(), target)


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tuneloom-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the context exits."""
    path = f"{parent.rstrip('/')}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class ManagedFolders:
    """Tracks folders created by the running job for cleanup. Untracked paths are never deleted."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, set()

    def claim(self, path: str) -> str:
        """Register a uniquely named folder that the job is about to write."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def keep_only(self, paths: Collection[str]) -> None:
        for path in self._paths.difference(paths):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def list_input_files_if_few(scan: DataFrame, threshold: int) -> list[str] | None:
    """Return the input files of `scan`, or None if there are `threshold` or more, to avoid fetching a long list."""
    uris = scan._jdf.inputFiles()
    return [unquote(uri) for uri in uris] if len(uris) < threshold else None


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Read the row group count from the footer of a Parquet file."""
    with closing(_open_parquet_reader(spark, path)) as reader:
        return reader.getRowGroups().size()


def footer_notes(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> list[str | None]:
    """Return the values of `keys` from the key-value metadata in a Parquet footer."""
    with closing(_open_parquet_reader(spark, path)) as reader:
        metadata = reader.getFileMetaData().getKeyValueMetaData()
        return [metadata.get(key) for key in keys]


def _open_parquet_reader(spark: SparkSession, path: str) -> JavaObject:
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    return _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
