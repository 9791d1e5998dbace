"""Temporary shared storage for a multi-step job's intermediate tables, cleaned up once they are no longer needed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tuneloom.runtime import files, scratch
from tuneloom.runtime.session import BROADCAST_ROWS, unless_set

#: Eagerly materializes a DataFrame to storage shared by all executors and returns a scan of it.
Materializer = Callable[[DataFrame], DataFrame]

CORPUS_SETTINGS = {
    # Each step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Long texts and Python workers leave less executor memory for broadcast tables.
    BROADCAST_ROWS: "200000",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted on exit. Use `stage` for results that must outlive the block."""
    with unless_set(spark, CORPUS_SETTINGS), files.temporary_folder(
        spark, scratch.get_session_folder(spark)
    ) as folder:
        yield partial(scratch.stage, folder=folder)
