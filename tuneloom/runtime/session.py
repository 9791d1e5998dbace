"""Spark session setup for the CLI, and the settings that control partitioning and size limits."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Groups of up to this many rows are processed by a single task; larger ones are sliced or salted.
SLICE_ROWS = "spark.tuneloom.sliceRows"
#: Narrow tables of up to this many rows are broadcast in joins; larger ones are shuffled.
BROADCAST_ROWS = "spark.tuneloom.broadcastRows"
#: Target bucket size in bytes. Stored table layers larger than this are bucketed by key.
BUCKET_BYTES = "spark.tuneloom.bucketBytes"
#: Limits on vocabulary and model size, since every Python worker holds a full copy of the tokenizer or model.
MAX_VOCABULARY_PIECES = "spark.tuneloom.maxVocabularyPieces"
MAX_MODEL_BYTES = "spark.tuneloom.maxModelBytes"
#: Lets a task keep one file open per split, avoiding the sort Spark would otherwise run before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_SIZE_LIMITS = {MAX_VOCABULARY_PIECES: 2_000_000, MAX_MODEL_BYTES: 1 << 30}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any other classic session."""
    builder = SparkSession.builder.appName("tuneloom").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS, "20000"))


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS, "1000000"))


def bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES, str(64 << 20)))


def size_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_SIZE_LIMITS[config_key])))


def require_within_limit(
    spark: SparkSession, config_key: str, size: int, description: str
) -> None:
    """Raise a ValueError naming the setting to increase if `size` exceeds the configured limit."""
    if size > (limit := size_limit(spark, config_key)):
        raise ValueError(f"{description} is too large: {config_key} is {limit}")
